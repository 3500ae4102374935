"""Keep the published tables current from a live feed until stopped.

    python -m pacetrail.serve ROOT (--feed FOLDER | --kafka SERVERS --topics NAMES) [--history FOLDER ...]

ROOT is a folder that all executors can reach; it gets the tables and the job's progress.  The feed is a
folder in which Parquet files of messages arrive, or topics of a Kafka cluster (with the spark-sql-kafka
package on the class path).  --history names folders of JSON-lines files landed so far.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from pacetrail.session import local_session
from pacetrail.sources.feed import read_feed_stream, read_kafka_stream
from pacetrail.sources.history import read_history_files
from pacetrail.streaming.serving import start_serving, take_up_history


def parse(argv: list[str] | None = None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="python -m pacetrail.serve", description="Keep the published tables current from a live feed.")
    parser.add_argument("root", help="folder of the tables")
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument("--feed", help="folder in which Parquet files of messages arrive")
    source.add_argument("--kafka", help="Kafka servers, host:port joined by commas")
    parser.add_argument("--topics", default="activity_stream,activity_batch", help="Kafka topics joined by commas")
    parser.add_argument("--history", nargs="*", default=[], help="folders of landed JSON-lines files")
    parser.add_argument("--every", default="5 seconds", help="time between updates")
    return parser.parse_args(argv)


def open_feed(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return read_feed_stream(spark, args.feed) if args.feed else read_kafka_stream(spark, args.kafka, args.topics)


def main(argv: list[str] | None = None) -> None:
    args = parse(argv)
    spark = SparkSession.getActiveSession() or local_session()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    if args.history:
        take_up_history(read_history_files(spark, args.history), args.root)
    start_serving(open_feed(spark, args), args.root, args.every).awaitTermination()


if __name__ == "__main__":
    main()
