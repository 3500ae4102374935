"""Table-level jobs: each takes a session and the folder holding the service's tables.

The folder holds one Parquet file per table (wear_events, feed_messages,
zip_codes, stat_snapshot, match_requests, enrollments, awake_windows,
planned_intervals).  Every job reads those tables, or data Spark derives
from them, and returns its result as a DataFrame.  Jobs that publish tables
write them under a fresh folder in the cluster's shared folder
(``spark.checkpoint.dir``) and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pacetrail.operators import active_now, cards, directory, events, nearest_zip, partners, places, schedule, sessions, stats
from pacetrail.operators.feed import rejected_messages, typed_messages
from pacetrail.operators.sql import ACTIVITY_COUNTS_SQL, activity_sql
from pacetrail.plans import ingestion
from pacetrail.plans.area_sketches import add_area_sketches, read_area_users
from pacetrail.plans.current_tables import CurrentTables
from pacetrail.plans.incremental import IncrementalRefresh
from pacetrail.plans.keyed_tables import append_new_facts, upsert_snapshot
from pacetrail.plans.published_lookup import published_stats_lookup as lookup_published_stats
from pacetrail.schemas import LOCATIONS, STATS, USERS
from pacetrail.session import new_run_dir
from pacetrail.sources.feed import IDENTITY, distinct_messages, read_feed_stream
from pacetrail.sources.locations import load_locations
from pacetrail.sources.sinks import publish_snapshot, read_snapshot
from pacetrail.sources.tables import read_table
from pacetrail.streaming import merges
from pacetrail.streaming.archive import archive_feed
from pacetrail.streaming.serving import start_serving, take_up_history
from pacetrail.streaming.sessions import stream_assign_sessions as run_stream_sessions
from pacetrail.streaming.sql import read_batches, stream_activity_sql as run_stream_sql

# The user looked up by the single-user lookups when no other is named.
SAMPLE_USER = "00000042"


def history(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "wear_events")


def valid_events(spark: SparkSession, folder: str) -> DataFrame:
    return events.typed_events(history(spark, folder)).drop("landed_file")


def user_directory_of(spark: SparkSession, folder: str) -> DataFrame:
    return directory.user_directory(valid_events(spark, folder))


def home_zip(spark: SparkSession, folder: str, user_id: str) -> str | None:
    """The directory zip of one user (a one-row lookup), or None when unknown."""
    row = directory.get_user(user_directory_of(spark, folder), user_id).select("zip").collect()
    return row[0]["zip"] if row else None


# Events and validation


def typed_history_events(spark: SparkSession, folder: str) -> DataFrame:
    """Valid landed rows as typed events, repeats kept."""
    return events.typed_events(history(spark, folder))


def dedupe_history_events(spark: SparkSession, folder: str) -> DataFrame:
    """One row per distinct wire record with its copy count and first file."""
    return events.dedupe_records(history(spark, folder))


def history_file_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Per landed file: rows, valid, rejected and repeated rows."""
    return events.file_quality(history(spark, folder))


def typed_feed_events(spark: SparkSession, folder: str) -> DataFrame:
    """Valid distinct feed messages as typed events."""
    return typed_messages(distinct_messages(read_table(spark, folder, "feed_messages")))


def quarantine_messages_of(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct feed messages that fail decoding or validation."""
    return rejected_messages(distinct_messages(read_table(spark, folder, "feed_messages")))


def activity_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Events and distinct users per activity, through the SQL table ``activity``."""
    return activity_sql(valid_events(spark, folder), ACTIVITY_COUNTS_SQL)


def quarantine_history_events(spark: SparkSession, folder: str) -> DataFrame:
    """Write rejected landed rows, unchanged, to a quarantine folder and return them."""
    out = new_run_dir(spark, "quarantine_history_events")
    events.rejected_events(history(spark, folder)).write.mode("overwrite").parquet(out)
    return spark.read.schema(history(spark, folder).schema).parquet(out)


def quarantine_feed_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Write distinct undecodable or invalid feed messages to a quarantine folder and return them."""
    out = new_run_dir(spark, "quarantine_feed_messages")
    quarantine_messages_of(spark, folder).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out).select(*IDENTITY, "publish_ts", "value")


def activity_master(spark: SparkSession, folder: str) -> DataFrame:
    """Write the event fact table keyed by activity_id and return it."""
    facts = events.activity_master(valid_events(spark, folder))
    table = new_run_dir(spark, "activity_master")
    return append_new_facts(facts, table, merges.MASTER, "activity_id", 0)


def export_user_history(spark: SparkSession, folder: str) -> DataFrame:
    """Write valid events as wire JSON lines and return the lines with their user and time."""
    out = new_run_dir(spark, "export_user_history")
    ingestion.write_user_history(events.typed_events(history(spark, folder)), out, typed=True)
    lines = spark.read.option("lineSep", "\n").text(out)
    return lines.select(
        F.get_json_object("value", "$.user_id").alias("user_id"),
        F.get_json_object("value", "$.time").cast("bigint").alias("time"),
        "value",
    )


def history_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Publish every landed row as one message (to a folder standing in for the topic)."""
    out = new_run_dir(spark, "history_replay")
    ingestion.write_compressed_lines(ingestion.replay_messages(history(spark, folder)), out)
    return spark.read.option("lineSep", "\n").text(out)


def locate_events(spark: SparkSession, folder: str) -> DataFrame:
    """Every event with the zip whose centre is nearest to where it happened."""
    return nearest_zip.locate_events(history(spark, folder), locations_of(spark, folder))


def locations_load(spark: SparkSession, folder: str) -> DataFrame:
    """Write the locations table keyed by zip and read it back with zip as text."""
    table = new_run_dir(spark, "locations")
    publish_snapshot(locations_of(spark, folder), table, sort_by=["zip"])
    return read_snapshot(spark, table, LOCATIONS)


def user_directory(spark: SparkSession, folder: str) -> DataFrame:
    """Write the user directory keyed by user_id and return it."""
    table = new_run_dir(spark, "user")
    return upsert_snapshot(user_directory_of(spark, folder), table, ["user_id"], USERS, sort_by=["user_id"])


def incremental_activity_refresh(spark: SparkSession, folder: str, runs: int = 4) -> DataFrame:
    """Feed landed files to the incremental refresh in about ``runs`` runs and return the final stats."""
    landed = history(spark, folder)
    files = landed.select("landed_file").distinct().repartitionByRange(runs, "landed_file").withColumn("part", F.spark_partition_id())
    ends = files.groupBy("part").agg(F.max("landed_file").alias("last")).orderBy("part").collect()
    job = IncrementalRefresh(spark, new_run_dir(spark, "incremental_activity_refresh"))
    for end in ends[:-1]:
        job.run(landed.where(F.col("landed_file") <= end["last"]))
    job.run(landed)
    return job.tables.stats()


def history_compaction(spark: SparkSession, folder: str) -> DataFrame:
    """Land the distinct feed messages as history lines, compact them, and return each line's file."""
    root = new_run_dir(spark, "history_compaction")
    messages = distinct_messages(read_table(spark, folder, "feed_messages"))
    ingestion.land_messages(messages, [f"{root}/history"], 0)
    ingestion.compact_lines(spark, f"{root}/history", f"{root}/compacted")
    return ingestion.read_lines(spark, f"{root}/compacted")


def history_from_plans(spark: SparkSession, folder: str) -> DataFrame:
    """Write the planned history as wire JSON lines and return its rows read back."""
    out = new_run_dir(spark, "history_from_plans")
    ingestion.write_user_history(schedule.history_from_plans(*plans_of(spark, folder)), out, typed=True)
    lines = spark.read.option("lineSep", "\n").text(out)
    return lines.select(
        F.get_json_object("value", "$.user_id").alias("user_id"),
        F.get_json_object("value", "$.time").cast("bigint").alias("time"),
        F.get_json_object("value", "$.activity_type").alias("activity_type"),
        F.get_json_object("value", "$.activity_group_id").cast("bigint").alias("activity_group_id"),
    )


def activity_by_user(spark: SparkSession, folder: str) -> DataFrame:
    """Write the latest session per activity, zip and user, keyed by that triple."""
    sessions_ = sessions.session_durations(valid_events(spark, folder), by_position=False)
    table = new_run_dir(spark, "activity_by_user")
    return upsert_snapshot(stats.latest_sessions(sessions_), table, ["activity_type", "zip", "user_id"], merges.LATEST_SESSION)


# Sessions and stats


def assign_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Valid events with missing session ids filled from their run."""
    return sessions.assign_sessions(valid_events(spark, folder), events.tasks_for(history(spark, folder)))


def session_durations(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions keyed with position and group ids as given."""
    return sessions.session_durations(valid_events(spark, folder), by_position=True)


def session_durations_streaming_key(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions keyed without position, carrying the latest coordinates."""
    return sessions.session_durations(valid_events(spark, folder), by_position=False)


def activity_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Total and mean session seconds per user, zip, position and activity."""
    filled = sessions.assign_sessions(valid_events(spark, folder), events.tasks_for(history(spark, folder)))
    return stats.activity_stats(sessions.session_durations(filled, by_position=True), by_position=True)


def activity_stats_streaming_key(spark: SparkSession, folder: str) -> DataFrame:
    """Total and mean session seconds per user, zip and activity, position carried."""
    filled = sessions.assign_sessions(valid_events(spark, folder), events.tasks_for(history(spark, folder)))
    return stats.activity_stats(sessions.session_durations(filled, by_position=False), by_position=False)


def approx_users_per_area_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct users per zip and activity, from sketches stored per day."""
    table = new_run_dir(spark, "approx_users_per_area_activity")
    add_area_sketches(valid_events(spark, folder), table, "landed")
    return read_area_users(spark, table)


def daily_activity_averages(spark: SparkSession, folder: str) -> DataFrame:
    """People, sessions and mean seconds per day, zip and activity."""
    filled = sessions.assign_sessions(valid_events(spark, folder), events.tasks_for(history(spark, folder)))
    return stats.daily_averages(sessions.session_durations(filled))


def training_partners(spark: SparkSession, folder: str) -> DataFrame:
    """The ten people whom each user most often meets, per activity."""
    return partners.training_partners(valid_events(spark, folder))


# Users and lookups


def distinct_users(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct user identity in history."""
    return directory.distinct_users(valid_events(spark, folder))


def get_user(spark: SparkSession, folder: str, user_id: str = SAMPLE_USER) -> DataFrame:
    """One user's directory row."""
    return directory.get_user(user_directory_of(spark, folder), user_id)


def list_users_page(spark: SparkSession, folder: str, limit: int = 2000) -> DataFrame:
    """The first page of the user picker."""
    return directory.list_users_page(user_directory_of(spark, folder), limit)


# Requests and matches


def requests_of(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "match_requests")


def published_stats_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Every request answered from the stats table as last published."""
    table = new_run_dir(spark, "published_stats_lookup")
    publish_snapshot(read_table(spark, folder, "stat_snapshot").drop("updated_at"), table, partition_by="activity_type", sort_by=["zip", "user_id"])
    return lookup_published_stats(requests_of(spark, folder), user_directory_of(spark, folder), table)


def active_now_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Who did the requested activity in the requester's zip when they asked."""
    return active_now.active_now_matches(requests_of(spark, folder), typed_feed_events(spark, folder))


# Places


def locations_of(spark: SparkSession, folder: str) -> DataFrame:
    return load_locations(read_table(spark, folder, "zip_codes"))


def users_with_location(spark: SparkSession, folder: str) -> DataFrame:
    """Directory users with their zip's place names and centre."""
    return places.users_with_location(user_directory_of(spark, folder), locations_of(spark, folder))


def scatter_user_locations(spark: SparkSession, folder: str, radius_m: float = 3000.0, seed: int = 0) -> DataFrame:
    """A stable point near each user's zip centre."""
    return places.scatter_user_locations(user_directory_of(spark, folder), locations_of(spark, folder), radius_m, seed)


def cluster_users(spark: SparkSession, folder: str, cell_degrees: float = 0.5) -> DataFrame:
    """Users per half-degree cell."""
    return places.cluster_users(user_directory_of(spark, folder), cell_degrees)


def marker_clusters_by_zoom(spark: SparkSession, folder: str) -> DataFrame:
    """Marker clusters for every zoom level."""
    return places.marker_clusters_by_zoom(user_directory_of(spark, folder))


# Schedules


def plans_of(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (
        read_table(spark, folder, "enrollments"),
        read_table(spark, folder, "awake_windows"),
        read_table(spark, folder, "planned_intervals"),
    )


def expand_time_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Five-minute ticks over each enrollment."""
    return schedule.expand_time_grid(read_table(spark, folder, "enrollments"))


def label_planned_ticks(spark: SparkSession, folder: str) -> DataFrame:
    """Each tick labelled with its planned activity."""
    return schedule.label_planned_ticks(*plans_of(spark, folder))




# Streams over the feed


def _feed_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The feed table, a file or a folder of files, read as a stream; a stream takes a single file only by a pattern."""
    return read_feed_stream(spark, f"{folder}/feed_messages.parque[t]")


def feed_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Archive the feed stream into history and cached folders; return the landed messages."""
    root = new_run_dir(spark, "feed_archive")
    archive_feed(_feed_stream(spark, folder), root, f"{root}/_checkpoint")
    return spark.read.parquet(f"{root}/index").select(*IDENTITY, "value")


def stream_activity_sql(spark: SparkSession, folder: str, query: str = "SELECT * FROM activity") -> DataFrame:
    """Run a SQL query over each five-second micro-batch of the feed; return all batch results."""
    root = new_run_dir(spark, "stream_activity_sql")
    run_stream_sql(_feed_stream(spark, folder), query, f"{root}/out", f"{root}/quarantine", f"{root}/_checkpoint")
    return read_batches(spark, f"{root}/out")


def stream_assign_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Label live events with session ids and lateness; return the labelled events."""
    root = new_run_dir(spark, "stream_assign_sessions")
    run_stream_sessions(_feed_stream(spark, folder), f"{root}/out", f"{root}/_checkpoint")
    return read_batches(spark, f"{root}/out")


def _merged(spark: SparkSession, folder: str, job: str, update, table: str, schema) -> DataFrame:
    root = new_run_dir(spark, job)
    merges.run_merges(_feed_stream(spark, folder), root, f"{root}/_checkpoint", update)
    return read_snapshot(spark, f"{root}/{table}", schema)


def stream_session_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Keep the latest session per activity, zip and user from the feed."""
    return _merged(spark, folder, "stream_session_upsert", merges.update_session_serving, "activity_by_user", merges.LATEST_SESSION)


def stream_activity_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Keep total and mean session seconds per user, zip, position and activity from the feed."""
    return _merged(spark, folder, "stream_activity_stats", merges.update_live_stats, "activity_avg", merges.LIVE_STATS)


def live_serving_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Serve stats from landed history and the live feed until the feed has no more; return the published stats."""
    root = new_run_dir(spark, "live_serving_refresh")
    take_up_history(history(spark, folder), root)
    service = start_serving(_feed_stream(spark, folder), root)
    try:
        service.processAllAvailable()
    finally:
        service.stop()
    return CurrentTables(spark, root).stats()


def stream_user_directory(spark: SparkSession, folder: str) -> DataFrame:
    """Keep each user's latest directory row from the feed."""
    return _merged(spark, folder, "stream_user_directory", merges.update_live_users, "user", merges.LIVE_USERS).drop("time")


def stream_activity_master(spark: SparkSession, folder: str) -> DataFrame:
    """Append each distinct live event once to the fact table."""
    root = new_run_dir(spark, "stream_activity_master")
    merges.run_merges(_feed_stream(spark, folder), root, f"{root}/_checkpoint", merges.append_live_facts)
    return spark.read.schema(merges.MASTER).parquet(f"{root}/activity_master").select(*merges.MASTER.fieldNames())
