"""From raw documents to training tokens: filter, deduplicate, decontaminate, mix and tokenize.

Each stage reads what the one before it wrote, so a stage can be run again alone, and a lost
executor costs no more than the tasks it was running.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pacetrail.llm import decontamination, mixing, near_duplicates, quality_rules, token_files
from pacetrail.llm.queries import default_tokenizer
from pacetrail.llm.text import stored
from pacetrail.session import new_run_dir


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that break no quality rule and are no outliers among their kind."""
    return quality_rules.keep_good(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of copies and near copies."""
    return near_duplicates.keep_one_per_class(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a benchmark item in them."""
    return decontamination.without_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or left out so that the sources have their target weights."""
    return mixing.repeat_by_mix(docs, weights=(5, 2, 1), max_epochs=3)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The corpus as token ids: doc_id, start, n_tokens and ids, read from the files written."""
    folder = new_run_dir(spark, "token-files")
    token_files.write_token_files(docs, folder, default_tokenizer())
    return token_files.read_token_files(spark, folder)


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mix", mix_sources),
    ("token files", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder; each result is written and read by the next."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), "corpus-" + name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
