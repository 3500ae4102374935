"""One function per corpus job, each taking (spark, folder); the folder holds the corpus tables as <name>.parquet."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pacetrail.llm import (
    decontamination,
    mixing,
    near_duplicates,
    personal_data,
    quality_model,
    quality_rules,
    secret_scan,
    simhash,
    token_files,
)
from pacetrail.session import new_run_dir


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def default_tokenizer() -> str:
    """The byte-level tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that contains a benchmark item, as it is or slightly changed."""
    return decontamination.find_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def token_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token ids, and read back where each begins, its length and a checksum."""
    out = new_run_dir(spark, "token-files")
    token_files.write_token_files(_table(spark, folder, "documents"), out, default_tokenizer())
    return token_files.token_digest(token_files.read_token_files(spark, out))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, learned from two thirds of the labelled ones."""
    return quality_model.score_quality(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The group of copies and near copies that each document belongs to."""
    return near_duplicates.duplicate_classes(_table(spark, folder, "documents"))


def secret_report(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials and random-looking strings in every document."""
    return secret_scan.secret_report(_table(spark, folder, "documents"))


def personal_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """E-mail and IP addresses, card, phone and account numbers in every document."""
    return personal_data.personal_data_report(_table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix takes in which sources weigh 5, 2 and 1 in turn, at most three times over."""
    mixed = mixing.mix(_table(spark, folder, "documents"), weights=(5, 2, 1), max_epochs=3)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text counts of every document, and whether the quality rules keep it."""
    return quality_rules.judge(_table(spark, folder, "documents"))


def simhash_components(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint of every document, and the component of near-equal fingerprints that it belongs to."""
    return simhash.simhash_components(_table(spark, folder, "documents"))
