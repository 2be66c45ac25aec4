"""From raw documents to packed training sequences, one stage after another.

Each stage is written as Parquet and read again by the next, so a lost executor
never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from privwatch.llm import jobs
from privwatch.llm.batches import written_once
from privwatch.llm.near_duplicates import near_duplicate_classes
from privwatch.llm.surrogates import replace_personal
from privwatch.llm.toxicity import TOXIC_FROM, fit_toxicity, score_toxicity


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity models do not reject."""
    chain = fit_toxicity(docs, jobs.table(spark, sf_dir, "labels"))
    return score_toxicity(docs, chain).where(F.col("p_toxic") < TOXIC_FROM).select(*docs.columns)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of near copies."""
    return near_duplicate_classes(docs).where("is_first").select(*docs.columns)


def with_surrogates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with personal data and secrets replaced."""
    return replace_personal(docs, jobs.surrogate_key()).withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each document's tokens lie in the training sequences."""
    return jobs.packed_sequences(spark, sf_dir, docs)


STAGES = [
    ("toxicity", without_toxic),
    ("near-duplicates", without_near_copies),
    ("personal-data", with_surrogates),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder."""
    docs = jobs.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written_once(stage(spark, docs, sf_dir), name)
    return docs
