"""Ready-to-run jobs over the tables ``documents``, ``labels``, ``pages`` and
``embeddings`` of a folder.

Tokenizer files are read from the folder that ``TOKENIZER_DIR`` names in every
Python process.
"""

from __future__ import annotations

import functools
import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from privwatch.llm.collisions import near_top
from privwatch.llm.kdtree import exact_top
from privwatch.llm.licenses import recognise_licenses
from privwatch.llm.main_text import extract_main_text, trained_field
from privwatch.llm.near_duplicates import near_duplicate_classes
from privwatch.llm.packing import pack, token_pieces
from privwatch.llm.pieces import encode_pieces
from privwatch.llm.surrogates import replace_personal
from privwatch.llm.token_files import read_token_files, write_token_files
from privwatch.llm.toxicity import TOXIC_FROM, fit_toxicity, score_toxicity
from privwatch.llm.vectors import usable
from privwatch.runtime import scratch_folder


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@functools.cache
def surrogate_key() -> str:
    """The secret behind surrogates, from ``SURROGATE_KEY``.

    Where none is set, each run draws its own: surrogates then agree within the
    run, but not with those of other runs.
    """
    return os.environ.get("SURROGATE_KEY") or secrets.token_hex(32)


def sentencepiece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document; digests of the ids and of the decoded text."""
    documents = table(spark, folder, "documents").select("doc_id", "text")
    coded = encode_pieces(documents, tokenizer("piece_bpe_32k.model"))
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def packed_sequences(spark: SparkSession, folder: str, documents: DataFrame | None = None) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens; where each piece lies, with a checksum of its ids."""
    documents = table(spark, folder, "documents") if documents is None else documents
    pieces = token_pieces(documents.select("doc_id", "text"), tokenizer("byte_bpe_50k.json"), end_id=0)
    # Places depend on lengths alone, so the ids themselves need not be shuffled.
    return pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def token_file_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as record files under ``spark.checkpoint.dir`` and read them back."""
    target = scratch_folder(spark, "token-files")
    documents = table(spark, folder, "documents")
    files = write_token_files(documents, target, tokenizer("word_bpe_49k.json"), end_id=1)
    return read_token_files(spark, target, files).select(
        F.col("key").alias("doc_id"),
        "start",
        (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest found for every 20th vector, by collision counting."""
    return near_top(table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def exact_nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 largest inner products of every 50th vector, over components in 256ths."""
    whole = F.transform(F.col("embedding").cast("array<double>"), lambda x: F.floor(x * 256).cast("double"))
    rows = table(spark, folder, "embeddings").where(usable("embedding", allow_zero=True)).withColumn("embedding", whole)
    return exact_top(rows, F.col("vec_id") % 50 == 0, k=5).withColumn("score", F.col("score").cast("long"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity, by models fitted to the labelled ones."""
    documents = table(spark, folder, "documents").select("doc_id", "text")
    chain = fit_toxicity(documents, table(spark, folder, "labels"))
    return score_toxicity(documents, chain).drop("text").withColumn("toxic", F.col("p_toxic") >= TOXIC_FROM)


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    pages = table(spark, folder, "pages").select("page_id", "url", "html")
    return extract_main_text(pages, trained_field()).drop("html").withColumn("n_chars", F.char_length("text").cast("long"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near copies that every document belongs to."""
    return near_duplicate_classes(table(spark, folder, "documents").select("doc_id", "text")).drop("text")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """One row per licence notice in the documents."""
    found = recognise_licenses(table(spark, folder, "documents").select("doc_id", "text"))
    return found.select("doc_id", F.explode("licenses").alias("found")).select("doc_id", "found.*")


def pseudonymised_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with personal data and secrets replaced by surrogates."""
    return replace_personal(table(spark, folder, "documents").select("doc_id", "text"), surrogate_key())
