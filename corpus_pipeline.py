"""Prepare a text corpus for language-model training, in five stages.

Toxic documents go, then exact copies, near copies and documents contaminated
by benchmark passages; what stays is tokenized.  Each stage takes all documents
that the one before it kept, as a Parquet table in the shared folder, so a
failed run loses no more than one stage.

``python corpus_pipeline.py FOLDER`` runs it over ``FOLDER/documents.parquet``,
with ``labels`` and ``benchmark`` beside it.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from autolot.llm import bpe, contamination, exact_dedup, near_duplicates, reports, toxicity
from autolot.session import build_session, fresh_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return toxicity.remove_toxic(docs, reports.learned_lexicon(spark, sf_dir))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return exact_dedup.drop_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return near_duplicates.keep_one_per_class(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return contamination.decontaminate(docs, reports.read(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add token_ids, n_tokens and round_trip: whether decoding the ids gives the text again.

    Columns of these names are replaced.
    """
    tokenizer = bpe.Tokenizer(spark, reports.tokenizer_file(), docs)
    found = docs.withColumn("_found", tokenizer.round_trip(F.col("text")))
    return found.select(
        *[c for c in docs.columns if c not in ("token_ids", "n_tokens", "round_trip")], F.col("_found.ids").alias("token_ids"), F.size("_found.ids").alias("n_tokens"),
        (F.col("_found.decoded") == F.coalesce("text", F.lit(""))).alias("round_trip"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("benchmark contamination", drop_contaminated),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; returns the tokenized documents."""
    docs = reports.read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = fresh_dir(spark, f"corpus-{name.replace(' ', '-')}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs


if __name__ == "__main__":
    run(build_session(), sys.argv[1]).show()
