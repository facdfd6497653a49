"""Removal of exact copies, with frequent texts settled before any shuffle.

A text copied millions of times would send all its rows to one task.  A
Misra-Gries sketch names the few digests that can be that frequent; one
aggregate then verifies, for those alone, which row stays and how many copies
there are.  That small table is broadcast, so their copies are settled where
they are read.  Only the rest is shuffled by digest, and no digest in it is
frequent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpointed
from .words import ascii_lower

# Digests that are settled by broadcast, and counters the sketch keeps to find them.  A digest
# with more than about one row in SKETCH_COUNTERS is always found.
FREQUENT_DIGESTS = 1_000
SKETCH_COUNTERS = 8_192


def text_digest(text: Column) -> Column:
    """SHA-256 of the text with A-Z in lower case; null counts as empty."""
    return F.sha2(ascii_lower(F.coalesce(text, F.lit(""))).cast("binary"), 256)


def frequent_winners(digests: DataFrame) -> DataFrame:
    """(text_sha256, _keep, _copies) of the most frequent digests; at most ``FREQUENT_DIGESTS`` rows.

    ``digests`` has columns doc_id and text_sha256.
    """
    found = digests.agg(F.expr(f"approx_top_k(text_sha256, {FREQUENT_DIGESTS}, {SKETCH_COUNTERS})").alias("top"))
    candidates = found.select(F.explode("top").alias("t")).where("t.count > 1").select("t.item")
    return (
        digests.join(F.broadcast(candidates), F.col("text_sha256") == F.col("item"))
        .groupBy("text_sha256")
        .agg(F.max("doc_id").alias("_keep"), F.count(F.lit(1)).alias("_copies"))
    )


def _split(hashed: DataFrame, winners: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows that lose to a frequent winner, settled without a shuffle, and all other rows, ranked by digest."""
    seen = hashed.join(F.broadcast(winners), "text_sha256", "left")
    loses = F.coalesce(F.col("_keep").isNotNull() & (F.col("doc_id").isNull() | (F.col("doc_id") < F.col("_keep"))),
                       F.lit(False))
    same_text = Window.partitionBy("text_sha256")
    settled = seen.where(loses)
    rest = seen.where(~loses).withColumn(
        "_rank", F.row_number().over(same_text.orderBy(F.col("doc_id").desc_nulls_last())))
    return settled, rest


def mark_duplicates(digests: DataFrame) -> DataFrame:
    """Add keep_id, group_size and kept to rows with columns doc_id and text_sha256.

    Of rows with equal digests the one with the largest doc_id stays; of
    repeated rows with that id, exactly one.  A null id never beats another.
    Other columns pass through; columns named like the results are replaced.
    An empty table gives an empty result.
    """
    digests = digests.drop("keep_id", "group_size", "kept")
    settled, rest = _split(digests, frequent_winners(digests.select("doc_id", "text_sha256")))
    same_text = Window.partitionBy("text_sha256")
    names = digests.columns
    settled = settled.select(*names, F.col("_keep").alias("keep_id"), F.col("_copies").alias("group_size"),
                             F.lit(False).alias("kept"))
    rest = rest.select(
        *names,
        F.coalesce("_keep", F.max("doc_id").over(same_text)).alias("keep_id"),
        F.coalesce("_copies", F.count(F.lit(1)).over(same_text)).alias("group_size"),
        (F.col("_rank") == 1).alias("kept"),
    )
    return settled.unionByName(rest)


def drop_duplicates(docs: DataFrame) -> DataFrame:
    """The documents without exact copies: of equal texts the row with the largest doc_id stays.

    Takes any table with doc_id and text and returns its columns.  Texts are
    equal when they differ at most in the case of A-Z; null equals the empty
    text.  Copies of frequent texts are dropped before the shuffle.
    """
    digests = checkpointed(docs.select("doc_id", text_digest(F.col("text")).alias("text_sha256")))
    hashed = docs.select(F.struct(*docs.columns).alias("_row"), "doc_id",
                         text_digest(F.col("text")).alias("text_sha256"))
    _, rest = _split(hashed, frequent_winners(digests))
    return rest.where("_rank = 1").select("_row.*")
