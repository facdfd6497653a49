"""One job per corpus operator: apply it to a whole table of a folder and return one row per document or page.

Texts, spans and other bulky results are reduced to counts and SHA-256 digests,
so two runs, or a run and a reference, compare quickly.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import checkpointed, fresh_dir
from . import (
    bpe, chat, contamination, exact_dedup, languages, licenses, merkle, near_duplicates, secrets,
    token_files, toxicity, vector_codes, warc,
)

from .words import ascii_lower


def read(spark: SparkSession, root: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{table}.parquet")


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """Which row of each group of equal texts stays, for every document."""
    docs = read(spark, root, "documents")
    digests = docs.select("doc_id", exact_dedup.text_digest(F.col("text")).alias("text_sha256"))
    return exact_dedup.mark_duplicates(checkpointed(digests))


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Class and number of links of every document in the similarity join on word shingles."""
    return near_duplicates.near_duplicates(read(spark, root, "documents"))


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark passages in every document: words hit, items found, and whether the document counts as contaminated."""
    docs = read(spark, root, "documents").select("doc_id", "text")
    found = contamination.find_contamination(docs, read(spark, root, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", F.array_sort("items")), 256).alias("items_sha256"), "contaminated",
    )


def held_out(doc_id: Column) -> Column:
    """True for the quarter of documents, by a checksum of the id, that no model learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def learned_lexicon(spark: SparkSession, root: str) -> toxicity.ToxicLexicon:
    """The toxicity lexicon learned from the labelled documents of a folder that are not held out."""
    labels = read(spark, root, "labels").where(~held_out(F.col("doc_id")))
    return toxicity.learn_lexicon(checkpointed(toxicity.training_texts(read(spark, root, "documents"), labels)))


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score and decision for every document, with whether it was held out from learning."""
    scored = read(spark, root, "documents").select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"),
        toxicity.toxicity(F.col("text"), learned_lexicon(spark, root)).alias("t"))
    return scored.select("doc_id", "held_out", "t.score",
                         (F.col("t.score") >= toxicity.REJECTED_FROM).cast("int").alias("predicted"), "t.terms")


def token_round_trip(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token ids of every document, decoded again: counts and digests of both.

    The tokenizer file is ``byte_bpe_50k.json`` in ``tokenizer_dir``, by default in TOKENIZER_DIR.
    """
    docs = read(spark, root, "documents").select("doc_id", "text")
    tokenizer = bpe.Tokenizer(spark, tokenizer_file(tokenizer_dir), docs)
    found = docs.select("doc_id", tokenizer.round_trip(F.col("text")).alias("t"))
    return found.select(
        "doc_id", F.size("t.ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("t.ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("t.decoded", 256).alias("decoded_sha256"),
    )


def tokenizer_file(tokenizer_dir: str | None = None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _listed(spans: Column) -> Column:
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))))


def secrets_found(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document: counts of the plain patterns, a digest of their places, and all places."""
    found = read(spark, root, "documents").select("doc_id", secrets.secret_spans(F.col("text")).alias("found"))
    plain = secrets.KINDS[:3]
    kinds = F.transform("found", lambda s: s["kind"])
    return found.select(
        "doc_id",
        *[(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in plain],
        F.sha2(_listed(F.filter("found", lambda s: s["kind"].isin(plain))), 256).alias("base_sha256"),
        _listed(F.col("found")).alias("spans"),
    )


def licenses_found(spark: SparkSession, root: str) -> DataFrame:
    """License phrases and notices in every document: how many, where the first and last stand, and their labels."""
    found = licenses.find_licenses(read(spark, root, "documents").select("doc_id", "text"))
    phrases = F.transform("places", lambda p: p["label"])
    notices = F.transform("notices", lambda n: n["label"])

    def joined(labels: Column) -> Column:
        return F.concat_ws(",", F.array_sort(F.array_distinct(labels)))

    return found.select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"),
        F.array_min(F.transform("places", lambda p: p["start"])).cast("long").alias("first_word"),
        F.array_max(F.transform("places", lambda p: p["start"])).cast("long").alias("last_word"),
        joined(phrases).alias("base_labels"), joined(F.concat(phrases, notices)).alias("labels"),
        F.when(F.size("places") > 0, 1.0).otherwise(
            F.coalesce(F.array_max(F.transform("notices", lambda n: n["score"])), F.lit(0.0))).alias("score"),
    )


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, by a model that learns from those not held out."""
    docs = read(spark, root, "documents").select("doc_id", "text", "lang")
    model = languages.learn_languages(docs.where(~held_out(F.col("doc_id"))))
    found = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                        languages.language(F.col("text"), model).alias("l"))
    return found.select("doc_id", "held_out", F.col("l.lang").alias("lang_pred"), "l.score", "l.shares")


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations (conv_id, turn, role, text), read them back, and digest what was read.

    One row per conv_id: its turns, the texts under the loss mask, and the length of the formatted text.
    """
    messages = checkpointed(chat.thread_of_turns(conversations))
    names = messages.where("parent_id is null").select("conv_id", F.col("message_id").alias("root"))
    read_back = chat.format_threads(messages).join(names, "root").select(
        "conv_id", "formatted", chat.read_turns(F.col("formatted")).alias("turns"),
        F.array_join(chat.read_loss_texts(F.col("formatted"), F.col("loss_spans")), "").alias("loss"))
    turns = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read_back.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(turns, ""), 256).alias("turns_sha256"),
        F.char_length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
    )


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages into web archives, read these back, and return one row per capture."""
    path = fresh_dir(spark, "archive")
    warc.write_archive(read(spark, root, "pages"), path)
    captures = warc.assemble_captures(checkpointed(warc.read_records(spark, path, with_payload=False)))
    return captures.select(
        F.col("metadata")["page-id"].cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("metadata")["same-content-as"].cast("long").alias("refers_to"), "target_uri",
    )


def manifest_proofs(spark: SparkSession, root: str) -> DataFrame:
    """A Merkle manifest of all documents, grouped by source, tried on texts of which a fifth lost their capitals.

    One row per document: its digest, those of its source and of the dataset, a digest of its proof,
    and whether the text as it is now still leads to the dataset's root.
    """
    def digest(text: Column) -> Column:
        return merkle.row_digest(*map(F.col, ("doc_id", "source", "lang", "n_chars")), text)

    altered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    manifest = merkle.build_manifest(
        read(spark, root, "documents").select(
            "doc_id", "source", digest(F.col("text")).alias("leaf"),
            F.when(altered, digest(ascii_lower(F.col("text")))).alias("altered_leaf")),
        group="source", order="doc_id", digest="leaf")
    return manifest.proofs.select(
        "doc_id", "leaf", "subroot", F.lit(manifest.root).alias("root"),
        merkle.proof_digest(F.col("path")).alias("proof_sha256"),
        merkle.folded_root(F.coalesce("altered_leaf", "leaf"), F.col("path")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def coded_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Codes of all embeddings, the error of each code, and the total error of the vectors with the same label."""
    found = vector_codes.learn_codes(
        read(spark, root, "embeddings").select("vec_id", "label", "embedding"), "embedding", "vec_id")
    components = hashlib.sha256(",".join(map(str, found.codebooks.ravel().tolist())).encode()).hexdigest()
    totals = found.rows.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    return found.rows.join(totals, F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(components).alias("codebooks_sha256"))


def stored_tokens(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the token ids of all documents into compressed files, read them back, and return where each document lies.

    The tokenizer file is ``word_bpe_49k.json`` in ``tokenizer_dir``, by default in TOKENIZER_DIR.
    """
    path = fresh_dir(spark, "token-files")
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    token_files.write_token_files(read(spark, root, "documents"), tokenizer, path, end_id=2)
    return token_files.read_token_files(spark, path).select(
        "doc_id", "start", token_files.id_count(F.col("ids")).alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
