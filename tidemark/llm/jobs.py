"""Corpus jobs on a folder of tables.

Each takes the session and the folder that holds ``documents``, ``pages`` and
``embeddings`` as Parquet, applies one operator to the whole table and returns
one row per input row or query, with digests in place of long texts.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import (
    filter_audit,
    html_text,
    language,
    line_dedup,
    metric_search,
    multi_index,
    near_dedup,
    ngram_join,
    packing,
    pieces,
    secret_scan,
    source_divergence,
    warc,
)
from tidemark.llm.shared import read_rows


# Every hundredth vector asks for its neighbours among all others.
ASKING = "vec_id % 100 = 0"


def tokenizer(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Group of near-duplicates of every document, on two-word shingles."""
    return near_dedup.near_duplicates(read_rows(spark, root, "documents"), width=2)


def repeated_line_removal(spark: SparkSession, root: str) -> DataFrame:
    """Line counts of every document and the digest of what remains of it."""
    return line_dedup.without_repeated_lines(read_rows(spark, root, "documents")).select(
        "row.doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def listed(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_findings(spark: SparkSession, root: str) -> DataFrame:
    """Secrets of every document: counts by known form, and all spans."""
    found = secret_scan.scan_secrets(read_rows(spark, root, "documents"))
    count = lambda kind: F.size(F.filter("known", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    by_start = lambda a, b: (a["start"] - b["start"]).cast("int")
    return found.select(
        "row.doc_id",
        count("assign"),
        count("access"),
        count("hex"),
        F.sha2(listed(F.col("known")), 256).alias("base_sha256"),
        listed(F.array_sort(F.concat("known", "random"), by_start)).alias("spans"),
    )


def largest_inner_products(spark: SparkSession, root: str) -> DataFrame:
    """Ten vectors with the largest inner product for every hundredth vector."""
    return metric_search.largest_products(read_rows(spark, root, "embeddings"), ASKING)


def nearest_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """Ten near vectors for every hundredth vector, from the multi-index."""
    return multi_index.nearest_vectors(read_rows(spark, root, "embeddings"), ASKING)


def piece_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Token count of every document, and digests of its ids and decoded text."""
    model = tokenizer("piece_bpe_32k.model")
    return pieces.encode_and_decode(read_rows(spark, root, "documents"), model).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def page_archive_records(spark: SparkSession, root: str) -> DataFrame:
    """Archive all pages, read the archives back and describe each record."""
    pages = read_rows(spark, root, "pages")
    folder = warc.archive_folder(pages)
    index = warc.write_archives(pages, folder)
    return warc.read_records(index, folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Place of every piece of every document in training sequences."""
    packed = packing.pack_documents(read_rows(spark, root, "documents"), tokenizer("byte_bpe_50k.json"))
    return packed.select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "context",
        "step_id",
    )


def predicted_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from three quarters of them."""
    docs = read_rows(spark, root, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    trees = language.train(docs.where(~held_out).select("text", "lang"))
    found = language.identify(docs.select("doc_id", "text", held_out.alias("held_out")), trees)
    return found.select("row.doc_id", "row.held_out", "lang_pred", "score")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page and its length."""
    pages = read_rows(spark, root, "pages")
    texts = html_text.extract_main_text(pages, html_text.fitted_weights(pages))
    return texts.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def source_differences(spark: SparkSession, root: str) -> DataFrame:
    """How far the sources of each language differ, and by which terms."""
    return source_divergence.source_divergence(read_rows(spark, root, "documents"))


def similar_document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Group of every document by exact similarity of five-word n-grams."""
    return ngram_join.similar_documents(read_rows(spark, root, "documents"))


def filter_orders(spark: SparkSession, root: str) -> DataFrame:
    """What each of five quality filters removes, in every order, per language."""
    return filter_audit.filter_interactions(read_rows(spark, root, "documents"), read_rows(spark, root, "labels"))
