"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order.  Each takes the session, the documents its
predecessor kept and the folder of tables, and returns the documents with its
decisions applied; the last returns packed sequences.  ``run`` writes every
result as Parquet to the shared work folder and reads it back for the next
step, so a lost executor costs at most one step.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import language, line_dedup, near_dedup, packing, secret_scan
from tidemark.llm.jobs import tokenizer
from tidemark.llm.shared import read_rows
from tidemark.session import saved


def with_text(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Input rows (``row``) with the new ``text`` and its length in place."""
    new = {"text": F.col("text"), "n_chars": F.char_length("text").cast("long")}
    return rows.select(*[new.get(c, F.col("row")[c]).alias(c) for c in columns])


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without any language (NULL, empty or without letters) and
    fill a NULL ``lang`` with the predicted one."""
    found = language.identify(docs, language.train(docs.select("text", "lang")))
    lang = F.coalesce("row.lang", "lang_pred").alias("lang")
    columns = [lang if c == "lang" else F.col("row")[c].alias(c) for c in docs.columns]
    return found.where(F.col("lang_pred") != language.UNKNOWN).select(*columns)


def fresh_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep every repeated line only in the first document that has it.

    A document that loses its lines and has no text left goes, as all it said stands
    in earlier ones; exact copies of longer lines end here.  Documents that lose no
    line stay, empty ones too, and an empty table stays empty."""
    found = line_dedup.without_repeated_lines(docs)
    said = (F.col("n_dropped") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]")
    return with_text(found.where(said), docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of every group of near-duplicates, by five-word
    shingles and a similarity of 0.8."""
    groups = near_dedup.near_duplicates(docs, width=5, percent=80)
    return docs.join(groups.where(~F.col("kept")).select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask passwords, keys and random strings; every document stays."""
    found = secret_scan.scan_secrets(docs)
    spans = F.array_sort(F.concat("known", "random"))
    return with_text(found.select("row", secret_scan.masked(F.col("row.text"), spans).alias("text")), docs.columns)


def sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into full training sequences."""
    return packing.pack_documents(docs, tokenizer("byte_bpe_50k.json"))


STAGES = [
    ("language identification", known_language),
    ("line deduplication", fresh_lines),
    ("near-duplicate removal", one_of_each_group),
    ("secret removal", without_secrets),
    ("sequence packing", sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    docs = read_rows(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
