"""Removal of lines that repeat across documents.

Only hashes travel: every line becomes its 128-bit hash, document and
position.  The hashes are dealt out by range and sorted by document and
position, so the first document of a line is simply the first row of its run.
A line that very many documents share is cut by a salt taken from the
document; the first documents of the salted runs then meet in a second pass.
What comes back per document is a bitmap of its lines, of which only the
64-bit words with a dropped line are stored, and the text is cut in place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
BLANKS = "\x20\t\n\x0b\x0c\r"
# The ranges of the hash space and the salts of a hash are bounds on how many
# tasks can share the work, not on rows.
RANGE_BITS = 14
SALTS = 256


def line_key(line: Column) -> Column:
    """The line without ASCII white space at its ends, A-Z in lower case."""
    bare = F.trim(line, F.lit(BLANKS))
    plain = F.octet_length(bare) == F.char_length(bare)
    return F.when(plain, F.lower(bare)).otherwise(F.translate(bare, UPPER, UPPER.lower()))


def repeated_lines(docs: DataFrame, least: int = 10) -> DataFrame:
    """Bitmaps of the lines that an earlier document already has.

    ``docs`` has ``doc_id``, ``body`` (a hash of the text) and ``text``.  A
    key counts from ``least`` code points on.  Returns ``doc_id``, ``body`` and
    ``dropped``, a map from word number to 64 bits, for documents that lose
    lines.
    """
    lines = docs.where("doc_id is not null").select(
        "doc_id", "body", F.posexplode(F.transform(F.split("text", "\n"), line_key)).alias("pos", "key")
    )
    rows = lines.where(F.char_length("key") >= least).select(
        "doc_id", "body", "pos", F.xxhash64("key").alias("high"), F.xxhash64(F.lit(1), "key").alias("low")
    )
    place = [F.shiftright("high", 64 - RANGE_BITS).alias("range"), F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)).alias("salt")]
    dealt = rows.select("*", *place).repartition("range", "salt")
    run = Window.partitionBy("range", "salt", "high", "low").orderBy("doc_id", "pos")
    marked = dealt.withColumn("leads", F.first("doc_id").over(run) == F.col("doc_id"))
    # Lines already known to repeat are spread by document in the second pass.
    own = F.when(~F.col("leads"), F.col("doc_id"))
    meet = Window.partitionBy("high", "low", "own").orderBy("doc_id")
    repeated = (
        marked.select("doc_id", "body", "pos", "high", "low", "leads", own.alias("own"))
        .withColumn("first_doc", F.first("doc_id").over(meet))
        .where(~F.col("leads") | (F.col("doc_id") > F.col("first_doc")))
    )
    words = repeated.groupBy("doc_id", "body", F.expr("pos div 64").cast("int").alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, pos % 64)")).alias("bits")
    )
    return words.groupBy("doc_id", "body").agg(
        F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("dropped")
    )


def without_repeated_lines(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", least: int = 10
) -> DataFrame:
    """Keep each repeated line only in the document with the smallest id.

    Returns ``row`` (the input row as a struct, so no column name can clash),
    ``text`` (the remaining lines), ``n_lines`` (before) and ``n_dropped``.

    Lines are compared without white space at their ends and without regard to
    the case of A-Z; shorter ones than ``least`` code points always stay, and so
    do repeats within one document.  A NULL or empty text is one empty line.
    Rows with the same id count as one document.  A row without an id is
    compared with nothing and stays whole.
    """
    texts = docs.select(
        F.struct("*").alias("row"),
        F.col(id_column).cast("long").alias("doc_id"),
        F.coalesce(F.col(text_column), F.lit("")).alias("text"),
    ).withColumn("body", F.xxhash64("text"))
    dropped = repeated_lines(texts.select("doc_id", "body", "text"), least)
    lines = F.split("text", "\n")
    stays = lambda line, i: F.coalesce(
        F.getbit(F.element_at("dropped", F.floor(i / 64).cast("int")), i % 64), F.lit(0)
    ) == F.lit(0)
    return texts.join(dropped, ["doc_id", "body"], "left").select(
        "row",
        F.when(F.col("dropped").isNull(), F.col("text"))
        .otherwise(F.array_join(F.filter(lines, stays), "\n"))
        .alias("text"),
        F.size(lines).cast("long").alias("n_lines"),
        F.coalesce(
            F.aggregate(F.map_values("dropped"), F.lit(0).cast("long"), lambda n, bits: n + F.bit_count(bits)),
            F.lit(0),
        )
        .cast("long")
        .alias("n_dropped"),
    )
