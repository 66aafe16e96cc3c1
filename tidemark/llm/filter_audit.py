"""How quality filters interact, for every order of applying them.

Each document becomes one 32-bit word with a bit for every subset of the five
filters, set if the document passes all of them.  Adding up the words by bit
position, per part and label, gives the survivors of every subset, and these few
numbers answer every question about any order of the filters.  The positions are
counted with full adders: three words of one weight become a sum and a carry of
twice the weight, so a whole batch needs only a few passes over arrays.
"""

from __future__ import annotations

from itertools import permutations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.shared import map_batches, map_slices, text_parts, utf8
from tidemark.session import saved

FILTERS = "ABCDE"
ORDERS = ["".join(p) for p in permutations(FILTERS)]
SUBSETS = 2 ** len(FILTERS)
# Word of a document by the filters it fails: the subsets that hold none of them.
SURVIVES = np.array([sum(1 << s for s in range(SUBSETS) if not s & failed) for failed in range(SUBSETS)], np.uint32)
CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
INSIDE_CHARACTER = bytes(range(0x80, 0xC0))
SYMBOLS = b"#$%&*|"


def failed_filters(body: bytes) -> int:
    """The filters A to D that a UTF-8 text fails, as bits from the lowest.

    A: fewer than 200 words.  B: fewer than half of the words are distinct.
    C: more than 3 % of the characters are capitals A-Z.  D: it holds one of
    ``#$%&*|``.
    """
    n_words, distinct = 0, set()
    for part in text_parts(body):
        words = part.split()
        n_words += len(words)
        distinct.update(words)
    capitals = len(body) - len(body.translate(None, CAPITALS))
    characters = len(body.translate(None, INSIDE_CHARACTER))
    return (
        (n_words < 200)
        | (100 * len(distinct) < 50 * n_words) << 1
        | (100 * capitals > 3 * characters) << 2
        | any(s in body for s in SYMBOLS) << 3
    )


def positional_counts(words: np.ndarray) -> np.ndarray:
    """How many of the 32-bit words have each bit set."""
    counts, weight = np.zeros(32, np.int64), 1
    while len(words):
        carries = [words[:0]]
        while len(words) > 2:
            third = len(words) // 3
            a, b, c = words[:third], words[third : 2 * third], words[2 * third : 3 * third]
            carries.append((a & b) | (c & (a ^ b)))
            words = np.concatenate([a ^ b ^ c, words[3 * third :]])
        for word in words:
            counts += weight * (word >> np.arange(32, dtype=np.uint32) & 1).astype(np.int64)
        words, weight = np.concatenate(carries), 2 * weight
    return counts


def examined(docs: DataFrame, id_column: str, text_column: str, part_column: str) -> DataFrame:
    """Per document: ``part``, ``digest`` of the text and ``failed`` (A to D)."""

    def build():
        def step(batch: pa.RecordBatch) -> pa.RecordBatch:
            bodies = batch.column("body").to_pylist()
            found = [pa.array(map(xxhash.xxh3_128_digest, bodies), pa.binary()), pa.array(map(failed_filters, bodies), pa.int32())]
            return pa.RecordBatch.from_arrays([*batch.columns[:2], *found], ["doc_id", "part", "digest", "failed"])

        return step

    part = F.coalesce(F.col(part_column).cast("string"), F.lit("")).alias("part")
    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), part, utf8(text_column).alias("body"))
    return map_slices(rows, "body", build, "doc_id long, part string, digest binary, failed int")


def survivors(rows: DataFrame) -> DataFrame:
    """``part, subset, docs, good, toxic``: the documents that pass all filters of
    each subset, from rows of ``part, failed, good, toxic``."""

    def build():
        def step(batch: pa.RecordBatch) -> pa.RecordBatch:
            parts = batch.column("part").dictionary_encode()
            part = parts.indices.to_numpy()
            words = SURVIVES[batch.column("failed").to_numpy()]
            labels = [np.ones(len(words), bool), *(batch.column(c).to_numpy(zero_copy_only=False) for c in ("good", "toxic"))]
            order = np.argsort(part, kind="stable")
            groups = np.split(order, np.flatnonzero(np.diff(part[order])) + 1)
            counts = np.array([[positional_counts(words[g[label[g]]]) for g in groups] for label in labels])
            names = parts.dictionary.take(pa.array(np.repeat([part[g[0]] for g in groups], SUBSETS)))
            subsets = pa.array(np.tile(np.arange(SUBSETS, dtype=np.int32), len(groups)))
            return pa.RecordBatch.from_arrays(
                [names, subsets, *(pa.array(c.ravel()) for c in counts)], ["part", "subset", "docs", "good", "toxic"]
            )

        return step

    found = map_batches(rows, build, "part string, subset int, docs long, good long, toxic long")
    return found.groupBy("part", "subset").agg(*[F.sum(c).alias(c) for c in ("docs", "good", "toxic")])


def applied(order: Column, steps: Column) -> Column:
    """The subset of the first ``steps`` filters of an order, as bits."""
    bit = lambda i: F.element_at(F.lit([1 << i for i in range(len(FILTERS))]), F.ascii(F.substring(order, i, F.lit(1))) - 64)
    return F.aggregate(F.slice(F.lit(list(range(1, len(FILTERS) + 1))), F.lit(1), steps), F.lit(0), lambda subset, i: subset + bit(i))


def filter_interactions(
    docs: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    part_column: str = "lang",
) -> DataFrame:
    """What each filter removes at each step of all 120 orders, per part.

    ``failed_filters`` defines A to D; a document fails E if its text equals that
    of a smaller id anywhere in ``docs``.  ``labels`` has ``doc_id``, ``quality``
    and ``toxic`` (1 or 0).  Returns ``part, filter_order, step`` and the counts
    ``kept`` (after the step), ``removed`` (in it), ``redundant`` (failing this
    filter, removed earlier), ``unique_fails`` (failing this filter only),
    ``good_lost`` and ``toxic_lost`` (removed here, by label) and ``shapley``
    (what this filter removes, summed over all orders).

    A NULL part is the empty text, a NULL text is empty.  Documents without an id
    or without labels count, but fail neither E nor have a label.  Rows that share
    an id count one by one; of several labels for one id the larger holds.  An
    empty table has no parts and gives no rows.
    """
    rows = saved(examined(docs, id_column, text_column, part_column), "examined-texts")
    # Joined on digest and id, so a text with very many copies is no hot key.
    first = rows.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    has = lambda c: F.max(F.coalesce(F.col(c) == 1, F.lit(False)))
    marks = labels.groupBy("doc_id").agg(has("quality").alias("good"), has("toxic").alias("toxic"))
    repeats = F.col("doc_id").isNotNull() & F.col("first").isNull()
    words = (
        rows.join(first, ["digest", "doc_id"], "left")
        .join(marks, "doc_id", "left")
        .select(
            "part",
            F.when(repeats, F.col("failed") + 16).otherwise(F.col("failed")).alias("failed"),
            *[F.coalesce(c, F.lit(False)).alias(c) for c in ("good", "toxic")],
        )
    )
    counts = F.array_sort(F.collect_list(F.struct("subset", "docs", "good", "toxic"))).alias("s")
    at = lambda subset: F.col("s")[F.col(subset)]
    steps = (
        survivors(words).groupBy("part").agg(counts)
        .select("*", F.explode(F.lit(ORDERS)).alias("filter_order"))
        .select("*", F.explode(F.lit(list(range(1, len(FILTERS) + 1)))).alias("step"))
        .withColumn("before", applied(F.col("filter_order"), F.col("step") - 1))
        .withColumn("after", applied(F.col("filter_order"), F.col("step")))
        .withColumn("own", F.col("after") - F.col("before"))
        .withColumn("others", SUBSETS - 1 - F.col("own"))
        .withColumn("removed", at("before")["docs"] - at("after")["docs"])
    )
    return steps.select(
        "part",
        "filter_order",
        "step",
        at("after")["docs"].alias("kept"),
        "removed",
        (F.col("s")[0]["docs"] - at("own")["docs"] - F.col("removed")).alias("redundant"),
        (at("others")["docs"] - F.col("s")[SUBSETS - 1]["docs"]).alias("unique_fails"),
        (at("before")["good"] - at("after")["good"]).alias("good_lost"),
        (at("before")["toxic"] - at("after")["toxic"]).alias("toxic_lost"),
        F.sum("removed").over(Window.partitionBy("part", "own")).alias("shapley"),
    )
