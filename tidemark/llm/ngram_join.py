"""Exact similarity join of documents on word n-grams.

Two sets whose Jaccard similarity is at least the threshold share one of their
first few n-grams in any common order.  Rare n-grams come first in that order, so
a passage that many documents share hardly ever brings them together.  Documents
meet in tiles: one n-gram, and sets of about one size (a band).  In a tile, hashed
bitmaps as wide as the band's sets bound the overlap from above, and only pairs
that can still reach the threshold have their sorted sets intersected.

Large groups of near copies are not compared pair by pair: all documents of a tile
are first compared with its most connected one, and then only those that this left
apart from the others with all the rest of the tile.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.components import connected_components
from tidemark.llm.near_dedup import shingle_set
from tidemark.llm.shared import in_slices, map_slices, utf8
from tidemark.session import saved

# Frequencies are counted per slot of the hash range, so their table has one
# size for any corpus.
SLOT_BITS = 18
# What a document brings into a tile has a bounded size, however long it is: a
# short bitmap, and the first of its tiles.
SHORT_BITS = 2048
FIRST_TILES = 8


def slot_classes(docs: DataFrame, width: int) -> np.ndarray:
    """How frequent the n-grams of each slot are, as powers of two."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << SLOT_BITS, np.int64)
        for batch in batches:
            for part in in_slices(batch, "body"):
                ngrams = np.concatenate([shingle_set(t, width) for t in part.column("body").to_pylist()])
                counts += np.bincount(slots_of(ngrams), minlength=1 << SLOT_BITS)
        found = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(counts[found])], ["slot", "n"])

    slots = docs.select("body").mapInArrow(count, "slot long, n long").groupBy("slot")
    totals = slots.agg(F.sum("n").alias("n")).toPandas()  # 2^18 rows at most
    classes = np.zeros(1 << SLOT_BITS, np.uint8)
    classes[totals["slot"].to_numpy(np.int64)] = np.ceil(np.log2(totals["n"].to_numpy(np.float64) + 1))
    return classes


def slots_of(ngrams: np.ndarray) -> np.ndarray:
    return (ngrams >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def bitmap(ngrams: np.ndarray, bits: int) -> np.ndarray:
    """Parity of the number of hashes in each of ``bits`` slots, as longs."""
    slots = np.bincount((ngrams & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(slots.astype(np.uint8)).view(np.int64)


def postings(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Per document and band: set size, digest of the set, its rare n-grams
    (``keys``) and ``bitmap``.

    Band ``b`` is for sets of fewer than ``2^b`` n-grams and at least half as many.
    A set that can match larger ones of the next band is there as well (``guest``)."""
    classes = slot_classes(docs, width)

    def build():
        def step(batch: pa.RecordBatch) -> pa.RecordBatch:
            rows = []
            for row, text in enumerate(batch.column("body").to_pylist()):
                ngrams = shingle_set(text, width)
                size, band = len(ngrams), len(ngrams).bit_length()
                order = np.lexsort((ngrams, classes[slots_of(ngrams)]))
                digest = xxhash.xxh3_128_digest(ngrams.tobytes())
                for b, other in ((band, 0), (band + 1, 1 << band)):
                    if b == band or size * 100 >= percent * other:
                        # So many n-grams it shares at least with any set like it
                        # (of the next band: with any that has ``other`` or more).
                        common = max(-(-size * percent // 100), -(-(size + other) * percent // (100 + percent)))
                        rare = ngrams[order[: size - common + 1]].view(np.int64)
                        rows.append((row, size, digest, b, b > band, rare, bitmap(ngrams, max(64, 1 << b)), bitmap(ngrams, min(max(64, 1 << b), SHORT_BITS))))
            at, sizes, digests, bands, guests, *lists = zip(*rows)
            lists = [pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, x)]), pa.int32()), pa.array(np.concatenate(x))) for x in lists]
            return pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").take(pa.array(at)), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                    pa.array(bands, pa.int32()), pa.array(guests, pa.bool_()), *lists,
                ],
                ["doc_id", "n_shingles", "digest", "band", "guest", "keys", "bitmap", "short"],
            )

        return step

    schema = "doc_id long, n_shingles long, digest binary, band int, guest boolean, keys array<long>, bitmap array<long>, short array<long>"
    return map_slices(docs, "body", build, schema)


def can_match(x: str, y: str, percent: int, bitmap: str = "bitmap") -> Column:
    """Whether sizes and bitmaps allow the threshold.

    Bitmaps differ in no more bits than the sets do in n-grams, which bounds the
    overlap from above."""
    a, b = F.col(f"{x}.n_shingles"), F.col(f"{y}.n_shingles")
    bits = F.zip_with(f"{x}.{bitmap}", f"{y}.{bitmap}", lambda p, q: F.bit_count(p.bitwiseXOR(q)))
    differ = F.aggregate(bits, F.lit(0), lambda total, n: total + n)
    return (a * 100 >= b * percent) & (b * 100 >= a * percent) & (differ * (100 + percent) <= (a + b) * (100 - percent))


def matching(pairs: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs of ``a`` and ``b`` whose whole sets reach the threshold."""

    def build():
        last = {}

        def first_set(text: bytes) -> np.ndarray:
            if last.get("text") != text:
                last.update(text=text, set=shingle_set(text, width))
            return last["set"]

        def linked(text_a: bytes, text_b: bytes) -> bool:
            x, y = first_set(text_a), shingle_set(text_b, width)
            both = len(np.intersect1d(x, y, assume_unique=True))
            return both > 0 and 100 * both >= percent * (len(x) + len(y) - both)

        def step(batch: pa.RecordBatch) -> pa.RecordBatch:
            texts = (batch.column(c).to_pylist() for c in ("body_a", "body_b"))
            return batch.select(["a", "b"]).filter(pa.array(map(linked, *texts), pa.bool_()))

        return step

    # Stored first, so that Spark knows how many there are and moves only their texts.
    pairs = saved(pairs.distinct(), "pairs")

    def side(n: str) -> DataFrame:
        rows = docs.select(F.col("doc_id").alias(n), F.col("body").alias(f"body_{n}"))
        return rows.join(pairs.select(n).distinct(), n, "left_semi")

    # Joined on ``a`` last, pairs of one first document arrive together.
    texts = pairs.join(side("b"), "b").join(side("a"), "a")
    return map_slices(texts, "body_b", build, "a long, b long")


def similar_documents(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", width: int = 5, percent: int = 80
) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of at least ``percent`` /
    100 of their sets of ``width``-word n-grams.  No link is lost.

    Returns per row ``doc_id``, ``n_shingles`` (set size) and ``component_id``, the
    smallest id reachable by links.  A text with fewer words is one n-gram; NULL
    texts and texts without words have none and stay alone, as do rows without an
    id, whose group is NULL.  Rows that share an id are grouped by their own texts.
    Other columns are ignored, and an empty table gives an empty result.
    """
    docs = docs.select(F.col(id_column).cast("long").alias("doc_id"), utf8(text_column).alias("body"))
    posted = saved(postings(docs, width, percent), "postings")
    table = posted.where("not guest").select("doc_id", "n_shingles", "digest")
    known = table.where("doc_id is not null and n_shingles > 0")
    first = saved(known.groupBy("digest").agg(F.min("doc_id").alias("doc_id")), "distinct-sets")
    signs = posted.select("doc_id", "n_shingles", "band", "bitmap")

    tiles = posted.join(first, ["digest", "doc_id"], "left_semi").select("doc_id", "band", F.explode("keys").alias("key"))
    tiles = tiles.select("doc_id", "band", F.xxhash64("band", "key").alias("tile"))
    tiles = tiles.withColumn("size", F.count("*").over(Window.partitionBy("tile"))).where("size > 1")
    tiles = saved(tiles, "tiles")
    weight = tiles.groupBy("doc_id").agg(F.sum("size").alias("weight"))
    middle = tiles.join(weight, "doc_id").groupBy("tile").agg(F.max_by("doc_id", F.struct("weight", "doc_id")).alias("middle"))
    middle = saved(middle, "tile-middles")
    stars = tiles.join(middle, "tile").where("doc_id <> middle")
    stars = stars.select(F.col("middle").alias("a"), F.col("doc_id").alias("b"), "band").distinct()
    side = lambda n: signs.withColumnRenamed("doc_id", n).alias(n)

    def candidates(pairs: DataFrame) -> DataFrame:
        both = pairs.join(side("a"), ["a", "band"]).join(side("b"), ["b", "band"])
        return both.where(can_match("a", "b", percent)).select("a", "b")

    links = saved(matching(candidates(stars), docs, width, percent), "star-links")

    group = connected_components(links)
    placed = tiles.join(group.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    placed = placed.select("tile", "doc_id", "band", F.coalesce("component", "doc_id").alias("component"))
    middle = middle.join(group.withColumnRenamed("node", "middle"), "middle", "left")
    middle = middle.select("tile", "middle", F.coalesce("component", "middle").alias("main"))
    # The middle of a tile has been compared with all others there.
    placed = placed.join(middle, "tile").where("doc_id <> middle").drop("middle")
    placed = saved(placed.withColumn("main", F.col("component") == F.col("main")), "placed")
    groups = placed.groupBy("tile").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    apart = saved(placed.join(groups.where("low < high").select("tile"), "tile"), "open-tiles")
    met = apart.groupBy("doc_id").agg(F.slice(F.array_sort(F.collect_set("tile")), 1, FIRST_TILES).alias("tiles"))
    shorts = posted.select("doc_id", "n_shingles", "band", "short")
    apart = saved(apart.join(shorts, ["doc_id", "band"]).join(met, "doc_id"), "open-tile-sets")
    first_common = F.array_min(F.array_intersect("x.tiles", "y.tiles"))
    rest = (
        apart.where("not main").alias("x")
        .join(apart.alias("y"), "tile")
        .where("x.component <> y.component and (y.main or x.doc_id < y.doc_id)")
        .where(can_match("x", "y", percent, "short"))
        # Near copies meet in many tiles and count in one of them.
        .where(first_common.isNull() | (first_common == F.col("tile")))
        .select(F.col("x.doc_id").alias("a"), F.col("y.doc_id").alias("b"), F.col("x.band").alias("band"))
        .distinct()
    )
    group = connected_components(links.union(matching(candidates(rest), docs, width, percent))).withColumnRenamed("node", "doc_id")
    component = F.coalesce("component", "doc_id").alias("component_id")
    named = saved(first.join(group, "doc_id", "left").select("digest", component), "named-sets")
    alone = table.where("doc_id is null or n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return known.join(named, "digest").select("doc_id", "n_shingles", "component_id").union(alone)
