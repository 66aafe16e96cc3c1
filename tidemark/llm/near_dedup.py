"""Near-duplicate documents from bottom-k sketches of word shingles.

One hash function orders all shingles.  A document's sketch holds its ``keep``
lowest hashes.  Two sets whose Jaccard similarity is at least 0.8 differ in so
few places that, somewhere in the common order, three hashes in a row belong
to both (for sets that fit the sketch this is certain, for longer ones it
fails with a probability near 1e-8).  Runs of three retained hashes are
therefore the keys of the inverted lists; unlike single shingles they stay
rare however large the corpus is.

Within a list, documents are not paired with each other.  First every document
is compared with the most central document of each of its lists, which joins
large groups of copies in a star.  Only documents that are still outside the
main group of a list are then compared with the others in it.  Candidates pass an estimate from the
union of both sketches, and the full shingle sets decide.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.components import connected_components
from tidemark.llm.shared import map_batches, utf8
from tidemark.session import saved

RUN = 3
FACTOR = np.uint64(0x9E3779B97F4A7C15)
MIX = (np.uint64(0xFF51AFD7ED558CCD), np.uint64(0xC4CEB9FE1A85EC53))
SHIFT = np.uint64(33)

# Signature of 128 parity bits: two sets of similarity 0.8 differ in about 13
# of them; 34 lies six standard deviations above.
BITS = 128
MOST_BITS = 34
# Bits of an odd sketch.
ODD_BITS = 1024


def word_hashes(text: bytes) -> np.ndarray:
    """64-bit hashes of the words of a UTF-8 text.

    Letters A-Z count as lower case; words are separated by ASCII white space.
    """
    words = text.lower().split()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def shingle_set(text: bytes, width: int) -> np.ndarray:
    """Sorted distinct hashes of the ``width``-word shingles of a UTF-8 text.

    A text with fewer words is one shingle; one without words has none.
    """
    codes = word_hashes(text)
    if not len(codes):
        return codes
    width = min(width, len(codes))
    h = np.full(len(codes) - width + 1, width, np.uint64)
    for i in range(width):
        h = h * FACTOR + codes[i : len(codes) - width + 1 + i]
    for factor in MIX:
        h = (h ^ (h >> SHIFT)) * factor
    h = np.sort(h ^ (h >> SHIFT))  # np.unique builds a hash table first and takes longer
    return h[np.append(True, h[1:] != h[:-1])]


def signature(hashes: np.ndarray) -> np.ndarray:
    """Parity of the lowest hash in each of 128 equal slices, as two longs.

    Adding one element changes one bit at most.
    """
    slices = (hashes >> np.uint64(57)).astype(np.int64)
    first = np.flatnonzero(np.diff(slices, prepend=-1))
    bits = np.zeros(BITS, np.uint8)
    bits[slices[first]] = (hashes[first] & np.uint64(1)).astype(np.uint8)
    return np.packbits(bits).view(np.int64)


def odd_sketch(hashes: np.ndarray) -> np.ndarray:
    """Parity of the number of hashes in each of 1024 slots, as longs.

    Two sets differ in at least as many elements as their sketches do in bits.
    """
    slots = (hashes & np.uint64(ODD_BITS - 1)).astype(np.int64)
    return np.packbits((np.bincount(slots, minlength=ODD_BITS) & 1).astype(np.uint8)).view(np.int64)


def sketches(docs: DataFrame, width: int, keep: int) -> DataFrame:
    """Per document: set size, digest of the set, signature and sketches."""

    def build():
        def step(batch: pa.RecordBatch) -> pa.RecordBatch:
            sets = [shingle_set(t, width) for t in batch.column(1).to_pylist()]
            signs = np.array([signature(s) for s in sets]).reshape(-1, 2)
            lowest = [s[:keep].view(np.int64) for s in sets]
            ends = np.cumsum([0, *map(len, lowest)])
            return pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()),
                    pa.array(signs[:, 0]),
                    pa.array(signs[:, 1]),
                    pa.array([odd_sketch(s) for s in sets], pa.list_(pa.int64())),
                    pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(lowest))),
                ],
                ["doc_id", "n_shingles", "digest", "sign_a", "sign_b", "odd", "sketch"],
            )

        return step

    return map_batches(
        docs,
        build,
        "doc_id long, n_shingles long, digest binary, sign_a long, sign_b long, odd array<long>, sketch array<long>",
    )


def run_keys(keep: int) -> Column:
    """Hashes of all runs of three neighbours in the sketch.

    A sketch that holds the whole set counts as a ring, so that a single
    difference cannot cut its few hashes into runs that are too short.
    """
    sketch = F.col("sketch")
    ring = F.when(F.col("n_shingles") <= keep, F.concat(sketch, F.slice(sketch, 1, RUN - 1))).otherwise(sketch)
    return F.transform(
        F.sequence(F.lit(1), F.size(ring) - (RUN - 1)),
        lambda i: F.xxhash64(*[F.element_at(ring, i + j) for j in range(RUN)]),
    )


def alike(a: str, b: str, percent: int) -> Column:
    """Cheap necessary conditions for a link: sizes and signatures."""
    return (
        (F.col(f"{a}.n_shingles") * 100 >= F.col(f"{b}.n_shingles") * percent)
        & (F.col(f"{b}.n_shingles") * 100 >= F.col(f"{a}.n_shingles") * percent)
        & (
            F.bit_count(F.col(f"{a}.sign_a").bitwiseXOR(F.col(f"{b}.sign_a")))
            + F.bit_count(F.col(f"{a}.sign_b").bitwiseXOR(F.col(f"{b}.sign_b")))
            <= MOST_BITS
        )
    )


def few_differences(a: str, b: str, percent: int) -> Column:
    """Exact necessary condition for a link: the odd sketches differ in no more
    bits than sets of these sizes and that similarity differ in elements."""
    bits = [F.bit_count(F.col(f"{a}.odd")[i].bitwiseXOR(F.col(f"{b}.odd")[i])) for i in range(ODD_BITS // 64)]
    both = F.col(f"{a}.n_shingles") + F.col(f"{b}.n_shingles")
    return sum(bits[1:], bits[0]) * (100 + percent) <= both * (100 - percent)


def likely(pairs: DataFrame, table: DataFrame, percent: int, keep: int) -> DataFrame:
    """Keep pairs whose similarity, estimated from the lowest hashes of the
    union of both sketches, lies no more than six standard deviations below
    the threshold."""
    share = percent / 100
    least = share - 6 * (share * (1 - share) / keep) ** 0.5
    side = lambda n: table.select(F.col("doc_id").alias(n), F.col("sketch").alias(f"sketch_{n}"))
    # Hashes are unsigned; flipping the sign bit makes signed order agree.
    order = lambda c: F.transform(c, lambda x: x.bitwiseXOR(F.lit(-(2**63))))
    union = F.slice(F.array_sort(F.array_union(order(F.col("sketch_a")), order(F.col("sketch_b")))), 1, keep)
    common = F.array_intersect(order(F.col("sketch_a")), order(F.col("sketch_b")))
    return (
        pairs.join(side("a"), "a")
        .join(side("b"), "b")
        .withColumn("union", union)
        .where(F.size(F.array_intersect("union", common)) >= F.size("union") * least)
        .select("a", "b")
    )


def confirmed(pairs: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Keep pairs whose full shingle sets reach the similarity."""

    def build():
        last = {}

        def first_set(doc, text):
            if last.get("doc") != (doc, len(text)):
                last.update(doc=(doc, len(text)), set=shingle_set(text, width))
            return last["set"]

        def linked(a, text_a, text_b) -> bool:
            x, y = first_set(a, text_a), shingle_set(text_b, width)
            both = len(np.intersect1d(x, y, assume_unique=True))
            return both > 0 and 100 * both >= percent * (len(x) + len(y) - both)

        def step(batch: pa.RecordBatch) -> pa.RecordBatch:
            a, _, text_a, text_b = (c.to_pylist() for c in batch.columns)
            keep = pa.array(map(linked, a, text_a, text_b), pa.bool_())
            return batch.select(["a", "b"]).filter(keep)

        return step

    side = lambda n: docs.select(F.col("doc_id").alias(n), F.col("body").alias(f"body_{n}"))
    # Joined on ``a`` last, pairs of one first document arrive together.
    texts = pairs.join(side("b"), "b").join(side("a"), "a").select("a", "b", "body_a", "body_b")
    return map_batches(texts, build, "a long, b long")


def with_middle(members: DataFrame) -> DataFrame:
    """Add to every row the most central document of its list, as ``middle``."""
    named = [c for c in members.columns if c not in ("run", "central", "doc_id")]
    middle = members.groupBy("run").agg(F.max(F.struct("central", "doc_id", *named)).alias("middle"))
    return members.join(middle, "run").alias("x")


def near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    width: int = 5,
    percent: int = 80,
    keep: int = 48,
) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of at
    least ``percent`` / 100 (80 or more), directly or through others.

    Returns per row ``doc_id``, ``n_shingles`` (set size), ``component_id``
    (smallest id of the group) and ``kept`` (whether the row has that id).
    NULL and empty texts have no shingles and stay alone.  Rows that share an
    id count as one document: they get the same group.  A row without an id is
    linked with nothing, has no group, and is kept.  Other columns of ``docs``
    are ignored, and an empty table gives an empty result.
    """
    if percent < 80:
        raise ValueError("runs of three retained hashes find similarities of 80 % and more")
    docs = docs.select(F.col(id_column).cast("long").alias("doc_id"), utf8(text_column).alias("body"))
    table = saved(sketches(docs, width, keep), "sketches")

    known = table.where("doc_id is not null and n_shingles > 0")
    same = known.groupBy("digest").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("z"))
    copies = known.join(same.where("a < z"), "digest").where("doc_id > a").select("a", F.col("doc_id").alias("b"))
    copies = saved(copies.distinct(), "copies")
    # Sets of fewer than four shingles are only ever linked with equal sets.
    single = known.where("n_shingles >= 4").join(copies.select(F.col("b").alias("doc_id")), "doc_id", "left_anti")

    lists = single.select("doc_id", "n_shingles", "sign_a", "sign_b", F.explode(run_keys(keep)).alias("run"))
    sizes = lists.groupBy("run").agg(F.count("*").alias("size"), F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
    shared = saved(lists.join(sizes.where("low < high").select("run", "size"), "run"), "shared-runs")
    # The document whose runs most others have is the middle of its group.
    central = shared.groupBy("doc_id").agg(F.sum("size").alias("central"))
    members = saved(shared.drop("size").join(central, "doc_id"), "members")

    stars = with_middle(members).where("doc_id != middle.doc_id").where(alike("x", "middle", percent))
    stars = stars.select(F.col("middle.doc_id").alias("a"), F.col("doc_id").alias("b")).distinct()
    links = saved(confirmed(likely(stars, single, percent, keep), docs, width, percent), "star-links")
    groups = connected_components(links)

    placed = members.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left").withColumn(
        "component", F.coalesce("component", "doc_id")
    )
    open_runs = placed.groupBy("run").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    apart = placed.join(open_runs.where("low < high").select("run"), "run")
    apart = with_middle(apart).withColumn("main", F.col("component") == F.col("middle.component")).drop("middle")
    apart = saved(apart.join(single.select("doc_id", "odd"), "doc_id"), "open-runs")
    # Documents of the main group of a list need no comparison with each other.
    x, y = apart.where("not main").alias("x"), apart.alias("y")
    rest = (
        x.join(
            y,
            (F.col("x.run") == F.col("y.run"))
            & (F.col("y.main") | (F.col("x.doc_id") < F.col("y.doc_id")))
            & (F.col("x.component") != F.col("y.component"))
            & alike("x", "y", percent)
            & few_differences("x", "y", percent),
        )
        .select(F.col("x.doc_id").alias("a"), F.col("y.doc_id").alias("b"))
        .distinct()
    )
    more = confirmed(likely(rest, single, percent, keep), docs, width, percent)
    final = connected_components(copies.union(links).union(more)).withColumnRenamed("node", "doc_id")
    return (
        table.select("doc_id", "n_shingles")
        .join(final, "doc_id", "left")
        .select(
            "doc_id",
            "n_shingles",
            F.coalesce("component", "doc_id").alias("component_id"),
            F.coalesce(F.col("component") == F.col("doc_id"), F.lit(True)).alias("kept"),
        )
    )
