"""How far the sources of each language differ in the words they use.

Identical texts of a language are collapsed first: a text is tokenised once and
counts for every source as often as the source holds it.  The counts per source
and term stay sparse.  The distance of two sources is a sum over all terms of the
language, but only terms that both sources use need looking at together; what the
others add follows from the number of terms per count.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.shared import in_slices, text_parts
from tidemark.session import saved

# Terms are runs of letters a-z and of all characters beyond ASCII.
TERM_BYTES = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in range(256)).lower()
# Counts that a task holds before it hands them on.
MOST_COUNTS = 1_000_000
SCALE = 1_000_000_000
SMOOTHING = 5


def weighted_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``lang, source, term, docs, uses`` summed over many texts, each weighted by
    its number of copies per source."""
    docs, uses = defaultdict(Counter), defaultdict(Counter)

    def results():
        for key, found in docs.items():
            terms = list(found)
            counts = [pa.array(map(c[key].__getitem__, terms), pa.int64()) for c in (docs, uses)]
            names = [pa.array([k] * len(terms), pa.string()) for k in key]
            yield pa.RecordBatch.from_arrays(
                [*names, pa.array(terms, pa.binary()).cast(pa.string()), *counts], ["lang", "source", "term", "docs", "uses"]
            )
        docs.clear()
        uses.clear()

    for batch in batches:
        for part in in_slices(batch, "text"):
            for lang, body, sources in zip(*(part.column(c).to_pylist() for c in ("lang", "text", "sources"))):
                terms = Counter()
                for piece in text_parts(body):
                    terms.update(piece.translate(TERM_BYTES).split())
                for source in sources:
                    n, key = source["n"], (lang, source["source"])
                    docs[key].update(terms.keys() if n == 1 else dict.fromkeys(terms, n))
                    uses[key].update(terms if n == 1 else {t: n * c for t, c in terms.items()})
            if sum(map(len, docs.values())) > MOST_COUNTS:
                yield from results()
    yield from results()


def term_counts(rows: DataFrame) -> DataFrame:
    """``lang, source, term, docs, uses``: documents with the term, and its uses."""
    rows = rows.withColumn("digest", F.unhex(F.sha2("text", 256)))
    copies = rows.groupBy("lang", "digest", "source").agg(F.count("*").alias("n"))
    copies = copies.groupBy("lang", "digest").agg(F.collect_list(F.struct("source", "n")).alias("sources"))
    once = rows.groupBy("lang", "digest").agg(F.first("text").alias("text"))
    collapsed = once.join(copies, ["lang", "digest"]).select("lang", F.col("text").cast("binary"), "sources")
    found = collapsed.mapInArrow(weighted_counts, "lang string, source string, term string, docs long, uses long")
    return found.groupBy("lang", "source", "term").agg(F.sum("docs").alias("docs"), F.sum("uses").alias("uses"))


def share(uses: str, total: str, terms: str) -> Column:
    """Smoothed share of a term in billionths, exact for any counts."""
    top = f"CAST({SCALE} AS DECIMAL(10, 0)) * CAST({uses} + {SMOOTHING} AS DECIMAL(20, 0))"
    below = f"CAST(greatest({total} + {SMOOTHING} * {terms}, 1) AS DECIMAL(20, 0))"
    return F.expr(f"1 + ({top}) div {below}")


def ranked(found: DataFrame, part: str, most: int | None = None) -> DataFrame:
    """Rows of ``lang, source, item, value`` with their rank in the source."""
    place = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    found = found.withColumn("rank", place)
    found = found.where(F.col("rank") <= most) if most else found
    return found.select("lang", "source", F.lit(part).alias("part"), "item", "value", "rank")


def source_distances(used: DataFrame, sources: DataFrame) -> DataFrame:
    """``lang, source, item, value``: the summed differences of the shares of all
    terms, for every two sources of a language.

    ``used`` has the terms of each source with their ``share``; ``sources`` every
    source with ``rest``, the share of a term that it does not use, and ``terms``,
    the number of terms of the language."""
    # Terms of one source, taken as unused by the other, by equal shares.
    levels = used.groupBy("lang", "source", "share").agg(F.count("*").alias("n"))
    other = sources.select("lang", F.col("source").alias("item"), F.col("rest").alias("other_rest"))
    alone = (
        levels.join(other, "lang").where("source <> item")
        .groupBy("lang", "source", "item")
        .agg(F.sum(F.col("n") * F.abs(F.col("share") - F.col("other_rest"))).alias("value"), F.sum("n").alias("n"))
    )
    turned = alone.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "value", "n")
    one_sided = alone.union(turned).groupBy("lang", "source", "item").agg(F.sum("value").alias("one_sided"), F.sum("n").alias("n"))
    # Terms that both use were taken as unused by one, twice; put that right.
    x, y = used.alias("x"), used.alias("y")
    gap = lambda a, b: F.abs(F.col(a) - F.col(b))
    both = (
        x.join(y, ["lang", "term"]).where("x.source < y.source")
        .select(
            "lang", F.col("x.source").alias("source"), F.col("y.source").alias("item"),
            (gap("x.share", "y.share") - gap("x.share", "y.rest") - gap("y.share", "x.rest") + gap("x.rest", "y.rest")).alias("value"),
        )
        .groupBy("lang", "source", "item").agg(F.sum("value").alias("both"))
    )
    both = both.union(both.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "both"))
    pairs = sources.join(other, "lang").where("source <> item")
    unused = (F.col("terms") - F.coalesce("n", F.lit(0))) * F.abs(F.col("rest") - F.col("other_rest"))
    key = ["lang", "source", "item"]
    return pairs.join(one_sided, key, "left").join(both, key, "left").select(
        *key, (unused + F.coalesce("one_sided", F.lit(0)) + F.coalesce("both", F.lit(0))).alias("value")
    )


def source_divergence(
    docs: DataFrame,
    text_column: str = "text",
    lang_column: str = "lang",
    source_column: str = "source",
    least_docs: int = 30,
    most_terms: int = 50,
) -> DataFrame:
    """Compare the sources of every language by their shares of its terms.

    A language keeps the terms found in at least ``least_docs`` of its documents.
    A share is ``1 + floor(10^9 * (uses + 5) / (all uses + 5 * kept terms))``.
    Returns ``lang, source, part, item, value, rank``: in part ``pair`` every other
    source with the sum of all differences, in part ``term`` the ``most_terms``
    terms whose share exceeds the language's most.  Ranks go by value, then item.

    NULL texts, languages and sources count as empty texts.  Repeated rows count
    each.  A source without terms is compared like the others; a language with one
    source has no pairs.  An empty table gives no rows.
    """
    column = lambda c, name: F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name)
    rows = docs.select(column(lang_column, "lang"), column(source_column, "source"), column(text_column, "text"))
    counts = saved(term_counts(rows), "term-counts")
    kept = counts.groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.sum("uses").alias("lang_uses"))
    kept = saved(kept.where(F.col("docs") >= least_docs).drop("docs"), "kept-terms")
    langs = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_uses").alias("lang_total"))
    used = saved(counts.drop("docs").join(kept, ["lang", "term"]), "used-terms")
    totals = used.groupBy("lang", "source").agg(F.sum("uses").alias("total"))
    zero = lambda c: F.coalesce(c, F.lit(0)).alias(c)
    sources = (
        rows.select("lang", "source").distinct().join(langs, "lang", "left").join(totals, ["lang", "source"], "left")
        .select("lang", "source", zero("terms"), zero("total"), zero("lang_total"))
        .withColumn("rest", share("0", "total", "terms"))
    )
    sources = saved(sources, "sources")
    used = used.join(sources, ["lang", "source"]).withColumn("share", share("uses", "total", "terms"))
    above = used.withColumn("value", F.col("share") - share("lang_uses", "lang_total", "terms")).where("value > 0")
    above = above.select("lang", "source", F.col("term").alias("item"), "value")
    pairs = source_distances(used.select("lang", "source", "term", "share", "rest"), sources.select("lang", "source", "rest", "terms"))
    return ranked(pairs, "pair").union(ranked(above, "term", most_terms))
