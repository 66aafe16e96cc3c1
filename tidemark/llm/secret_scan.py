"""Secrets in texts: known forms and strings that pass for random.

Known forms are found by pattern: assignments to names such as ``password``,
access keys and long hexadecimal runs.  Any other unbroken string of at least
``SHORTEST`` characters goes through a battery of tests: how evenly it uses the
alphabet of its inferred encoding (chi-squared), how often neighbours change
between the lower and upper half of that alphabet (runs), and whether
neighbours correlate (serial correlation).  How much likelier its characters
are by pure chance than by the character frequencies of the table bounds the
probability that ordinary writing looks as random: a ratio of r or more comes
up at most once in r strings.  These probabilities are judged together, for
each class of lengths, with the Benjamini-Hochberg rule over the whole table,
so that the share of false finds stays bounded.

Everything is built from Spark's own expressions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{12,}"
HEX = r"[0-9a-f]{32,}"
SHORTEST = 20
# Matches of a text that are handled together.
CHUNK = 100
STRING = rf"[A-Za-z0-9+/_-]{{{SHORTEST},}}"

DIGITS = "0123456789"
LOWER = "abcdefghijklmnopqrstuvwxyz"
UPPER = LOWER.upper()
# Encodings from the narrowest to the widest alphabet: name, test, alphabet.
ENCODINGS = [
    ("decimal", r"^[0-9]+$", DIGITS),
    ("hex", r"^([0-9a-f]+|[0-9A-F]+)$", DIGITS + "abcdef"),
    ("letters", r"^([a-z]+|[A-Z]+|[A-Z][a-z]+)$", LOWER),
    ("base32", r"^([a-z0-9]+|[A-Z0-9]+)$", LOWER + DIGITS),
    ("base64", r"", UPPER + LOWER + DIGITS + "+/-_"),
]
# Ordinary names and paths hold whole numbers, capitalised words and separators.
# So a run of digits speaks for chance only where it starts and where a letter
# follows it, a run of capitals only where it starts, and a separator never.
SILENT = r"(?<=[0-9])[0-9](?![A-Za-z])|(?<=[A-Z])[+/_-]?[A-Z]|[+/_-]"
# Evenness may lie this many standard deviations off; its distribution is skewed.
MOST_UNEVEN = 6.0
# Runs and serial correlation may lie this many standard deviations off.
MOST_DEVIATION = 3.3
FALSE_SHARE = 0.01
# Added to every character's share, summed over the texts: none is impossible.
LEAST_SHARE = 0.01
LEVELS_PER_UNIT = 4


def bound(value: Column, use) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def chunked(items: Column) -> Column:
    """An array cut into arrays of ``CHUNK`` items, at least one.

    Appending to an array or text copies it, so long ones are built from chunks.
    """
    last = F.greatest(F.floor((F.size(items) - 1) / CHUNK), F.lit(0)).cast("int")
    return F.transform(F.sequence(F.lit(0), last), lambda i: F.slice(items, i * CHUNK + 1, CHUNK))


def running(items: Column, step) -> Column:
    """For each item what ``step`` gives over all items before it, from 0, and then
    what it gives over all."""
    add = lambda found, item: F.concat(found, F.array(step(F.element_at(found, -1), item)))
    return F.aggregate(items, F.array(F.lit(0)), add)


def spans(text: Column, pattern: str, kind: str, fits=None) -> Column:
    """Leftmost non-overlapping matches as structs start, end, kind, found.

    Offsets count code points.  They follow from the lengths of the matches
    and of the pieces between them.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pieces = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), found.alias("found"))
    empty = F.expr("cast(array() as array<struct<start:int,end:int,kind:string,found:string>>)")

    def span(start: Column, end: Column, found: Column) -> Column:
        return F.struct(start.alias("start"), end.alias("end"), F.lit(kind).alias("kind"), found.alias("found"))

    def add(state: Column, piece: Column) -> Column:
        start = state["at"] + F.char_length(piece["gap"])
        end = start + F.char_length(piece["found"])
        good = piece["found"].isNotNull() if fits is None else fits(piece["found"])
        new = F.concat(state["spans"], F.array(span(start, end, piece["found"])))
        return F.struct(F.coalesce(end, state["at"]).alias("at"), F.when(good, new).otherwise(state["spans"]).alias("spans"))

    def placed(chunks: Column) -> Column:
        starts = F.slice(running(chunks, lambda at, chunk: at + chunk["at"]), 1, F.size(chunks))
        shift = lambda by: lambda s: span(s["start"] + by, s["end"] + by, s["found"])
        return F.flatten(F.zip_with(chunks, starts, lambda chunk, by: F.transform(chunk["spans"], shift(by))))

    walk = lambda chunk: F.aggregate(chunk, F.struct(F.lit(0).alias("at"), empty.alias("spans")), add)
    walked = bound(pieces, lambda all_pieces: F.transform(chunked(all_pieces), walk))
    return F.when(text.rlike(pattern), bound(walked, placed)).otherwise(empty)


def character_shares(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """One row with the share of each character of the widest alphabet in a text,
    summed over all texts; columns are named by place in that alphabet.

    Every text has the same weight, so that a long one does not set the
    frequencies for all.
    """
    texts = docs.select(F.regexp_replace(text_column, SILENT, "").alias("telling"))
    # Capitals, digits and marks are rare: a short text holds all of them, and the
    # whole one is searched for small letters only.
    rare = F.regexp_replace("telling", "[^A-Z0-9+/_-]+", "").alias("rare")
    texts = texts.select("telling", rare, F.nullif(F.char_length("telling"), F.lit(0)).alias("n"))

    def share(c: str) -> Column:
        text = F.col("telling" if c in LOWER else "rare")
        found = F.octet_length(text) - F.octet_length(F.replace(text, F.lit(c), F.lit("")))
        return 1 - (F.col("n") - found) / F.col("n")

    return texts.agg(*[F.sum(share(c)).alias(str(i)) for i, c in enumerate(ENCODINGS[-1][2])])


def chance_odds(docs: DataFrame, text_column: str = "text") -> dict[str, list[float]]:
    """For each encoding, how much likelier each character of its alphabet is by
    chance than in the texts of a table, as logarithms."""
    found = character_shares(docs, text_column).first()
    shares = dict(zip(ENCODINGS[-1][2], (x or 0.0 for x in found)))
    odds = {}
    for name, _, letters in ENCODINGS:
        fold = len(letters) < 62
        use = [shares[c] + (shares[c.upper()] if fold and c.isalpha() else 0.0) + LEAST_SHARE for c in letters]
        odds[name] = [math.log(sum(use) / len(use) / x) for x in use]
    return odds


def randomness(found: Column, odds: dict[str, list[float]]) -> Column:
    """Test results of one string: ``level`` (minus the logarithm of the chance
    that ordinary writing looks as random, in steps) and ``passes`` (whether
    evenness, runs and serial correlation agree with chance)."""
    values = lambda name: F.array(*[F.lit(x) for x in odds[name]])
    size = F.lit(len(ENCODINGS[-1][2]))
    alphabet = F.lit(ENCODINGS[-1][2])
    weights = values(ENCODINGS[-1][0])
    for name, test, letters in reversed(ENCODINGS[:-1]):
        size = F.when(found.rlike(test), F.lit(len(letters))).otherwise(size)
        alphabet = F.when(found.rlike(test), F.lit(letters)).otherwise(alphabet)
        weights = F.when(found.rlike(test), values(name)).otherwise(weights)
    folded = F.when(size < 62, F.lower(found)).otherwise(found)

    def tests(s: Column) -> Column:
        n = F.size(s["codes"]).cast("double")
        k = s["size"].cast("double")
        counts = F.transform(
            F.array_distinct(s["codes"]), lambda c: F.size(F.filter(s["codes"], lambda x: x == c)).cast("double")
        )
        total = lambda values: F.aggregate(values, F.lit(0.0), lambda a, x: a + x)
        chi = total(F.transform(counts, lambda c: c * c)) * k / n - n
        uneven = (chi - (k - 1)) / F.sqrt(2 * (k - 1))
        level = total(F.transform(s["telling"], lambda c: F.element_at(s["weights"], c)))
        pairs = F.arrays_zip(
            F.slice(s["codes"], 1, F.size(s["codes"]) - 1).alias("a"), F.slice(s["codes"], 2, F.size(s["codes"])).alias("b")
        )
        middle = (k + 1) / 2
        changes = F.size(F.filter(pairs, lambda p: (p["a"] > middle) != (p["b"] > middle))).cast("double")
        high = F.size(F.filter(s["codes"], lambda c: c > middle)).cast("double")
        expected = 2 * high * (n - high) / n
        runs = (changes - expected) / F.sqrt(F.greatest(expected * (expected - 1) / (n - 1), F.lit(1.0)))
        mean = total(F.transform(s["codes"], lambda c: c.cast("double"))) / n
        spread = total(F.transform(s["codes"], lambda c: (c - mean) * (c - mean)))
        serial = total(F.transform(pairs, lambda p: (p["a"] - mean) * (p["b"] - mean))) / F.greatest(spread, F.lit(1e-9))
        return F.struct(
            F.floor(F.greatest(F.least(level, F.lit(100.0)), F.lit(0.0)) * LEVELS_PER_UNIT).cast("int").alias("level"),
            (
                (uneven < MOST_UNEVEN)
                & (F.abs(runs) < MOST_DEVIATION)
                & (F.abs(serial) * F.sqrt(n) < MOST_DEVIATION)
                & (spread > 0)
            ).alias("passes"),
        )

    codes = lambda string: F.transform(F.split(string, ""), lambda c: F.instr(alphabet, c))
    telling = F.filter(codes(F.regexp_replace(folded, SILENT, "")), lambda c: c > 0)
    state = F.struct(codes(folded).alias("codes"), telling.alias("telling"), weights.alias("weights"), size.alias("size"))
    return F.element_at(F.transform(F.array(state), tests), 1)


def length_class(found: Column) -> Column:
    """Lengths by powers of two, all from 256 on together."""
    return F.least(F.floor(F.log2(F.char_length(found))), F.lit(8)).cast("int")


def tested(text: Column, odds: dict[str, list[float]]) -> Column:
    """Strings of a text with their test results."""
    return F.transform(
        spans(text, STRING, "random"),
        lambda s: F.struct(s.alias("span"), length_class(s["found"]).alias("class"), randomness(s["found"], odds).alias("test")),
    )


def least_levels(docs: DataFrame, odds: dict[str, list[float]], text_column: str = "text") -> dict[int, int]:
    """Benjamini-Hochberg limits over all strings of a table.

    One level per class of lengths; the numbers collected are at most the
    classes (5), the counts behind them at most classes times levels.
    """
    strings = docs.where(F.col(text_column).rlike(STRING)).select(F.explode(tested(F.col(text_column), odds)).alias("s"))
    counts = strings.groupBy("s.class", "s.test.level").count()
    everything = Window.partitionBy("class")
    ranked = counts.select(
        "class",
        "level",
        F.sum("count").over(everything).alias("all"),
        F.sum("count").over(everything.orderBy(F.desc("level"))).alias("rank"),
    )
    passing = F.exp(-F.col("level") / LEVELS_PER_UNIT) * F.col("all") <= FALSE_SHARE * F.col("rank")
    return {r["class"]: r["level"] for r in ranked.where(passing).groupBy("class").agg(F.min("level").alias("level")).collect()}


def secret_spans(text: Column, limits: dict[int, int], odds: dict[str, list[float]]) -> tuple[Column, Column]:
    """Spans of known forms, and spans of other strings found to be random.

    Both are arrays of start, end, kind, found, ordered by start.  A string
    that overlaps a known form is not reported again.
    """
    text = F.coalesce(text, F.lit(""))
    long_value = lambda found: F.char_length(F.regexp_extract(found, ASSIGN, 2)) >= 8
    known = F.concat(spans(text, ASSIGN, "assign", long_value), spans(text, ACCESS, "access"), spans(text, HEX, "hex"))
    rank = lambda s: F.when(s["kind"] == "assign", 0).when(s["kind"] == "access", 1).otherwise(2)
    order = lambda a, b: (
        F.when(a["start"] != b["start"], a["start"] - b["start"]).otherwise(rank(a) - rank(b)).cast("int")
    )
    known = F.array_sort(known, order)
    if not limits:
        return known, F.filter(known, lambda s: F.lit(False))
    limit = F.create_map(*[F.lit(x) for pair in limits.items() for x in pair])
    random = F.filter(
        tested(text, odds), lambda s: s["test"]["passes"] & (s["test"]["level"] >= F.element_at(limit, s["class"]))
    )
    return known, F.transform(random, lambda s: s["span"])


def scan_secrets(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Find secrets in every text.

    Returns ``row`` (the input row as a struct), ``known`` and ``random``:
    arrays of structs start, end, kind, found with offsets in code points.
    Random strings that overlap a known form are left out.  NULL and empty
    texts have no spans.
    """
    odds = chance_odds(docs, text_column)
    limits = least_levels(docs, odds, text_column)
    known, random = secret_spans(F.col(text_column), limits, odds)
    apart = F.filter(
        "random",
        lambda s: ~F.exists("known", lambda k: (k["start"] < s["end"]) & (s["start"] < k["end"])),
    )
    return docs.select(F.struct("*").alias("row"), known.alias("known"), random.alias("random")).select(
        "row", "known", apart.alias("random")
    )


def masked(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """The text with every span replaced by ``mark``; overlapping spans share one.

    ``spans`` come in the order of their starts."""

    def cut(chunk: Column, first: Column, last: Column) -> Column:
        """The text from ``first`` to ``last``, without the spans of a chunk."""

        def add(state: Column, span: Column) -> Column:
            gap = F.substring(state["part"], state["at"] - first + 1, F.greatest(span["start"] - state["at"], F.lit(0)))
            new = F.when(span["start"] >= state["at"], F.concat(state["text"], gap, F.lit(mark))).otherwise(state["text"])
            return F.struct(F.greatest(state["at"], span["end"]).alias("at"), new.alias("text"), state["part"].alias("part"))

        part = F.substring(text, first + 1, last - first)
        start = F.struct(first.alias("at"), F.lit("").alias("text"), part.alias("part"))
        return F.aggregate(chunk, start, add, lambda state: state["text"])

    def joined(s: Column) -> Column:
        count = F.size(s["chunks"])
        limits = F.arrays_zip(F.slice(s["ends"], 1, count).alias("first"), F.slice(s["ends"], 2, count).alias("last"))
        parts = F.zip_with(s["chunks"], limits, lambda chunk, limit: cut(chunk, limit["first"], limit["last"]))
        rest = F.substring(text, F.element_at(s["ends"], -1) + 1, F.char_length(text))
        return F.concat(F.array_join(parts, ""), rest)

    last_end = lambda at, chunk: F.greatest(at, F.array_max(F.transform(chunk, lambda s: s["end"])))
    state = lambda chunks: F.struct(chunks.alias("chunks"), running(chunks, last_end).alias("ends"))
    whole = bound(bound(bound(spans, chunked), state), joined)
    return F.when(F.size(spans) == 0, text).otherwise(whole)
