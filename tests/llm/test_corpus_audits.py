"""Source divergence, similarity groups and filter audits against plain models."""

import itertools
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm import models
from tidemark.llm import filter_audit, ngram_join, source_divergence
from tidemark.llm.near_dedup import shingle_set

DOCS = "doc_id long, text string, lang string, source string, part int, digest string"
TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD = [
    (900, None, "en", "a"), (901, "", "en", "b"), (902, " \t\n", None, None), (903, "One", "en", None),
    (904, "Größe ١٢٣ naïve_x-ray", "de", "a"), (905, "long words " * 30_000, "en", "a"), (906, "one", "xx", "only"),
]


def frame(spark, rows):
    """Documents with columns whose names the operators also use inside."""
    return spark.createDataFrame([(*r, 1, "x") for r in rows], DOCS)


def documents(seed, n=150):
    rnd = random.Random(seed)
    words = [f"w{a}{b}" for a in "abcdefghijklmnopqrst" for b in "aeiou"] + ["Über", "É", "A$", "X|Y"]
    rows = []
    for i in range(n):
        text = rnd.choice(rows)[1] if rows and rnd.random() < 0.3 else " ".join(rnd.choices(words[: rnd.choice([8, 60, 104])], k=rnd.choice([3, 40, 260])))
        rows.append((i, text.upper() if rnd.random() < 0.1 else text, rnd.choice(["en", "de", None]), rnd.choice("abcd")))
    return rows


def divergence(docs, least, most):
    """Every share of every term of every source, without any shortcut."""
    uses, found, langs = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for _, text, lang, source in docs:
        terms = Counter(TERM.findall((text or "").translate(models.LOWER)))
        lang, source = lang or "", source or ""
        langs[lang].add(source)
        uses[lang, source] += terms
        uses[lang, None] += terms
        found[lang].update(terms.keys())
    rows = []
    for lang, sources in langs.items():
        kept = [t for t, n in found[lang].items() if n >= least]
        total = {s: sum(uses[lang, s][t] for t in kept) for s in [*sources, None]}
        share = lambda s, t: 1 + 10**9 * (uses[lang, s][t] + 5) // (total[s] + 5 * len(kept))
        for s in sources:
            pairs = [(o, sum(abs(share(s, t) - share(o, t)) for t in kept)) for o in sources - {s}]
            terms = [(t, share(s, t) - share(None, t)) for t in kept if uses[lang, s][t] and share(s, t) > share(None, t)]
            order = lambda x: (-x[1], x[0].encode())
            rows += [(lang, s, "pair", *x, i) for i, x in enumerate(sorted(pairs, key=order), 1)]
            rows += [(lang, s, "term", *x, i) for i, x in enumerate(sorted(terms, key=order)[:most], 1)]
    return rows


@pytest.mark.parametrize("least", [1, 12, 1000])
def test_source_divergence(spark, least):
    rows = documents(least) + ODD
    got = source_divergence.source_divergence(frame(spark, rows), least_docs=least, most_terms=7).collect()
    assert Counter(map(tuple, got)) == Counter(divergence(rows, least, 7))


def test_shares_are_exact_beyond_64_bits(spark):
    row = spark.range(1).select(source_divergence.share("800000000000", "9000000000001", "7")).first()
    assert row[0] == 1 + 10**9 * 800000000005 // (9000000000001 + 35)


def near_copies(seed, n=160):
    rnd = random.Random(seed)
    words = [f"w{i}" for i in range(3000)]
    passage = rnd.choices(words, k=60)
    rows = []
    for i in range(n):
        if rows and rnd.random() < 0.6:  # a near copy with a few other words
            text = rnd.choice(rows)[1].split(" ")
            for _ in range(rnd.randrange(5)):
                text[rnd.randrange(len(text))] = rnd.choice(words)
        else:
            text = rnd.choices(words, k=rnd.choice([2, 5, 12, 80, 300, 1500]))
            if rnd.random() < 0.5:
                text[len(text) // 2 : len(text) // 2] = passage
        rows.append((i, " ".join(text), "en", "a"))
    return rows


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_similar_documents_equal_all_pairs(spark, seed):
    rows = near_copies(seed) + ODD
    got = ngram_join.similar_documents(frame(spark, rows + [(None, "no id here at all none", "en", "a")])).collect()
    assert [r[2] for r in got if r[0] is None] == [None]
    want = models.groups([r[:2] for r in rows], 5)
    assert {r[0]: (r[1], r[2]) for r in got if r[0] is not None} == want
    assert len({c for _, c in want.values()}) < len(rows) - 20


def test_similar_documents_around_the_threshold(spark):
    """Copies of one text with more and more words changed."""
    rnd = random.Random(4)
    words = [f"w{rnd.randrange(900)}" for _ in range(400)]
    rows = [(i, " ".join(f"x{rnd.random()}" if rnd.random() < i / 4000 else w for w in words), "en", "a") for i in range(150, 0, -1)]
    got = {r[0]: (r[1], r[2]) for r in ngram_join.similar_documents(frame(spark, rows)).collect()}
    assert got == models.groups([r[:2] for r in rows], 5)
    assert 1 < len({group for _, group in got.values()}) < len(rows)


@pytest.mark.parametrize("width", [2, 5])
def test_shingle_sets_of_odd_texts(width):
    texts = ["", " \t\n ", "One", "one two", "a b a b a b a b a b a b", "É é\x00 É\x0bé\x00", "long " * 3000, "x\u2003y z\x1cz  z"]
    for text in texts:
        words = text.encode().lower().split()
        n = min(width, len(words))
        want = {tuple(words[i : i + n]) for i in range(len(words) - n + 1) if n}
        got = shingle_set(text.encode(), width)
        assert got.dtype == np.uint64 and len(got) == len(want) and (got[1:] > got[:-1]).all()
        assert got.tolist() == shingle_set(f"\n{text} ".upper().encode() if text.isascii() else text.encode(), width).tolist()


def test_bitmaps_bound_the_differences():
    rnd = np.random.default_rng(1)
    for bits in (64, 256):
        x, y = (np.unique(rnd.integers(0, 2**64, n, dtype=np.uint64)) for n in (40, 200))
        y = np.union1d(x[:30], y)
        differ = np.bitwise_count(ngram_join.bitmap(x, bits) ^ ngram_join.bitmap(y, bits)).sum()
        assert differ <= len(np.setxor1d(x, y))


def audit(docs, labels):
    """Apply the filters in every order, one after the other."""
    first = {}
    for d, t, *_ in docs:
        first[t or ""] = min(first.get(t or "", d), d)

    def fails(doc):
        text = doc[1] or ""
        words = WORD.findall(text)
        return {
            "A": len(words) < 200,
            "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
            "D": bool(re.search("[#$%&*|]", text)),
            "E": first[text] < doc[0],
        }

    parts = defaultdict(list)
    for doc in docs:
        parts[doc[2] or ""].append((fails(doc), *labels.get(doc[0], (0, 0))))
    rows, shapley = [], Counter()
    for part, members in parts.items():
        for order in itertools.permutations("ABCDE"):
            left = members
            for step, f in enumerate(order, 1):
                kept = [m for m in left if not m[0][f]]
                gone = [m for m in left if m[0][f]]
                failing = sum(m[0][f] for m in members)
                only = sum(m[0][f] and sum(m[0].values()) == 1 for m in members)
                good, toxic = (sum(m[i] == 1 for m in gone) for i in (1, 2))
                rows.append((part, "".join(order), step, len(kept), len(gone), failing - len(gone), only, good, toxic))
                shapley[part, f] += len(gone)
                left = kept
    return [(*r, shapley[r[0], r[1][r[2] - 1]]) for r in rows]


def test_filter_audit(spark):
    rows = documents(7) + ODD
    labels = {r[0]: (r[0] % 2, int(r[0] % 5 == 0)) for r in rows if r[0] % 3}
    table = spark.createDataFrame([(d, *x) for d, x in labels.items()], "doc_id long, quality int, toxic int")
    got = filter_audit.filter_interactions(frame(spark, rows), table).collect()
    assert Counter(map(tuple, got)) == Counter(audit(rows, labels))


def test_positional_counts():
    words = np.random.default_rng(2).integers(0, 2**32, 1001, dtype=np.uint32)
    for n in (0, 1, 2, 3, 1001):
        want = [int((words[:n] >> np.uint32(b) & 1).sum()) for b in range(32)]
        assert filter_audit.positional_counts(words[:n]).tolist() == want


def test_empty_tables(spark):
    none, labels = frame(spark, []), spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert source_divergence.source_divergence(none).isEmpty()
    assert ngram_join.similar_documents(none).isEmpty()
    assert filter_audit.filter_interactions(none, labels).isEmpty()


def test_rows_that_share_an_id(spark):
    rows = [(1, "one two three", "en", "a")] * 2 + [(1, "another text", "en", "a"), (2, "one two three", "en", "b")]
    got = sorted(map(tuple, ngram_join.similar_documents(frame(spark, rows)).collect()))
    assert got == [(1, 1, 1), (1, 1, 1), (1, 1, 1), (2, 1, 1)]
    labels = spark.createDataFrame([(1, 1, 0), (1, 0, 1)], "doc_id long, quality int, toxic int")
    first = filter_audit.filter_interactions(frame(spark, rows), labels).where(F.col("filter_order") == "EABCD").where("step = 1").first()
    assert (first.kept, first.removed, first.good_lost, first.toxic_lost) == (3, 1, 0, 0)
