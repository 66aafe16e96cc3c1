"""Operators that choose by a score, against plain models of the score."""

import itertools
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tidemark.llm import html_text, language, secret_scan


def code_length(learned, text):
    """Bits of a text after one learned text, by dictionaries of byte contexts."""
    pad = b" " * language.ORDER
    counts = defaultdict(Counter)
    padded = pad + learned
    for i in range(len(pad), len(padded)):
        for order in range(language.ORDER + 1):
            counts[padded[i - order : i]][padded[i]] += 1
    bits, padded = 0.0, pad + text
    for i in range(len(pad), len(padded)):
        for order in range(language.ORDER, -1, -1):
            if seen := counts.get(padded[i - order : i]):
                total = sum(seen.values()) + len(seen)
                if n := seen[padded[i]]:
                    bits -= math.log2(n / total)
                    break
                bits -= math.log2(len(seen) / total)
        else:
            bits += 8
    return bits


def test_code_lengths_equal_a_plain_model():
    rnd = random.Random(5)
    text = lambda n: language.folded("".join(rnd.choices("abc é漢\n½", k=n)))
    learned = {"a": text(300), "b": text(40)}
    trees = {}
    for name, sample in learned.items():
        grams, n = np.unique(language.sequences([sample]), return_counts=True)
        trees[name] = language.ContextTree(grams, n)
    texts = [text(rnd.randrange(1, 60)) for _ in range(40)] + [bytes(range(256))]
    want = [[code_length(learned[name], t) for name in "ab"] for t in texts]
    assert np.allclose(language.ContextTrees(trees).bits(texts), want, rtol=1e-5)


def test_letters_are_told_by_category():
    assert [language.has_letter(t) for t in ["½²①Ⅷ 7_!", "7é", "漢", "ʰ", "", None]] == [False, True, True, True, False, False]


def test_long_texts_are_scored_in_pieces():
    long = "word " * 100_000
    found = list(language.blocks(pd.Series(["a", None, long, "12", "b"])))
    assert [i for where, _ in found for i in where] == [0, 2, 2, 2, 2, 2, 4]
    assert b"".join(p for _, pieces in found for p in pieces) == f"a {long}b ".encode()


def test_languages_of_empty_tables(spark):
    docs = spark.createDataFrame([("abc", "x"), ("abc", "x")], "text string, lang string")
    trees = language.train(docs)
    assert language.identify(docs.limit(0), trees).collect() == []
    assert {r.lang_pred for r in language.identify(docs, None).collect()} == {"und"}


def test_texts_are_scored_once_when_filtered_by_language(spark, capsys):
    docs = spark.createDataFrame([("the cat", "en"), ("die Katze", "de"), ("12", None)], "text string, lang string")
    found = language.identify(docs, language.train(docs)).where("lang_pred <> 'und' and score > 0")
    assert {r["row"].text: r.lang_pred for r in found.collect()} == {"the cat": "en", "die Katze": "de"}
    found.explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1


def test_region_is_the_best_of_all():
    rnd = random.Random(3)
    for _ in range(300):
        scores = [rnd.choice([-3.0, -1.0, 0.0, 1.0, 2.0]) for _ in range(rnd.randrange(12))]
        start, end = html_text.best_region(scores)
        sums = [sum(scores[a:b]) for a, b in itertools.combinations(range(len(scores) + 1), 2)]
        assert sum(scores[start:end]) == max([0.0, *sums])


@pytest.mark.parametrize(
    "part, want",
    [
        ('<pre><code>x = 1 <span class="hljs-comment"># one</span></code></pre>', "x = 1 # one"),
        ('<p class="share">How we share water</p>', "How we share water"),
        ('<section class="social"><p>Social life</p></section>', "Social life"),
        ('<p>Text</p><p class="ad">Buy now</p><div class="notice">We use cookies</div>', "Text"),
        ('<p>Text</p><ul><li class="comment">I liked it</li></ul>', "Text"),
    ],
)
def test_parts_of_marked_articles(part, want):
    page = f"<p>{'Before the article. ' * 50}</p><article>{part}</article><p>{'After it. ' * 50}</p>"
    assert html_text.main_text(page, html_text.DEFAULT) == want


def test_region_spans_all_marked_parts():
    page = f"<p>Before</p><article>One</article><p>{'Between. ' * 30}</p><article>Two</article><p>After</p>"
    assert html_text.main_text(page, html_text.DEFAULT).split("\n") == ["One", ("Between. " * 30).strip(), "Two"]


def test_weights_do_not_depend_on_the_order_of_pages(spark):
    page = lambda i: f"<nav><a>{'go ' * (i % 4 + 1)}</a></nav><article><p>{'word ' * (5 * i + 9)}</p></article>"
    rows = [(page(i),) for i in range(20)]
    weights = lambda rows: html_text.fitted_weights(spark.createDataFrame(rows, "html string"), most_pages=4)
    assert weights(rows) == pytest.approx(weights(rows[::-1] + rows[:7] * 9 + [(None,), ("<p>none</p>",)]))


def test_empty_page_table(spark):
    pages = spark.createDataFrame([], "page_id long, url string, html string, text string")
    assert html_text.extract_main_text(pages, html_text.fitted_weights(pages)).collect() == []


def test_masks_of_many_and_overlapping_spans(spark):
    rnd = random.Random(8)
    rows = []
    for i in range(60):  # up to several chunks of spans per text
        text = "".join(rnd.choices("ab é漢", k=rnd.choice([0, 5, 900])))
        starts = sorted(rnd.randrange(len(text)) for _ in range(rnd.choice([0, 1, 250]) if text else 0))
        rows.append((i, text, [(a, min(len(text), a + rnd.randrange(1, 9))) for a in starts]))
    table = spark.createDataFrame(rows, "i int, text string, spans array<struct<start:int,end:int>>")
    got = {r.i: r.text for r in table.select("i", secret_scan.masked(F.col("text"), F.col("spans"), "*").alias("text")).collect()}
    for i, text, spans in rows:
        at, want = 0, ""
        for start, end in spans:
            if start >= at:
                want += text[at:start] + "*"
            at = max(at, end)
        assert got[i] == want + text[at:]


def test_spans_of_many_matches(spark):
    text = "é" + " x1 yy22".join("-" * (i % 7) for i in range(700))
    table = spark.createDataFrame([(text,), ("none",), ("",)], "text string")
    long = lambda found: F.char_length(found) > 1
    got = [r[0] for r in table.select(secret_scan.spans(F.col("text"), "[0-9]+", "digits", long)).collect()]
    want = [(m.start(), m.end(), "digits", m[0]) for m in re.finditer("[0-9]+", text) if len(m[0]) > 1]
    assert [tuple(s) for s in got[0]] == want and got[1:] == [[], []]
