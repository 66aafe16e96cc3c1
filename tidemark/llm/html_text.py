"""Main text of web pages as the best-scoring run of blocks.

A page is read into blocks of text.  Each word adds a score and each tag takes
some away; the weights are log-odds, learned from pages with a marked article.
Where the author marked the article, the mark outweighs all words and tags of
the page.  A linear scan (Kadane's) finds the contiguous region with the highest
sum: the whole marked article, or else the best run of text.  Elements that are
never article text (menus, forms, adverts, comments and the like) are left out.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator, Set
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.shared import map_batches

# Raw text elements end only at their own end tag.
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|textarea|noscript|template|iframe|svg|title|select|object)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>"
    r"|<[!?/][^>]*>"
    r"|[^<]+|<",
    re.I | re.S,
)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|$)|display\s*:\s*none|aria-hidden\s*=\s*["']?true""", re.I)
SPACE = re.compile(r"\s+")
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp "
    "small span strike strong sub sup time tt u var wbr".split()
)
ASIDE = set("nav header footer aside form button menu dialog head".split())
# Words in class, id and role attributes that name something beside the article.
ASIDE_NAMES = set(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie "
    "cookies disqus footer header masthead menu modal nav navbar navigation newsletter notice notices popup promo promoted related "
    "replies reply share sharing sidebar social sponsor sponsored subscribe toolbar widget "
    "ad-container ad-slot ad-wrapper comment-body comment-list comments-area comments-list comments-section "
    "related-articles related-links related-posts share-buttons sidebar-left sidebar-right social-links".split()
)
# Of these, names that parts of an article may have for what they are about.
TOPICS = set("banner modal popup promoted related share sharing social toolbar widget".split())
# Before such a word, a name tells of the page's layout: no-sidebar, has-banner.
LAYOUT = set("has hide no non not with without".split())
MARKED = set("article main".split())
WHOLE = MARKED | {"html", "body"}
HEADINGS = set("header h1 h2 h3 h4 h5 h6".split())
DEFAULT = {"word": 1.0, "tag": -1.0, "link": -2.0}


def names_aside(name: str, inside: bool) -> bool:
    """Whether a class, id or role names something beside the article, as a
    whole or by its last word.  The header of an article belongs to it."""
    name = name.split("--")[0]
    *before, last = re.split(r"[^a-z0-9]+", name)
    if inside and (last == "header" or name in TOPICS):
        return False
    return name in ASIDE_NAMES or last in ASIDE_NAMES and not LAYOUT.intersection(before)


def set_aside(tag: str, attributes: str, inside: bool) -> bool:
    """Whether an element holds no article text.

    Within a marked article headers and headings hold its own headlines.
    """
    if tag in WHOLE:
        return False
    headline = inside and tag in HEADINGS
    if tag in ASIDE and not headline:
        return True
    if not attributes:
        return False
    if HIDDEN.search(attributes):
        return True
    if inside and tag in INLINE:  # such names are for styling, as in highlighted code
        return False
    names = " ".join(a or b or c for a, b, c in NAMES.findall(attributes)).lower()
    return not headline and any(names_aside(n, inside) for n in names.split())


def blocks(html: str) -> Iterator[tuple[str, int, int, bool, bool]]:
    """Text blocks in page order: text, tags before it, words in links, whether
    it lies in a marked article, and whether it is set aside.

    An element around the marked article is not set aside, whatever its name.
    Articles in elements beside another article are comments or teasers.
    """
    around: dict[str, set[int]] = {"article": set(), "main": set()}
    found = list(read_blocks(html, frozenset(), around))
    kept = around["main"] | (around["article"] if -1 not in around["article"] else set())
    return iter(found if kept <= {-1} else list(read_blocks(html, kept, around)))


def read_blocks(html: str, kept: Set[int], around: dict[str, set[int]]) -> Iterator[tuple[str, int, int, bool, bool]]:
    """Blocks of a page whose elements that start at ``kept`` are not set aside.

    ``around`` gets the starts of the set-aside elements around each kind of
    marked element, and -1 if one has none around it.
    """
    open_tags: list[tuple[str, bool, bool, int]] = []
    parts: list[str] = []
    tags = linked = 0

    def state():
        return open_tags[-1][1:3] if open_tags else (False, False)

    def block():
        nonlocal tags, linked
        text = SPACE.sub(" ", unescape("".join(parts))).strip()
        parts.clear()
        if text:
            found = (text, tags, linked, *state())
            tags = linked = 0
            return found
        linked = 0

    for m in TOKEN.finditer(html):
        tag = m[3]
        if tag is None:
            token = m[0]
            if token[0] != "<" or token == "<":
                parts.append(token)
                if any(t[0] == "a" for t in open_tags[-3:]):
                    linked += len(token.split())
            elif m[1]:
                tags += 1
            continue
        tag = tag.lower()
        tags += 1
        closing = bool(m[2])
        article, aside = state()
        leaves = closing or tag in VOID
        new_aside = not leaves and (aside or m.start() not in kept and set_aside(tag, m[4], article))
        if tag not in INLINE or new_aside != aside and not leaves:
            if found := block():
                yield found
        if closing:
            for i in range(len(open_tags) - 1, -1, -1):
                if open_tags[i][0] == tag:
                    if open_tags[i][2] != (open_tags[i - 1][2] if i else False) and (found := block()):
                        yield found
                    del open_tags[i:]
                    break
        elif tag not in VOID:
            if tag in ("p", "li", "dd", "dt", "td", "th", "tr", "option") and open_tags and open_tags[-1][0] == tag:
                open_tags.pop()
                article, aside = state()
                new_aside = aside or m.start() not in kept and set_aside(tag, m[4], article)
            if tag in MARKED and all(t[0] != "article" for t in open_tags):
                around[tag].update([t[3] for t in open_tags if t[2]] or [-1])
            open_tags.append((tag, article or tag in MARKED, new_aside, m.start()))
    if found := block():
        yield found


def learned_weights(pages: Iterable[str]) -> dict[str, float]:
    """Log-odds of words, tags and linked words between articles and the rest."""
    inside, outside = Counter(word=1, tag=1, link=1), Counter(word=1, tag=1, link=1)
    for html in pages:
        found = list(blocks(html))
        if any(article for *_, article, _ in found):
            for text, tags, linked, article, aside in found:
                side = inside if article and not aside else outside
                side.update(word=len(text.split()), tag=tags, link=linked)
    total_in, total_out = sum(inside.values()), sum(outside.values())
    if total_in == 3 or total_out == 3:
        return DEFAULT
    odds = {k: math.log(inside[k] / total_in / (outside[k] / total_out)) for k in DEFAULT}
    return {"word": max(odds["word"], 0.05), "tag": min(odds["tag"], -0.05), "link": min(odds["link"], -0.05)}


def block_scores(found: list[tuple[str, int, int, bool, bool]], weights: dict[str, float]) -> list[float]:
    """What each block adds to a region.

    A block outweighs the tags around it unless it is mostly links: a linked word
    takes away no more than it adds.  Elements set aside neither add nor take.
    On a page with a marked article each of its blocks outweighs all others.
    """
    scores = []
    for text, tags, linked, _, aside in found:
        words = len(text.split())
        gain = weights["word"] * words + max(weights["tag"] * tags, -weights["word"] * words / 2)
        gain += max(weights["link"] * linked, -weights["word"] * min(linked, words))
        scores.append(0.0 if aside else gain)
    if any(article and not aside for *_, article, aside in found):
        mark = 1.0 + sum(map(abs, scores))
        scores = [
            0.0 if aside else mark + abs(x) if article else -abs(x) for x, (*_, article, aside) in zip(scores, found)
        ]
    return scores


def best_region(scores: list[float]) -> tuple[int, int]:
    """Start and end of the contiguous region with the highest sum, the first of
    several; empty if no sum is above 0."""
    best, total, start = (0.0, 0, 0), 0.0, 0
    for i, score in enumerate(scores):
        total += score
        if total > best[0]:
            best = (total, start, i + 1)
        if total <= 0:
            total, start = 0.0, i + 1
    return best[1:]


def main_text(html: str, weights: dict[str, float]) -> str:
    """All blocks of the best region that are not set aside, joined by newlines."""
    found = list(blocks(html))
    start, end = best_region(block_scores(found, weights))
    return "\n".join(text for text, *_, aside in found[start:end] if not aside)


def fitted_weights(pages: DataFrame, html_column: str = "html", most_pages: int = 500) -> dict[str, float]:
    """Learn weights from ``most_pages`` different pages that mark their article.

    Takes those with the smallest hashes, so the weights do not depend on the order
    or the copies of the rows."""
    html = F.col(html_column)
    marked = pages.where(F.lower(html).contains("<article")).select(html.alias("html"), F.xxhash64(html).alias("hash"))
    chosen = [r.hash for r in marked.select("hash").distinct().orderBy("hash").limit(most_pages).collect()]
    sample = marked.where(F.col("hash").isin(chosen)).dropDuplicates(["hash"])
    return learned_weights(r.html for r in sample.toLocalIterator())


def extract_main_text(
    pages: DataFrame, weights: dict[str, float] = DEFAULT, html_column: str = "html", keys: tuple[str, ...] = ("page_id", "url")
) -> DataFrame:
    """Main text of every whole page.

    Returns the ``keys`` columns and ``text``: blocks in page order, joined by
    newlines, with character references decoded and white space inside a block
    turned into single spaces.  NULL, empty and unreadable pages give an empty
    text.  Rows are independent, so repeated rows and other columns do not
    matter and an empty table gives an empty result.
    """

    def build():
        def step(batch: pa.RecordBatch) -> pa.RecordBatch:
            texts = [main_text(h, weights) if h else "" for h in batch.column(batch.num_columns - 1).to_pylist()]
            return pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(texts, pa.string())], [*keys, "text"])

        return step

    kinds = {f.name: f.dataType.simpleString() for f in pages.schema}
    schema = ", ".join([*(f"{k} {kinds[k]}" for k in keys), "text string"])
    return map_batches(pages.select(*keys, F.col(html_column).alias("html")), build, schema)
