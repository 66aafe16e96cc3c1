"""Language identification by prediction by partial matching.

Per language, counts of byte sequences form a context tree of up to ``ORDER``
preceding bytes.  A byte seen in the longest known context is coded with its share
there; otherwise an escape probability is paid and the next shorter context
decides, down to one in 256 for a byte never seen.  The language that codes a text
in the fewest bits wins.  After training the statistics are frozen.

Texts are coded in pieces, so memory does not grow with their length, and every
distinct sequence of a block is looked up once per language.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.functions import pandas_udf

from tidemark.llm.shared import map_batches

UNKNOWN = "und"
# Bytes of context; a context and its byte fill 32 bits.
ORDER = 3
# Characters in a piece of a text that is learned from.
PIECE = 2_000
# Characters in a piece of a text that is scored.
SCORED = 100_000
# Pieces scored together: a bound on memory.
BLOCK_BYTES = 2_000_000


def has_letter(text: str | None) -> bool:
    """Whether a text has a character of a Unicode letter category."""
    return bool(text) and any(map(str.isalpha, text))


def folded(text: str) -> bytes:
    """Lower-case UTF-8 with white space as single spaces, one after every word."""
    return f"{' '.join(text.lower().split())} ".encode()


def sequences(texts: list[bytes]) -> np.ndarray:
    """Every byte of the texts with the ``ORDER`` bytes before it, as one number;
    each text begins after spaces."""
    b = np.frombuffer(b"".join(b" " * ORDER + t for t in texts), np.uint8).astype(np.uint32)
    codes = (b[:-3] << 24) | (b[1:-2] << 16) | (b[2:-1] << 8) | b[3:]
    ends = np.cumsum([len(t) + ORDER for t in texts])[:-1]
    across = (ends[:, None] - np.arange(1, ORDER + 1)).ravel()
    return np.delete(codes, across)


def sampled(docs: DataFrame, characters: int) -> DataFrame:
    """Pieces of labelled texts, about ``characters`` of them per language.

    Pieces are chosen by a hash of their text and number, so long texts give
    some of theirs and leave room for others.  The first piece with the
    smallest hash is always taken: no language goes without any.
    """
    place = lambda key, i: F.pmod(F.xxhash64(key, i), F.lit(1 << 30))
    docs = docs.where(F.col("text").rlike(r"\S")).select("lang", "text", F.xxhash64("text").alias("key"), F.char_length("text").alias("size"))
    sizes = docs.groupBy("lang").agg(
        F.sum(F.col("size").cast("double")).alias("all"), F.min(place(F.col("key"), F.lit(0))).alias("least")
    )
    limit = characters / F.col("all") * (1 << 30)
    least = lambda i: (i == 0) & (place(F.col("key"), i) == F.col("least"))
    numbers = F.sequence(F.lit(0), F.floor((F.col("size") - 1) / PIECE).cast("int"))
    chosen = F.filter(numbers, lambda i: (place(F.col("key"), i) < limit) | least(i))
    pieces = docs.join(F.broadcast(sizes), "lang").select("lang", "text", F.explode(chosen).alias("i"))
    return pieces.select("lang", F.substring("text", F.col("i") * PIECE + 1, F.lit(PIECE)).alias("text"))


def sequence_counts(texts: DataFrame) -> DataFrame:
    """How often every byte sequence occurs in each language."""

    def build():
        def step(batch: pa.RecordBatch) -> pa.RecordBatch:
            langs, texts = (np.array(c.to_pylist(), object) for c in batch.columns)
            found = []
            for lang in np.unique(langs):
                grams, n = np.unique(sequences([folded(t) for t in texts[langs == lang]]), return_counts=True)
                found.append((np.full(len(grams), lang, object), grams.astype(np.int64), n))
            lang, grams, n = map(np.concatenate, zip(*found))
            return pa.RecordBatch.from_arrays([pa.array(lang, pa.string()), pa.array(grams), pa.array(n)], ["lang", "gram", "n"])

        return step

    return map_batches(texts, build, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def places(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each wanted value lies in sorted ``keys``, and whether it does."""
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


class ContextTree:
    """Frozen context tree of one language, as sorted tables per context length."""

    def __init__(self, grams: np.ndarray, n: np.ndarray):
        self.levels = []
        for order in range(ORDER, -1, -1):
            mask = np.uint32(256 ** (order + 1) - 1)
            keys, place = np.unique(grams.astype(np.uint32) & mask, return_inverse=True)
            counts = np.bincount(place, n)
            contexts, place = np.unique(keys >> 8, return_inverse=True)
            kinds = np.bincount(place)
            seen = np.bincount(place, counts) + kinds
            bits = np.log2(seen[place] / counts).astype(np.float32)
            self.levels.append((mask, keys, bits, contexts, np.log2(seen / kinds).astype(np.float32)))

    def bits(self, codes: np.ndarray) -> np.ndarray:
        """Cost of the last byte of each sequence after the bytes before it."""
        cost = np.zeros(len(codes))
        todo = np.arange(len(codes))
        for mask, keys, bits, contexts, escape in self.levels:
            wanted = codes[todo] & mask
            at, known = places(keys, wanted)
            cost[todo[known]] += bits[at[known]]
            todo, wanted = todo[~known], wanted[~known]
            at, known = places(contexts, wanted >> 8)
            cost[todo[known]] += escape[at[known]]
        cost[todo] += 8
        return cost


class ContextTrees:
    """One tree per language, in alphabetical order of their names."""

    def __init__(self, trees: dict[str, ContextTree]):
        self.langs = sorted(trees)
        self.trees = [trees[name] for name in self.langs]

    def bits(self, texts: list[bytes]) -> np.ndarray:
        """Code length of each text in each language."""
        codes, place = np.unique(sequences(texts), return_inverse=True)
        starts = np.cumsum([0, *map(len, texts[:-1])])
        return np.stack([np.add.reduceat(tree.bits(codes)[place], starts) for tree in self.trees], 1)


def train(labelled: DataFrame, characters: int = 2_000_000) -> ContextTrees | None:
    """Fit context trees on ``lang`` and ``text``.

    Takes a sample of about ``characters`` per language, so the counts that
    reach the driver are bounded by the byte sequences in it.  None if there
    is no labelled text.
    """
    known = labelled.where("lang is not null and text is not null")
    counts = sequence_counts(sampled(known, characters)).toArrow()
    lang = counts["lang"].combine_chunks().dictionary_encode()
    names, of = lang.dictionary.to_pylist(), lang.indices.to_numpy()
    grams, n = counts["gram"].to_numpy(), counts["n"].to_numpy()
    return ContextTrees({name: ContextTree(grams[of == i], n[of == i]) for i, name in enumerate(names)}) if names else None


def blocks(texts: pd.Series) -> Iterator[tuple[list[int], list[bytes]]]:
    """Pieces of all texts that have a letter, with the texts' numbers, in blocks of
    about ``BLOCK_BYTES``."""
    where, pieces, size = [], [], 0
    for i, text in enumerate(texts):
        if not has_letter(text):
            continue
        for start in range(0, len(text), SCORED):
            where.append(i)
            pieces.append(folded(text[start : start + SCORED]))
            size += len(pieces[-1])
            if size >= BLOCK_BYTES:
                yield where, pieces
                where, pieces, size = [], [], 0
    if pieces:
        yield where, pieces


def identify(docs: DataFrame, trees: ContextTrees | None, text_column: str = "text") -> DataFrame:
    """Predict the language of every whole text.

    Returns ``row`` (the input row), ``lang_pred`` and ``score``, the
    probability of that language among all learned ones.  Texts that are NULL
    or have no letter, and all texts if nothing was learned, give ``und`` with
    score 0.  Ties go to the first language in alphabetical order.  Rows are
    independent, so repeated rows get equal results and an empty table gives none.
    """
    shared = docs.sparkSession.sparkContext.broadcast(trees)

    @pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        trees = shared.value
        names, scores = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
        if trees is not None:
            bits = np.zeros((len(texts), len(trees.langs)))
            for where, pieces in blocks(texts):
                np.add.at(bits, where, trees.bits(pieces))
            coded = bits[:, 0] > 0
            names[coded] = np.array(trees.langs, object)[bits[coded].argmin(1)]
            behind = np.minimum(bits - bits.min(1, keepdims=True), 1000)
            scores[coded] = 1 / np.exp2(-behind[coded]).sum(1)
        return pd.DataFrame({"lang_pred": names, "score": scores})

    # Spark copies a deterministic function into every filter on its results, and each
    # copy would score all texts again, in a worker with trees of its own.
    found = predict.asNondeterministic()(F.col(text_column))
    return docs.select(F.struct("*").alias("row"), found.alias("p")).select("row", "p.*")
