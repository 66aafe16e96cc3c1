"""Packing of tokenised documents into training sequences of several lengths.

Documents are routed to tiers by length: full windows of the longest context
first, then what remains goes to the smallest context that holds it.  Each
tier opens a window per document, fills the gap with the longest pieces of the
shorter tiers that fit, and closes it by cutting one more document, so windows
are full and nothing is padded.  Windows of one tier are handed to training
steps in groups of equal token counts.
"""

from __future__ import annotations

import json
import re
from array import array
from bisect import bisect_right, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tiktoken import Encoding
from tokenizers import Tokenizer

# How byte-level BPE cuts a text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
MOST_WORDS = 600_000
# Tokens that a task packs together: a bound on its memory.
POOL_TOKENS = 4_000_000
STEP_TOKENS = 65_536


class WordTokens:
    """Token ids of whole texts, as little-endian bytes, from remembered words.

    Reads a byte-level BPE file of the tokenizers library.  Its merges must
    come in the order of the ids they make; then the ranks alone give the same
    ids, much faster for single words.  Texts may be cut before every single
    space between other characters, so " word" always has the same ids there.
    """

    ODD_SPACE = re.compile(r"\s\s|^\s|\s$")

    def __init__(self, tokenizer_file: str):
        tokenizer = Tokenizer.from_file(tokenizer_file)
        spec = json.loads(tokenizer.to_str())
        vocabulary, special = spec["model"]["vocab"], {t["content"]: t["id"] for t in spec["added_tokens"]}
        made = [vocabulary["".join(m.split(" ") if isinstance(m, str) else m)] for m in spec["model"]["merges"]]
        # Printable bytes stand for themselves, the others for 256, 257, ...
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        byte = {chr(b): b for b in plain}
        byte.update((chr(256 + i), b) for i, b in enumerate(sorted({*range(256)} - {*plain})))
        ranks = {bytes(byte[c] for c in name): i for name, i in vocabulary.items() if name not in special}
        self.special = set(special)
        named = {name.encode(): i for name, i in special.items()}
        self.encoding = Encoding("words", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)
        sample = "It's 3 o'clock,  isn't\n\n it?\t\u00e9t\u00e9 \u6f22\u5b57 "
        if made != sorted(made) or self.ids(sample) != self.packed(tokenizer.encode(sample, add_special_tokens=False).ids):
            raise ValueError(f"{tokenizer_file} is no byte-level BPE whose ids follow its merges")
        self.widths = np.array([len(b) for _, b in sorted((i, b) for b, i in {**ranks, **named}.items())])
        self.known: dict[str, bytes] = {}

    @staticmethod
    def packed(ids: list[int]) -> bytes:
        return array("I", ids).tobytes()

    def ids(self, text: str) -> bytes:
        return self.packed(self.encoding.encode(text, allowed_special=self.special))

    def learn(self, words: list[str]) -> None:
        """Remember the ids of words after a space, all encoded in one text."""
        ids = np.array(self.encoding.encode(" " + " ".join(words), allowed_special=self.special), np.uint32)
        ends = np.cumsum([len(w.encode()) + 1 for w in words])
        cuts = [0, *(4 * np.searchsorted(np.cumsum(self.widths[ids]), ends) + 4).tolist()]
        flat = ids.tobytes()
        self.known.update(zip(words, (flat[a:b] for a, b in zip(cuts, cuts[1:]))))

    def __call__(self, texts: list[str]) -> list[bytes]:
        plain = [t.split(" ") if t and not self.ODD_SPACE.search(t) else None for t in texts]
        if len(self.known) > MOST_WORDS:
            self.known.clear()
        if new := set().union(*(words[1:] for words in plain if words)) - self.known.keys():
            self.learn(list(new))
        return [
            self.ids(words[0]) + b"".join(map(self.known.__getitem__, words[1:]))
            if words
            else b"".join(map(self.ids, self.pieces(text)))
            for text, words in zip(texts, plain)
        ]

    @staticmethod
    def pieces(text: str) -> list[str]:
        """The text cut before single spaces; longer white space stays whole."""
        return re.split(r"(?<=\S)(?= \S)", text)


def pack(lengths: list[int], context: int, shortest: int) -> Iterator[tuple[int, list[tuple[int, int, int]]]]:
    """Place documents of the given lengths into full windows.

    Yields the window's context size and its pieces (document, start, length).
    Windows have ``context`` tokens or a smaller power of two.
    """
    left: list[tuple[int, int, int]] = []  # length, document, start: sorted
    for doc, n in enumerate(lengths):
        for start in range(0, n - context + 1, context):
            yield context, [(doc, start, context)]
        if n % context:
            left.append((n % context, doc, n - n % context))
    left.sort()
    total = sum(x[0] for x in left)
    while left:
        n, doc, start = left.pop()
        tier = shortest
        while tier < n:
            tier *= 2
        while tier > total:  # only the last windows of a pool
            tier //= 2
        total -= tier
        gap, pieces = tier, []
        while True:
            taken = min(n, gap)
            pieces.append((doc, start, taken))
            gap -= taken
            if taken < n:
                insort(left, (n - taken, doc, start + taken))
            if not gap:
                break
            # The longest that fits; if none does, the shortest one is cut.
            fits = bisect_right(left, (gap, len(lengths), 0))
            n, doc, start = left.pop(max(fits - 1, 0))
        yield tier, pieces


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    context: int = 2048,
    shortest: int = 256,
    end_id: int = 1,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenise whole texts, end each with ``end_id`` and pack them.

    Returns a row per piece: ``doc_id``, ``start`` (ids of the document before
    it), ``length``, ``ids`` (little-endian unsigned 32-bit), ``doc_tokens``,
    ``sequence_id``, ``offset`` (place in the sequence), ``context`` (the
    sequence's length) and ``step_id``.  Each id lies in one piece.  Sequences
    are full; their lengths are powers of two up to ``context``, below
    ``shortest`` only for what is left at the end of a task.  A NULL or empty
    text has only the end id.  Rows with equal ids are separate documents, and
    other columns are ignored.
    """
    end = WordTokens.packed([end_id])
    fields = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long, context int, step_id long"
    names = [f.split()[0] for f in fields.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = WordTokens(tokenizer_file)
        number = TaskContext.get().partitionId() << 32
        sequence, steps, in_step = number, number, {}

        def packed(pool: list[tuple[int, bytes]]) -> pa.RecordBatch:
            nonlocal sequence, steps
            rows = []
            for tier, pieces in pack([len(ids) // 4 for _, ids in pool], context, shortest):
                step, room = in_step.get(tier, (0, 0))
                if room < tier:
                    step, room, steps = steps, STEP_TOKENS, steps + 1
                in_step[tier] = step, room - tier
                offset = 0
                for doc, start, n in pieces:
                    name, ids = pool[doc]
                    part = ids[4 * start : 4 * (start + n)]
                    rows.append((name, start, n, part, len(ids) // 4, sequence, offset, tier, step))
                    offset += n
                sequence += 1
            types = [pa.binary() if n == "ids" else pa.int32() if n == "context" else pa.int64() for n in names]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

        pool, size = [], 0
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                ids = [x + end for x in tokens([t or "" for t in part.column(1).to_pylist()])]
                pool += zip(part.column(0).to_pylist(), ids)
                size += sum(map(len, ids)) // 4
                if size >= POOL_TOKENS:
                    yield packed(pool)
                    pool, size = [], 0
        if pool:
            yield packed(pool)

    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(run, fields)
