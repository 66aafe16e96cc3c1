"""SentencePiece BPE on whole texts, by merge rounds over flat arrays.

A text is cut before every space that follows other characters; no piece of
the vocabulary crosses such a cut, so words can be encoded on their own and
remembered.  All new words of a batch are merged together: their symbols lie in
one array, each round finds the best pair of every word (a minimum per
segment) and merges it, and finished words leave the arrays.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tidemark.llm.shared import map_batches, map_slices

SPACE = "▁"
WORD = re.compile(f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+")
NEVER = np.iinfo(np.int32).max
# Words that a task remembers, with about what a dictionary entry takes.
MOST_WORD_BYTES = 96 << 20
WORD_OVERHEAD = 180
# Words merged together; their arrays then fit the processor's cache.
BLOCK = 8_000


class PieceModel:
    """A byte-fallback BPE vocabulary with its merge table."""

    def __init__(self, model_file: str):
        model = SentencePieceProcessor(model_file=model_file)
        size = model.get_piece_size()
        names = [model.id_to_piece(i) for i in range(size)]
        if model.encode("ﬁ  x ", out_type=str) and "".join(
            model.encode("ﬁ  x ", out_type=str)
        ) != f"{SPACE}ﬁ{SPACE}{SPACE}x{SPACE}":
            raise ValueError("the model changes its input; only plain models are supported")
        plain = [i for i in range(size) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
        if any(SPACE in names[i].lstrip(SPACE) for i in plain):
            raise ValueError("the vocabulary has pieces across words")
        self.bytes = [n.replace(SPACE, " ").encode() for n in names]
        self.byte_ids = np.zeros(256, np.int32)
        for i in range(size):
            if model.is_byte(i):
                value = int(names[i][1:-1], 16)
                self.byte_ids[value] = i
                self.bytes[i] = bytes([value])

        # Symbols are piece ids; characters that only occur inside pieces get
        # ids after them, and characters of no piece share the last one.
        symbols = {names[i]: i for i in plain}
        for i in plain:
            for c in names[i]:
                symbols.setdefault(c, size + len(symbols))
        self.size = size
        self.other = size + len(symbols) + 1
        self.base = self.other + 1
        self.of_char = np.full(0x110000, self.other, np.int32)
        for s, i in symbols.items():
            if len(s) == 1:
                self.of_char[ord(s)] = i

        scores = {names[i]: model.get_score(i) for i in plain}
        order = {s: r for r, s in enumerate(sorted(set(scores.values()), reverse=True))}
        longest = max(map(len, scores))
        self.apart = 2 * longest
        # A piece is steady if every piece that extends it ranks after it:
        # then merging one occurrence cannot get in the way of the next.
        steady = dict.fromkeys(scores, True)
        merges = []
        for name, score in scores.items():
            for cut in range(1, len(name)):
                left, right = name[:cut], name[cut:]
                for part in (left, right):
                    if part in scores and score >= scores[part]:
                        steady[part] = False
                if left in symbols and right in symbols:
                    merges.append((symbols[left] * self.base + symbols[right], symbols[name], order[score]))
        merges.sort()
        table = np.array(merges, np.int64).reshape(-1, 3)
        self.keys = np.append(table[:, 0], np.iinfo(np.int64).max)
        self.merged = np.append(table[:, 1], 0).astype(np.int32)
        self.ranks = np.append(table[:, 2], NEVER).astype(np.int32)
        self.steady = np.zeros(self.base, bool)
        for name, ok in steady.items():
            self.steady[symbols[name]] = ok

    def pairs(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and result of merging each pair; ``NEVER`` if it cannot."""
        keys = left.astype(np.int64) * self.base + right
        at = np.searchsorted(self.keys, keys)
        found = self.keys[at] == keys
        return np.where(found, self.ranks[at], NEVER), self.merged[at]

    def encode_words(self, words: list[str]) -> list[bytes]:
        """Piece ids of every word as 32-bit integers; words are non-empty."""
        return [ids for i in range(0, len(words), BLOCK) for ids in self.encode_block(words[i : i + BLOCK])]

    def encode_block(self, words: list[str]) -> list[bytes]:
        chars = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        word = np.repeat(np.arange(len(words), dtype=np.int32), lengths)
        symbol, at = self.of_char[chars], np.arange(len(chars), dtype=np.int32)
        rank = np.full(len(chars), NEVER, np.int32)
        into = np.zeros(len(chars), np.int32)
        inner = np.flatnonzero(word[:-1] == word[1:])
        rank[inner], into[inner] = self.pairs(symbol[inner], symbol[inner + 1])
        done = []
        while len(symbol):
            starts = np.flatnonzero(np.diff(word, prepend=-1))
            best = np.repeat(np.minimum.reduceat(rank, starts), np.diff(np.append(starts, len(word))))
            if (over := best == NEVER).any():
                done.append((word[over], at[over], symbol[over]))
                symbol, at, word, rank, into, best = (x[~over] for x in (symbol, at, word, rank, into, best))
                if not len(symbol):
                    break
            where = np.flatnonzero(rank == best)
            gap = np.diff(where, prepend=-self.apart - 1)
            gap[np.diff(word[where], prepend=-1) != 0] = self.apart + 1
            # Of touching candidates every second one merges; pieces that are
            # not steady merge leftmost first unless they lie far apart.
            number = np.arange(len(where))
            run = np.maximum.accumulate(np.where(gap > 1, number, 0))
            take = np.where(self.steady[into[where]], (number - run) % 2 == 0, gap > self.apart)
            where = where[take]
            symbol[where] = into[where]
            stay = np.ones(len(symbol), bool)
            stay[where + 1] = False
            moved = np.cumsum(stay)[where] - 1
            symbol, at, word, rank, into = (x[stay] for x in (symbol, at, word, rank, into))
            for left in (moved, moved[moved > 0] - 1):
                rank[left] = NEVER
                left = left[left + 1 < len(symbol)]
                left = left[word[left] == word[left + 1]]
                rank[left], into[left] = self.pairs(symbol[left], symbol[left + 1])
        word, at, symbol = (np.concatenate([d[i] for d in done]) for i in range(3))
        order = np.argsort(at, kind="stable")
        word, at, symbol = word[order], at[order], symbol[order]
        # Characters without a piece become their UTF-8 bytes.
        lone = np.flatnonzero(symbol >= self.size)
        letters, kind = np.unique(chars[at[lone]], return_inverse=True)
        spelled = [self.byte_ids[list(chr(c).encode())] for c in letters]
        size = np.ones(len(symbol), np.int64)
        size[lone] = np.array([len(s) for s in spelled], np.int64)[kind] if len(lone) else 1
        ends = np.cumsum(size)
        ids = np.repeat(symbol.astype(np.int32), size)
        for i, codes in enumerate(spelled):
            first = (ends - size)[lone[kind == i]]
            ids[first[:, None] + np.arange(len(codes))] = codes
        cuts = np.append(0, 4 * ends[np.append(np.flatnonzero(np.diff(word)), len(word) - 1)]).tolist()
        flat = ids.tobytes()
        return [flat[a:b] for a, b in zip(cuts, cuts[1:])]

    def decode(self, ids: list[int]) -> str:
        """The text of piece ids, without the space put before it."""
        text = b"".join(map(self.bytes.__getitem__, ids)).decode("utf-8", "replace")
        return text[1:] if text.startswith(" ") else text


def split_words(text: str) -> list[str]:
    """Words of a text with the spaces before them; the text gets one first."""
    if not text:
        return []
    if "  " in text or SPACE in text or text[0] == " " or text[-1] == " ":
        return WORD.findall(SPACE + text.replace(" ", SPACE))
    return [SPACE + w for w in text.split(" ")]


class RememberedWords(dict):
    """Piece ids of words, forgotten once they hold ``MOST_WORD_BYTES``."""

    def __init__(self, model: PieceModel):
        super().__init__()
        self.model, self.size = model, 0

    def encode(self, texts: list[str]) -> list[bytes]:
        """Piece ids of whole texts as 32-bit integers."""
        words = [split_words(t) for t in texts]
        if self.size > MOST_WORD_BYTES:
            self.clear()
            self.size = 0
        if new := list(set().union(*words) - self.keys()):
            ids = self.model.encode_words(new)
            self.size += sum(map(len, new)) + sum(map(len, ids)) + WORD_OVERHEAD * len(new)
            self.update(zip(new, ids))
        return [b"".join(map(self.__getitem__, w)) for w in words]


def mapped(rows: DataFrame, model_file: str, decode: bool) -> DataFrame:
    """``doc_id`` and ``ids`` of every row, and with ``decode`` also the text that
    the ids stand for; one model per task does both."""

    def build():
        model = PieceModel(model_file)
        known = RememberedWords(model)

        def step(batch: pa.RecordBatch) -> pa.RecordBatch:
            ids = known.encode([t or "" for t in batch.column("text").to_pylist()])
            ends = np.cumsum([0, *(len(x) // 4 for x in ids)])
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(ids), np.int32)))
            columns = {"doc_id": batch.column("doc_id"), "ids": lists}
            if decode:
                columns["text"] = pa.array([model.decode(np.frombuffer(x, np.int32).tolist()) for x in ids], pa.string())
            return pa.RecordBatch.from_pydict(columns)

        return step

    return map_slices(rows, "text", build, "doc_id long, ids array<int>" + ", text string" * decode)


def encode_pieces(docs: DataFrame, model_file: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Encode every whole text; returns ``doc_id`` and ``ids`` (array of int).

    Equal to the library's own encoding without begin and end ids.  NULL and
    empty texts have no ids.  Rows are independent, so repeated rows, NULL ids
    and other columns do not matter; an empty table gives an empty result.
    """
    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    return mapped(rows, model_file, decode=False)


def encode_and_decode(docs: DataFrame, model_file: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``encode_pieces`` with the ``text`` that the ids decode to."""
    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    return mapped(rows, model_file, decode=True)


def decode_pieces(encoded: DataFrame, model_file: str) -> DataFrame:
    """Turn ``ids`` back into ``text``; keeps ``doc_id`` and ``ids``."""

    def build():
        model = PieceModel(model_file)

        def step(batch: pa.RecordBatch) -> pa.RecordBatch:
            texts = [model.decode(ids or []) for ids in batch.column("ids").to_pylist()]
            return pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], ["doc_id", "ids", "text"])

        return step

    return map_batches(encoded.select("doc_id", "ids"), build, "doc_id long, ids array<int>, text string")
