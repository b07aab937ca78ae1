"""Count word-piece tokens with a linear longest-match automaton.

Greedy word-piece splitting takes the longest vocabulary entry that starts the rest of
a word, again and again. The automaton does this in one pass over the bytes: it walks a trie of the
vocabulary, and where the next byte does not fit, a failure link leads to the node for
what is left after popping complete pieces. How many pieces each link pops is computed beforehand, so
that counting builds no pieces at all.
"""

from __future__ import annotations

import json
from collections import deque
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame

from moodflow.llm.tables import texts

_CACHED_WORDS = 500_000


def byte_level_vocabulary(path: str) -> set[bytes]:
    """Pieces of a ``tokenizers`` file whose vocabulary writes each byte as a printable character."""
    shown = [c for c in range(256) if 0x21 <= c <= 0x7E or 0xA1 <= c <= 0xAC or c >= 0xAE]
    hidden = [c for c in range(256) if c not in shown]
    byte_of = {chr(c): c for c in shown} | {chr(256 + i): c for i, c in enumerate(hidden)}
    with open(path, encoding="utf-8") as f:
        pieces = json.load(f)["model"]["vocab"]
    return {bytes(byte_of[c] for c in p) for p in pieces if all(c in byte_of for c in p)}


class PieceCounter(dict):
    """Number of pieces of each word looked up, with a blank in front; the vocabulary must hold every single byte."""

    def __init__(self, vocabulary: Iterable[bytes]):
        super().__init__()
        #: Child by ``node * 256 + byte``.
        self.step: dict[int, int] = {}
        ends, parent = [False], deque()
        for piece in vocabulary:
            node = 0
            for byte in piece:
                node = self.step.setdefault(node << 8 | byte, len(ends))
                if node == len(ends):
                    ends.append(False)
            ends[node] = True
        if not all(ends[self.step.get(b, 0)] for b in range(256)):
            raise ValueError("the vocabulary lacks single bytes")
        self.fail, self.popped = [0] * len(ends), [0] * len(ends)
        children: dict[int, list[tuple[int, int]]] = {}
        for key, child in self.step.items():
            children.setdefault(key >> 8, []).append((key & 255, child))
        parent.append(0)
        while parent:
            node = parent.popleft()
            for byte, child in children.get(node, ()):
                parent.append(child)
                if ends[child]:
                    self.popped[child] = 1
                    continue
                at, pops = self.fail[node], self.popped[node]
                while at << 8 | byte not in self.step:
                    at, pops = self.fail[at], pops + self.popped[at]
                self.fail[child], self.popped[child] = self.step[at << 8 | byte], pops

    def __missing__(self, word: bytes) -> int:
        node = count = 0
        step, fail, popped = self.step, self.fail, self.popped
        for byte in b" " + word:
            while (after := step.get(node << 8 | byte)) is None:
                count += popped[node]
                node = fail[node]
            node = after
        while node:
            count += popped[node]
            node = fail[node]
        if len(self) >= _CACHED_WORDS:
            self.clear()
        self[word] = count
        return count


@lru_cache(maxsize=1)
def _counter(path: str) -> PieceCounter:
    """One per Python worker, kept between tasks."""
    return PieceCounter(byte_level_vocabulary(path))


def token_counts(docs: DataFrame, vocabulary: str, text: str = "text", id_col: str = "doc_id") -> DataFrame:
    """``doc_id``, ``n_words`` and ``n_tokens`` of every text.

    Words are separated by ASCII white space; each is split with one blank in front, as such vocabularies
    expect. A null, empty or blank text has no tokens. Repeated rows are counted each.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = _counter(vocabulary).__getitem__
        for b in batches:
            n_words, n_tokens = [], []
            for text in b.column(1).cast(pa.binary()):
                words = text.as_py().split()
                n_words.append(len(words))
                n_tokens.append(sum(map(count, words)))
            yield pa.record_batch([b.column(0), pa.array(n_words, pa.int64()), pa.array(n_tokens, pa.int64())], ["doc_id", "n_words", "n_tokens"])

    source = texts(docs, text, id_col)
    return source.mapInArrow(run, f"doc_id {source.schema['doc_id'].dataType.simpleString()}, n_words long, n_tokens long")
