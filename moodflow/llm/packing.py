"""Pack tokenised documents into training sequences with vector best-fit.

A document's tokens, followed by an end id, are cut only if they exceed a sequence.
A sequence has three capacities: tokens, documents, and attention cost (the sum of squared
lengths, what attention within documents takes). Pieces are placed from long to short. Among
the open sequences with room in every dimension, each takes the one that fits it best: by the
norm of what would remain, or by the weighted dot product of the piece with the
remaining capacities.

Only lengths are shuffled, never tokens. Shards of bounded size are packed independently, which
costs at most about one part-filled sequence per shard.
"""

from __future__ import annotations

import math
import re
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodflow.llm.tables import stored, texts

SEQUENCE = 2048
END_ID = 0
#: Pieces packed together in one task.
SHARD = 50_000
_CACHED_WORDS = 400_000
_PLAIN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\[-`{-~]*)")


class Encoder(dict):
    """Token ids by a ``tokenizers`` file with byte-level word pieces, each distinct word encoded once.

    The tokenizer drops white space and never joins words, so words can be encoded on their own. A plain word (Latin
    letters, then ASCII punctuation) skips the normaliser: its lower-cased letters go to the model directly.
    Ids are kept as little-endian 32-bit integers in ``bytes``.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer, pre_tokenizers

        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        bytes_of = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self.letters = {c: bytes_of(chr(c))[0][0] for c in range(0xC0, 0x100)}
        self.parts = {"": b""}

    def __missing__(self, word: str) -> bytes:
        if plain := _PLAIN.fullmatch(word):
            letters, marks = plain[1].lower(), plain[2]
            if letters not in self.parts:
                tokens = self.tokenizer.model.tokenize(letters if letters.isascii() else letters.translate(self.letters))
                self.parts[letters] = array("I", [t.id for t in tokens]).tobytes()
            if marks not in self.parts:
                self.parts[marks] = self._full(marks)
            ids = self.parts[letters] + self.parts[marks]
        else:
            ids = self._full(word)
        self[word] = ids
        return ids

    def _full(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def encode(self, text: str) -> bytes:
        if len(self) > _CACHED_WORDS:
            self.clear()
            self.parts = {"": b""}
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


@lru_cache(maxsize=1)
def _encoder(path: str) -> Encoder:
    """One per Python worker, kept between tasks."""
    return Encoder(path)


def pieces(docs: DataFrame, tokenizer: str, size: int = SEQUENCE, text: str = "text", id_col: str = "doc_id") -> DataFrame:
    """``doc_id``, ``piece``, ``start``, ``length`` and ``ids_crc32`` of every piece of every document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = _encoder(tokenizer), END_ID.to_bytes(4, "little")
        for b in batches:
            row, start, length, check = array("q"), array("q"), array("q"), array("q")
            for i, text in enumerate(b.column(1)):
                ids = encoder.encode(text.as_py()) + end
                for at in range(0, len(ids), 4 * size):
                    part = ids[at : at + 4 * size]
                    row.append(i)
                    start.append(at // 4)
                    length.append(len(part) // 4)
                    check.append(zlib.crc32(part))
            row, start, length, check = (np.array(x, np.int64) for x in (row, start, length, check))
            yield pa.record_batch([b.column(0).take(pa.array(row)), pa.array((start // size).astype(np.int32)), *map(pa.array, (start, length, check))],
                                  ["doc_id", "piece", "start", "length", "ids_crc32"])

    source = texts(docs, text, id_col)
    return source.mapInArrow(run, f"doc_id {source.schema['doc_id'].dataType.simpleString()}, piece int, start long, length long, ids_crc32 long")


def best_fit(lengths: np.ndarray, size: int = SEQUENCE, documents: int | None = None, cost: int | None = None,
             weights: tuple[float, float, float] = (1.0, 0.05, 0.05), by: str = "norm") -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece.

    ``documents`` and ``cost`` bound a sequence's documents and attention cost; by default
    they are as large as the tokens allow. ``by`` is "norm" or "dot".
    """
    full = (size, documents or size, cost or size * size)
    if len(lengths) and (lengths.max() > size or int(lengths.max()) ** 2 > full[2]):
        raise ValueError("a piece exceeds the capacity of an empty sequence")
    scale = [w / c / c for w, c in zip(weights, full)]
    #: Open sequences by remaining tokens, then by remaining documents and cost; those in one list are alike.
    open_: list[dict[tuple[int, int], list[int]]] = [{} for _ in range(size + 1)]
    some = 0  # bit t is set if a sequence with t remaining tokens is open
    made = 0
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    for i in np.argsort(-lengths, kind="stable").tolist():
        need = int(lengths[i])
        area = need * need
        best, choice = math.inf, None
        fitting = some >> need << need
        while fitting:
            # By norm the fullest sequences come first, by dot product the emptiest; stop when tokens alone rule out the rest.
            left = (fitting & -fitting).bit_length() - 1 if by == "norm" else fitting.bit_length() - 1
            fitting ^= 1 << left
            tokens = scale[0] * (left - need) ** 2 if by == "norm" else -scale[0] * left * need
            if tokens - (0 if by == "norm" else scale[1] * full[1] + scale[2] * full[2] * area) >= best:
                break
            for docs, room in open_[left]:
                if docs >= 1 and room >= area:
                    others = scale[1] * (docs - 1) ** 2 + scale[2] * (room - area) ** 2 if by == "norm" else -scale[1] * docs - scale[2] * room * area
                    if tokens + others < best:
                        best, choice = tokens + others, (left, docs, room)
        if choice:
            left, docs, room = choice
            alike = open_[left][docs, room]
            name = alike.pop()
            if not alike:
                del open_[left][docs, room]
                if not open_[left]:
                    some ^= 1 << left
        else:
            (left, docs, room), name, made = full, made, made + 1
        sequence[i], offset[i] = name, size - left
        left, docs, room = left - need, docs - 1, room - area
        if left and docs:
            open_[left].setdefault((docs, room), []).append(name)
            some |= 1 << left
    return sequence, offset


def pack(docs: DataFrame, tokenizer: str, size: int = SEQUENCE, text: str = "text", id_col: str = "doc_id",
         documents: int | None = None, cost: int | None = None, by: str = "norm") -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, gapless from 0 within a sequence.

    A null or empty text is a document of the end id alone. Repeated rows are packed each on their own.
    """
    cut = stored(pieces(docs, tokenizer, size, text, id_col), "packing")
    shards = 1 + cut.count() // SHARD

    def run(part: pa.Table) -> pa.Table:
        part = part.sort_by([("length", "descending"), ("doc_id", "ascending"), ("piece", "ascending")])
        sequence, offset = best_fit(part.column("length").to_numpy(), size, documents, cost, by=by)
        number = part.column("shard").to_numpy() * (1 << 32) + sequence
        return part.drop_columns("shard").append_column("sequence_id", pa.array(number)).append_column("offset", pa.array(offset))

    schema = cut.schema.add("sequence_id", "long").add("offset", "long")
    return cut.withColumn("shard", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(shards))).groupBy("shard").applyInArrow(run, schema)
