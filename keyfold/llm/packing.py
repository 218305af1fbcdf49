"""Training sequences of a fixed length, packed from tokenized examples.

Each example is a demand for tokens, for a segment and for tokens that bear
loss, and a sequence has a limit for each. A sequence is filled from a window
of waiting pieces: the one whose demand points most in the direction of the
room left (the largest dot product) goes first. When none fits, a piece is cut,
so that almost no sequence needs padding. Every partition packs its own rows;
nothing is shuffled.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyfold.llm.vocabularies import byte_ranks
from keyfold.session import ship_package

# Pieces that wait for a place at a time.
_WINDOW = 256
_END = np.zeros(1, "<u4").tobytes()


@dataclass(frozen=True)
class Limits:
    """What one sequence may hold."""

    tokens: int = 1024
    segments: int = 64
    loss_tokens: int = 1024


class TokenIds:
    """Ids of texts by a byte-level vocabulary, as little-endian unsigned 32-bit numbers.

    ``definition`` is the JSON file of the ``tokenizers`` library. ``tiktoken``
    encodes by the same vocabulary, several times faster; texts in which special
    tokens are written out are left to the library, which gives those their ids.
    """

    PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

    def __init__(self, definition: str):
        from tiktoken import Encoding

        spec = json.loads(definition)
        self.definition = definition
        self.special = [t["content"] for t in spec["added_tokens"]]
        self.fast = Encoding("vocabulary", pat_str=self.PATTERN, mergeable_ranks=byte_ranks(spec), special_tokens={})

    @cached_property
    def library(self):
        """Loaded when a text needs it; few do."""
        from tokenizers import Tokenizer

        return Tokenizer.from_str(self.definition)

    def __call__(self, text: str) -> bytes:
        if any(s in text for s in self.special):
            return np.array(self.library.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        return self.fast.encode_to_numpy(text).astype("<u4").tobytes()


@lru_cache(maxsize=1)
def _encoder(definition: str) -> TokenIds:
    """One encoder per Python worker, for all its tasks."""
    return TokenIds(definition)


class _Piece:
    """Part of an example: its ids from ``start`` on. The first ``prompt`` ids of the example bear no loss."""

    __slots__ = ("example", "ids", "start", "prompt")

    def __init__(self, example: int, ids: bytes, start: int, prompt: int):
        self.example, self.ids, self.start, self.prompt = example, ids, start, prompt

    def demand(self) -> tuple[int, int, int]:
        end = len(self.ids) // 4
        return end - self.start, 1, max(0, end - max(self.start, self.prompt))

    def room_for(self, tokens: int, loss_tokens: int) -> int:
        """How many of its ids the given room holds."""
        return min(tokens, max(0, self.prompt - self.start) + loss_tokens)


class Packer:
    """Fills sequences; ``placed`` gets (piece, length, sequence number, offset)."""

    def __init__(self, limits: Limits):
        if min(limits.tokens, limits.segments, limits.loss_tokens) < 1:
            raise ValueError("every limit must be at least 1")
        self.limits, self.placed, self.sequence = limits, [], 0
        self.waiting: list[_Piece] = []
        self.waiting_tokens = 0
        self.scale = np.array([1 / limits.tokens, 1 / limits.segments, 1 / limits.loss_tokens])

    def add(self, piece: _Piece) -> None:
        full = self.limits.tokens
        while piece.demand()[0] >= full and piece.room_for(full, self.limits.loss_tokens) == full:
            self.placed.append((piece, full, self.sequence, 0))
            self.sequence += 1
            piece = _Piece(piece.example, piece.ids, piece.start + full, piece.prompt)
        if piece.demand()[0]:
            self.waiting.append(piece)
            self.waiting_tokens += piece.demand()[0]
            if len(self.waiting) >= 2 * _WINDOW and self.waiting_tokens >= 2 * full:
                self.fill(_WINDOW)

    def fill(self, leave: int = 0) -> None:
        """Fill sequences until no more than ``leave`` pieces wait; if some may, none is left short of tokens."""
        demands = np.array([p.demand() for p in self.waiting], float).reshape(-1, 3)
        while len(self.waiting) > leave and (not leave or self.waiting_tokens >= self.limits.tokens):
            room = np.array([self.limits.tokens, self.limits.segments, self.limits.loss_tokens], float)
            while room[0] and room[1] and len(self.waiting):
                fits = (demands <= room).all(1)
                if room[1] == 1 and demands[:, 0].max() > room[0]:
                    fits[:] = False  # the last segment: better a cut piece than a gap
                if fits.any():
                    match = (demands * self.scale) @ (room * self.scale)
                    i = int(np.where(fits, match, -1).argmax())
                else:
                    i = int(demands[:, 0].argmax())
                piece = self.waiting[i]
                length = min(int(demands[i, 0]), piece.room_for(int(room[0]), int(room[2])))
                if not length:
                    i = int(np.argmax([p.room_for(int(room[0]), int(room[2])) for p in self.waiting]))
                    piece = self.waiting[i]
                    length = min(int(demands[i, 0]), piece.room_for(int(room[0]), int(room[2])))
                    if not length:
                        break
                self.placed.append((piece, length, self.sequence, self.limits.tokens - int(room[0])))
                self.waiting_tokens -= length
                rest = _Piece(piece.example, piece.ids, piece.start + length, piece.prompt)
                loss = demands[i, 2] - rest.demand()[2]
                room -= (length, 1, loss)
                if rest.demand()[0]:
                    self.waiting[i], demands[i] = rest, rest.demand()
                else:
                    self.waiting[i] = self.waiting[-1]
                    demands[i] = demands[-1]
                    self.waiting.pop()
                    demands = demands[:-1]
            self.sequence += 1


def _packer(definition, limits: Limits):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Workers are reused: give back what earlier tasks left unused.
        pa.default_memory_pool().release_unused()
        encode, packer = _encoder(definition.value), Packer(limits)
        first_sequence = TaskContext.get().partitionId() << 33
        kind = None

        def flush() -> pa.RecordBatch:
            placed, packer.placed = packer.placed, []
            return pa.RecordBatch.from_arrays([
                pa.array([p.example for p, *_ in placed], kind),
                pa.array([p.start for p, *_ in placed], pa.int64()),
                pa.array([n for _, n, *_ in placed], pa.int64()),
                pa.array([p.ids[4 * p.start:4 * (p.start + n)] for p, n, *_ in placed], pa.binary()),
                pa.array([len(p.ids) // 4 for p, *_ in placed], pa.int64()),
                pa.array([first_sequence + s for *_, s, _ in placed], pa.int64()),
                pa.array([o for *_, o in placed], pa.int64()),
            ], ["id", "start", "length", "ids", "example_tokens", "sequence_id", "offset"])

        for batch in batches:
            kind = batch.column(0).type
            for example, prompt, text in zip(*batch.columns):
                before = encode(prompt.as_py() or "")
                packer.add(_Piece(example.as_py(), before + encode(text.as_py() or "") + _END, 0, len(before) // 4))
                if len(packer.placed) >= 4096:
                    yield flush()
        packer.fill()
        if packer.placed:
            yield flush()

    return pack


def pack(
    examples: DataFrame, id_col: str = "doc_id", text_col: str = "text", prompt_col: str | None = None,
    *, tokenizer: str | None = None, limits: Limits = Limits(),
) -> DataFrame:
    """Pack examples into sequences within all limits.

    An example's ids are those of its prompt (if there is one; these bear no
    loss), of its text, and an end mark, id 0. Null texts count as empty, so
    such an example is its end mark alone. Returns one row per piece: ``id_col``,
    ``start`` (ids of the example before the piece), ``length``, ``ids``
    (little-endian unsigned 32-bit), ``example_tokens``, ``sequence_id`` and
    ``offset`` (in the sequence, without gaps). Each id lies in one piece. Only
    the last sequence of a partition is short, unless a limit other than
    ``tokens`` is reached. ``tokenizer`` defaults to ``byte_bpe_50k.json`` in
    ``TOKENIZER_DIR``.
    """
    spark = examples.sparkSession
    ship_package(spark)
    with open(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        definition = spark.sparkContext.broadcast(f.read())
    prompt = F.col(prompt_col) if prompt_col else F.lit(None)
    rows = examples.select(F.col(id_col).alias("id"), prompt.cast("string").alias("prompt"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(
        _packer(definition, limits), f"id {kind}, start bigint, length bigint, ids binary, "
        "example_tokens bigint, sequence_id bigint, offset bigint").withColumnRenamed("id", id_col)
