"""How the tokens of two vocabularies lie over each other in the same texts.

For each vocabulary a sparse matrix says which bytes each token covers. The
product of the one with the transpose of the other links all tokens that share
a byte. Where tokens of both end at the same byte, the text falls into groups;
the product of the token-group matrices links all tokens of a group. Matrices
are held by rows (CSR) and multiplied row by row after Gustavson.

How often two ids are linked is counted over all texts. Texts are taken in
chunks: each has a list of its different id pairs, and only these lists, not the
links, are joined with the counts.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyfold.llm.packing import TokenIds
from keyfold.llm.vocabularies import byte_ranks
from keyfold.session import ship_package
from keyfold.sources.paths import new_run_dir

# Bytes of text whose id pairs share a list, and bytes multiplied at once.
_CHUNK = 8 << 20
_SLICE = 1 << 20


class Csr(NamedTuple):
    """A sparse matrix of ones: the columns of row i are ``columns[starts[i]:starts[i + 1]]``, ascending."""

    starts: np.ndarray
    columns: np.ndarray


def row_sizes(a: Csr, b: Csr) -> np.ndarray:
    """How many entries of ``b`` each row of ``a`` selects: an upper bound for the rows of the product."""
    taken = np.diff(b.starts)[a.columns]
    return np.diff(np.concatenate([[0], np.cumsum(taken)])[a.starts])


def multiply(a: Csr, b: Csr) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, column and value of every entry of ``a`` times ``b`` that is not zero.

    Each row of the product is the sum of the rows of ``b`` that the row of ``a``
    selects. Later columns of ``a`` must not select smaller columns of ``b``, which
    holds for parts of a text taken in order; equal ones then stand together.
    """
    taken = np.diff(b.starts)[a.columns]
    before = np.cumsum(taken) - taken
    at = np.arange(taken.sum()) + np.repeat(b.starts[a.columns] - before, taken)
    rows, columns = np.repeat(np.arange(len(a.starts) - 1), row_sizes(a, b)), b.columns[at]
    new = np.ones(len(rows), bool)
    new[1:] = (rows[1:] != rows[:-1]) | (columns[1:] != columns[:-1])
    first = np.flatnonzero(new)
    return rows[first], columns[first], np.diff(np.append(first, len(rows)))


def _parts(ends: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], ends])


class Alignment:
    """Two ways to cut the same bytes into tokens, given by the tokens' ends."""

    def __init__(self, a_ends: np.ndarray, b_ends: np.ndarray):
        self.a_ends, self.b_ends = a_ends, b_ends
        self.group_ends = np.intersect1d(a_ends, b_ends, assume_unique=True)
        self.a_group = np.searchsorted(self.group_ends, a_ends)
        self.b_group = np.searchsorted(self.group_ends, b_ends)

    def links(self) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of the tokens of all pairs that share a byte.

        Groups share no bytes, so runs of whole groups are multiplied one after the other.
        """
        total = int(self.group_ends[-1]) if len(self.group_ends) else 0
        cuts = np.unique(self.group_ends[np.searchsorted(self.group_ends, np.arange(_SLICE, total + _SLICE, _SLICE).clip(max=total))])
        found_a, found_b, begin, a0, b0 = [], [], 0, 0, 0
        for end in cuts:
            a1, b1 = np.searchsorted(self.a_ends, end) + 1, np.searchsorted(self.b_ends, end) + 1
            size = int(end - begin)
            tokens_bytes = Csr(_parts(self.a_ends[a0:a1] - begin), np.arange(size))
            lengths = np.diff(_parts(self.b_ends[b0:b1] - begin))
            bytes_tokens = Csr(np.arange(size + 1), np.repeat(np.arange(b1 - b0), lengths))
            a, b, _ = multiply(tokens_bytes, bytes_tokens)
            found_a.append(a + a0)
            found_b.append(b + b0)
            begin, a0, b0 = end, a1, b1
        none = np.zeros(0, np.int64)
        return np.concatenate([none, *found_a]), np.concatenate([none, *found_b])

    def group_matrices(self) -> tuple[Csr, Csr]:
        """Tokens of the first vocabulary by groups, and groups by tokens of the second."""
        tokens_groups = Csr(np.arange(len(self.a_ends) + 1), self.a_group)
        starts = np.searchsorted(self.b_group, np.arange(len(self.group_ends) + 1))
        return tokens_groups, Csr(starts, np.arange(len(self.b_ends)))

    def group_links(self) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of the tokens of all pairs that share a group."""
        a, b, _ = multiply(*self.group_matrices())
        return a, b


class Vocabularies:
    """Encodes texts by both vocabularies; a text's tokens must spell a space and the text."""

    def __init__(self, byte_level: str, pieces: bytes):
        from sentencepiece import SentencePieceProcessor

        self.a, self.b = TokenIds(byte_level).fast, SentencePieceProcessor(model_proto=pieces)
        ranks = byte_ranks(json.loads(byte_level))
        self.a_bytes = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.a_bytes[i] = token
        self.b_bytes = [
            bytes([int(self.b.id_to_piece(i)[3:-1], 16)]) if self.b.is_byte(i)
            else b"" if self.b.is_control(i) or self.b.is_unknown(i)
            else self.b.id_to_piece(i).replace("▁", " ").encode() for i in range(self.b.get_piece_size())]
        self.a_lengths = np.array([len(t) for t in self.a_bytes])
        self.b_lengths = np.array([len(t) for t in self.b_bytes])
        # Each id in decimal, with what can follow it in a list of groups.
        size = max(len(self.a_bytes), len(self.b_bytes))
        self.size, self.decimal = size, pa.array([f"{i}{mark}" for mark in ",|;" for i in range(size)], pa.large_string())

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        none = np.zeros(0, np.int64)
        if not text:
            return none, none
        spelled = (" " + text).encode()
        a, b = self.a.encode_ordinary(" " + text), self.b.encode(text)
        if b"".join([self.a_bytes[i] for i in a]) != spelled or b"".join([self.b_bytes[i] for i in b]) != spelled:
            return none, none
        return np.array(a, np.int64), np.array(b, np.int64)

    def listed(self, a: np.ndarray, b: np.ndarray, aligned: Alignment) -> tuple[memoryview, np.ndarray]:
        """All groups as ``a1,a2|b1;a3|b2,b3;``, and where the text of each group ends."""
        key = np.concatenate([2 * aligned.a_group, 2 * aligned.b_group + 1])
        order = np.argsort(key, kind="stable")
        key, ids = key[order], np.concatenate([a, b])[order]
        last = np.append(key[1:] != key[:-1], True)[:len(key)]
        text = pc.take(self.decimal, pa.array(ids + self.size * np.where(last, 1 + key % 2, 0)))
        _, offsets, data = text.buffers()
        ends = np.frombuffer(offsets, np.int64)[1:len(text) + 1]
        return memoryview(data) if data else memoryview(b""), ends[last & (key % 2 == 1)]


@lru_cache(maxsize=1)
def _vocabularies(byte_level: str, pieces: bytes) -> Vocabularies:
    """One pair of encoders per Python worker, for all its tasks."""
    return Vocabularies(byte_level, pieces)


_PAIRS = pa.list_(pa.struct([("a", pa.int32()), ("b", pa.int32()), ("n", pa.int64())]))
_STATISTICS = ("n_a", "n_b", "n_groups", "n_links", "n_group_links")


def _sums(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Sums of consecutive parts that end at ``ends``."""
    return np.diff(_parts(np.concatenate([[0], np.cumsum(values)])[ends]))


class _Chunk:
    """Aligns texts a slice at a time and gathers what each needs for the counts."""

    def __init__(self, vocabularies: Vocabularies, digest: bool):
        self.vocabularies, self.digest = vocabularies, digest
        self.ids, self.statistics, self.groups, self.pairs = [], [], [], []
        self.waiting, self.waiting_bytes, self.bytes = [], 0, 0

    def add(self, example, text: str) -> None:
        self.ids.append(example)
        self.waiting.append(self.vocabularies.encode(text))
        self.waiting_bytes += len(text)
        self.bytes += len(text)
        if self.waiting_bytes >= _SLICE:
            self.align()

    def align(self) -> None:
        if not self.waiting:
            return
        v = self.vocabularies
        a_upto, b_upto = (np.cumsum([len(t[i]) for t in self.waiting]) for i in range(2))
        a, b = (np.concatenate([t[i] for t in self.waiting]) for i in range(2))
        aligned = Alignment(np.cumsum(v.a_lengths[a]), np.cumsum(v.b_lengths[b]))
        link_a, link_b = aligned.links()
        links_upto = np.searchsorted(link_a, a_upto)
        groups_upto = _parts(aligned.a_group + 1)[a_upto]
        # Links within a group all differ, so their number needs no list of them.
        in_groups = _sums(row_sizes(*aligned.group_matrices()), a_upto)
        self.statistics.append(np.stack([np.diff(_parts(x)) for x in (a_upto, b_upto, groups_upto, links_upto)] + [in_groups]))
        text, ends = v.listed(a, b, aligned)
        bounds = _parts(ends)[_parts(groups_upto)]
        for begin, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            said = text[begin:max(begin, end - 1)]
            self.groups.append("" if begin == end else hashlib.sha256(said).hexdigest() if self.digest else str(said, "ascii"))
        self.pairs.append(a[link_a] << 32 | b[link_b])
        self.waiting, self.waiting_bytes = [], 0

    def rows(self, chunk: int, kind: pa.DataType) -> Iterator[pa.RecordBatch]:
        self.align()
        pairs, links, counts = np.unique(np.concatenate(self.pairs), return_inverse=True, return_counts=True)
        statistics = np.concatenate(self.statistics, axis=1)
        links = links.astype("<u4")
        upto = _parts(np.cumsum(statistics[3])).tolist()
        listed = pa.StructArray.from_arrays(
            [pa.array(x, t.type) for x, t in zip((pairs >> 32, pairs & 0xFFFFFFFF, counts), _PAIRS.value_type)],
            fields=list(_PAIRS.value_type))
        # The chunk's first row carries its pairs.
        n = len(self.ids)
        carried = pa.ListArray.from_arrays(pa.array([0] + [len(pairs)] * n, pa.int32()), listed, type=_PAIRS,
                                           mask=pa.array([False] + [True] * (n - 1)))
        out = pa.RecordBatch.from_arrays(
            [pa.array(self.ids, kind), *[pa.array(x, pa.int64()) for x in statistics], pa.array(self.groups, pa.string()),
             pa.array([chunk] * n, pa.int64()), pa.array([links[i:j].tobytes() for i, j in zip(upto, upto[1:])], pa.binary()), carried],
            ["id", *_STATISTICS, "groups", "chunk", "links", "pairs"])
        for at in range(0, n, 1024):
            yield out.slice(at, 1024)


def _aligner(byte_level, pieces, digest: bool):
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabularies = _vocabularies(byte_level.value, pieces.value)
        number, chunk, kind = TaskContext.get().partitionId() << 32, _Chunk(vocabularies, digest), None
        for batch in batches:
            kind = batch.column(0).type
            for example, text in zip(*batch.columns):
                chunk.add(example.as_py(), text.as_py() or "")
                if chunk.bytes >= _CHUNK:
                    yield from chunk.rows(number, kind)
                    number, chunk = number + 1, _Chunk(vocabularies, digest)
        if chunk.ids:
            yield from chunk.rows(number, kind)

    return align


def _look_up(texts: pa.Table, pairs: pa.Table) -> pa.Table:
    """Add up over each text's links how often they occur in all texts."""
    size = len(pairs)
    count, best = np.zeros(size, np.int64), np.zeros(size, np.int64)
    at = pairs["at"].to_numpy()
    count[at], best[at] = pairs["count"].to_numpy(), pairs["best"].to_numpy(zero_copy_only=False)
    sums = []
    for links in texts["links"]:
        own = np.frombuffer(links.as_buffer(), "<u4")
        sums.append((int(best[own].sum()), int(count[own].sum())))
    return texts.drop_columns(["chunk", "links"]).append_column(
        "n_best", pa.array([s[0] for s in sums], pa.int64())).append_column("count_sum", pa.array([s[1] for s in sums], pa.int64()))


def align_tokens(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *, byte_level: str | None = None,
    pieces: str | None = None, digest: bool = False,
) -> DataFrame:
    """Align the tokens of a byte-level vocabulary (A) and of a sentencepiece model (B) in every text.

    Both read a space and the text; special tokens written out in it are plain
    text. A text that is null or empty, or that the tokens of either don't spell
    byte for byte, has no tokens. Returns one row per row of ``docs``: ``id_col``,
    ``n_a`` and ``n_b`` (tokens), ``n_groups``, ``n_links`` (pairs that share a byte),
    ``n_group_links`` (pairs that share a group), ``groups`` (ids as
    ``a1,a2|b1;a3|b2,b3``; with ``digest`` the SHA-256 of that; '' without tokens),
    ``n_best`` (links whose ids are linked as often, in all texts, as the B id is with
    any) and ``count_sum`` (how often the ids of each link are linked, added up).

    ``byte_level`` and ``pieces`` default to ``byte_bpe_50k.json`` and
    ``piece_bpe_32k.model`` in ``TOKENIZER_DIR``. What is found in texts is written to
    the session's checkpoint folder once and read from there.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(byte_level or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        a = spark.sparkContext.broadcast(f.read())
    with open(pieces or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        b = spark.sparkContext.broadcast(f.read())
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    numbers = ", ".join(f"{c} bigint" for c in _STATISTICS)
    schema = f"id {kind}, {numbers}, groups string, chunk bigint, links binary, pairs array<struct<a:int,b:int,n:bigint>>"
    folder = new_run_dir(spark, "token_alignment")
    rows.mapInArrow(_aligner(a, b, digest), schema).write.parquet(folder)
    # Read twice, so that Spark tells the columns of the two sides apart.
    texts, chunks = (spark.read.schema(schema).parquet(folder) for _ in range(2))

    listed = chunks.where("pairs is not null").select("chunk", F.posexplode("pairs").alias("at", "pair")).select("chunk", "at", "pair.*")
    counts = listed.groupBy("a", "b").agg(F.sum("n").alias("count"))
    highest = counts.groupBy("b").agg(F.max("count").alias("highest"))
    judged = counts.join(highest, "b").select("a", "b", "count", (F.col("count") == F.col("highest")).cast("int").alias("best"))
    known = listed.join(judged, ["a", "b"]).select("chunk", "at", "count", "best")
    out = texts.drop("pairs").groupBy("chunk").cogroup(known.groupBy("chunk")).applyInArrow(
        _look_up, f"id {kind}, {numbers}, groups string, n_best bigint, count_sum bigint")
    return out.withColumnRenamed("id", id_col)
