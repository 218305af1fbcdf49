"""Test passages inside documents, found by a Wu-Manber search over words.

All runs of ten words of the test items are searched at once. A table says for
each pair of neighbouring words how far the search may move on before any run
could end; where it may not move, the pair selects the few runs that end with
it, and their words are compared with the document's.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyfold.llm.words import fold, mix, word_hashes
from keyfold.session import ship_package
from keyfold.sources.paths import list_dirs, new_run_dir

WINDOW = 10
# Characters of test items whose tables are held in memory at once.
BLOCK_CHARS = 4_000_000
# Bytes of documents searched at once, and bytes that wait together for all blocks if there are several.
_CHUNK = 1 << 20
_HELD = 256 << 20
_LANE = 64
_FIRST = np.uint64(0x9E3779B97F4A7C15)


class RunsOfLength:
    """Shift table and suffix buckets for the word runs of one length in a block of items.

    Runs are given by their words' hashes, the bytes where they start and end in
    ``text``, and the number of their item.
    """

    def __init__(self, words: np.ndarray, text: bytes, starts: np.ndarray, ends: np.ndarray, items: np.ndarray):
        self.length = words.shape[1]
        self.block = min(2, self.length)
        self.mask = np.uint64((1 << max(12, (8 * words.size).bit_length())) - 1)
        self.shift = np.full(int(self.mask) + 1, min(self.length - self.block + 1, 255), np.uint8)
        for end in range(self.block - 1, self.length):
            np.minimum.at(self.shift, self._blocks(words, end) & self.mask, min(self.length - 1 - end, 255))
        suffix, run = self._blocks(words, self.length - 1), self._run(words.T)
        order = np.lexsort((run, suffix))
        self.suffix, self.run, self.text = suffix[order], run[order], text
        self.starts, self.ends, self.items = starts[order], ends[order], items[order]

    def _blocks(self, words: np.ndarray, end) -> np.ndarray:
        last = words[..., end]
        return mix(words[..., end - 1] * _FIRST + last) if self.block == 2 else last

    def _run(self, words: np.ndarray) -> np.ndarray:
        """A hash of whole runs; row k holds the k-th word of each."""
        total = np.zeros(words.shape[1], np.uint64)
        for word in words:
            total = mix(total * _FIRST + word)
        return total

    def search(self, words: np.ndarray) -> Iterator[tuple[int, int]]:
        """Last word of each possible occurrence, and the first run it may be, in the order of the buckets.

        The words are cut into lanes that move on together, each by its own shifts.
        """
        at = np.arange(self.length - 1, len(words), _LANE)
        end = np.minimum(at + _LANE, len(words))
        while len(at):
            blocks = self._blocks(words, at)
            shift = self.shift[blocks & self.mask]
            if (stop := shift == 0).any():
                yield from self._in_buckets(words, at[stop], blocks[stop])
            at = at + np.maximum(shift, 1)
            live = at < end
            at, end = at[live], end[live]

    def _in_buckets(self, words: np.ndarray, at: np.ndarray, suffix: np.ndarray) -> Iterator[tuple[int, int]]:
        low, high = (np.searchsorted(self.suffix, suffix, side) for side in ("left", "right"))
        some = low < high
        at, low, high = at[some], low[some], high[some]
        if not len(at):
            return
        run, last = self._run(words[at - np.arange(self.length - 1, -1, -1)[:, None]]), high
        while (open_ := low < high).any():
            middle = (low + high) // 2
            less = open_ & (self.run[np.minimum(middle, len(self.run) - 1)] < run)
            low, high = np.where(less, middle + 1, low), np.where(open_ & ~less, middle, high)
        for i in np.flatnonzero((low < last) & (self.run[np.minimum(low, len(self.run) - 1)] == run)):
            yield int(at[i]), int(low[i])

    def items_of(self, first: int, said: bytes) -> set[int]:
        """Items that hold the run ``said``; runs of its hash start at ``first``."""
        found, i = set(), first
        while i < len(self.run) and self.run[i] == self.run[first] and self.suffix[i] == self.suffix[first]:
            if self.text[self.starts[i]:self.ends[i]] == said:
                found.add(int(self.items[i]))
            i += 1
        return found


def _tables(texts: list[bytes], window: int) -> list[RunsOfLength]:
    """Tables of all runs of ``window`` words; an item of fewer words is one run."""
    folded = [fold(t) for t in texts]
    text = b"\n".join(folded)
    starts, ends, words = word_hashes(text)
    first = np.searchsorted(starts, np.cumsum([0] + [len(t) + 1 for t in folded]))
    n_words = np.diff(first)
    tables = []
    for length in np.unique(np.minimum(n_words, window)).tolist():
        if not length:
            continue
        own = np.flatnonzero(np.minimum(n_words, window) == length)
        n_runs = n_words[own] - length + 1
        begin = np.repeat(first[own] - np.cumsum(n_runs) + n_runs, n_runs) + np.arange(n_runs.sum())
        tables.append(RunsOfLength(
            words[begin[:, None] + np.arange(length)], text, starts[begin], ends[begin + length - 1], np.repeat(own, n_runs)))
    return tables


def _search_chunk(texts: list[bytes], names: list[str], tables: list[RunsOfLength]) -> list[dict]:
    """Number of words, covered word ranges and items found, for each text."""
    data = b"\n".join(texts)
    starts, ends, words = word_hashes(data)
    offsets = np.cumsum([0] + [len(t) + 1 for t in texts])
    first = np.searchsorted(starts, offsets)
    owner = np.repeat(np.arange(len(texts)), np.diff(first))
    found: dict[int, tuple[list, set]] = defaultdict(lambda: ([], set()))
    for table in tables:
        for last, run in table.search(words):
            start = last - table.length + 1
            if owner[start] == owner[last] and (items := table.items_of(run, fold(data[starts[start]:ends[last]]))):
                ranges, seen = found[int(owner[last])]
                begin = start - int(first[owner[last]])
                ranges.append({"start": begin, "end": begin + table.length})
                seen.update(names[i] for i in items)
    return [
        {"n_words": int(first[i + 1] - first[i]), "ranges": found[i][0] if i in found else [],
         "items": sorted(found[i][1]) if i in found else []}
        for i in range(len(texts))
    ]


_FOUND = pa.struct([
    ("n_words", pa.int64()),
    ("ranges", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
    ("items", pa.list_(pa.string())),
])


@lru_cache(maxsize=1)
def _block(folder: str, block: int, window: int) -> tuple[list[str], list[RunsOfLength]]:
    """Names and tables of one block of items; the last one read stays with the Python worker."""
    store, path = fs.FileSystem.from_uri(f"{folder}/block={block}")
    rows = pq.read_table(path, filesystem=store, columns=["id", "text"], partitioning=None)
    return rows["id"].to_pylist(), _tables(rows["text"].to_pylist(), window)


def _merged(found: list[dict], more: list[dict]) -> list[dict]:
    return [
        {"n_words": a["n_words"], "ranges": a["ranges"] + b["ranges"], "items": sorted({*a["items"], *b["items"]})}
        for a, b in zip(found, more)
    ]


def _search_batch(batch: pa.Array, names: list[str], tables: list[RunsOfLength]) -> list[dict]:
    out: list[dict] = []
    chunk: list[bytes] = []
    size = 0
    for text in batch:
        chunk.append(text.as_py() or b"")
        size += len(chunk[-1])
        if size >= _CHUNK:
            out += _search_chunk(chunk, names, tables)
            chunk, size = [], 0
    return out + _search_chunk(chunk, names, tables) if chunk else out


def _groups(batches: Iterator[pa.Array], size: int) -> Iterator[list[pa.Array]]:
    """Consecutive batches of at least ``size`` bytes together."""
    group, held = [], 0
    for batch in batches:
        group.append(batch)
        held += batch.nbytes
        if held >= size:
            yield group
            group, held = [], 0
    if group:
        yield group


def _searcher(folder: str, blocks: list[int], window: int):
    @F.arrow_udf("n_words bigint, ranges array<struct<start:bigint,end:bigint>>, items array<string>")
    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        # With several blocks texts wait, so that a task builds the tables of each block once.
        for group in _groups(batches, _HELD if len(blocks) > 1 else 0):
            found = [_search_batch(batch, [], []) for batch in group] if not blocks else None
            for block in blocks:
                names, tables = _block(folder, block, window)
                now = [_search_batch(batch, names, tables) for batch in group]
                found = [_merged(a, b) for a, b in zip(found, now)] if found else now
            for rows in found:
                yield pa.array(rows, _FOUND)

    return search


def _covered(ranges: Column) -> Column:
    """Number of words inside any of the ranges."""
    start = F.struct(F.lit(0).cast("bigint").alias("n"), F.lit(0).cast("bigint").alias("upto"))
    return F.aggregate(F.array_sort(ranges), start, lambda a, r: F.struct(
        (a["n"] + F.greatest(r["end"] - F.greatest(r["start"], a["upto"]), F.lit(0))).alias("n"),
        F.greatest(a["upto"], r["end"]).alias("upto")), lambda a: a["n"])


def contamination(
    docs: DataFrame, items: DataFrame, text_col: str = "text", item_id_col: str = "item_id",
    item_text_col: str = "text", *, window: int = WINDOW, block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Add ``contamination`` to each document: what it holds of the test items.

    The column has ``n_words``, ``n_hit`` (words inside any occurrence of
    ``window`` consecutive words of an item), ``items`` (ids of items found, as
    sorted strings) and ``ranges`` (where, in words from 0, end exclusive). An
    item of fewer words counts whole; one without words, or null, is never
    found. A null text has no words. A null item id reads as an empty string.
    A column of that name in ``docs`` is replaced.

    Spark writes the items to the session's checkpoint folder in blocks of about
    ``block_chars`` characters. Tasks read and search one block at a time, so more
    items do not take more memory, and none pass through the driver.
    """
    ship_package(docs.sparkSession)
    texts = items.select(
        F.coalesce(F.col(item_id_col).cast("string"), F.lit("")).alias("id"),
        F.encode(F.coalesce(item_text_col, F.lit("")), "UTF-8").alias("text"))
    n_blocks = (texts.agg(F.sum(F.length("text"))).first()[0] or 0) // block_chars + 1
    folder = new_run_dir(docs.sparkSession, "test_items")
    texts.withColumn("block", F.pmod(F.xxhash64("id", "text"), F.lit(n_blocks))).write.partitionBy("block").parquet(folder)
    blocks = sorted(int(d.rstrip("/").rsplit("=", 1)[1]) for d in list_dirs(docs.sparkSession, folder))
    searched = docs.withColumn("contamination", _searcher(folder, blocks, window)(F.encode(text_col, "UTF-8")))
    found = F.col("contamination")
    return searched.withColumn("contamination", F.struct(
        found["n_words"].alias("n_words"), _covered(found["ranges"]).alias("n_hit"), found["items"].alias("items"),
        found["ranges"].alias("ranges")))


def without_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Drop documents that hold a passage of a test item; all columns stay as they are."""
    rows = docs.select(F.col("text"), F.struct("*").alias("row"))
    return contamination(rows, items).where("contamination.n_hit = 0").select("row.*")
