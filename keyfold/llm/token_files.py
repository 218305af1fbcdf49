"""Token ids of a corpus in Arrow files, as sequences of one length.

The ids of all texts, each with an end mark, stand one after the other in the
order of the texts' ids. They are cut into sequences of equal length, so a file
holds columns of fixed-size lists: ``ids``, and ``mask``, which is false where the
last sequence of a file is filled up. A third column lists the texts that begin
in each sequence. Files are in Arrow's file format with the same number of
sequences in every batch; any sequence is found by its number and, in a mapped
file, read without a copy.

``TokenFiles`` is a Spark data source for such folders. A table of contents is
written when all tasks are done; files that it does not name, from attempts that
were lost, are never read.
"""

from __future__ import annotations

import json
import os
import uuid
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, DataSourceReader, InputPartition, WriterCommitMessage

from keyfold.llm.vocabularies import WordEndIds
from keyfold.session import ship_package

SEQUENCE = 2048
END = 2
# Bytes of ids in a batch of sequences.
_BATCH = 4 << 20
_CONTENTS = "contents.json"


def _sequence_type(width: int, length: int, id_type: pa.DataType) -> pa.Schema:
    ids = {2: pa.uint16(), 4: pa.uint32()}[width]
    begins = pa.list_(pa.struct([("id", id_type), ("offset", pa.int32())]))
    return pa.schema([("ids", pa.list_(ids, length)), ("mask", pa.list_(pa.bool_(), length)), ("begins", begins)])


@dataclass
class _Written(WriterCommitMessage):
    """A finished file: its place in the order, how many ids and texts it holds."""

    partition: int
    name: str
    ids: int
    texts: int


class _Writer(DataSourceArrowWriter):
    def __init__(self, path: str, id_type: str, width: int, length: int):
        self.path, self.id_type, self.width, self.length = path, id_type, width, length

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WriterCommitMessage:
        partition = TaskContext.get().partitionId()
        store, folder = fs.FileSystem.from_uri(self.path)
        store.create_dir(folder, recursive=True)
        name = f"{partition:06d}-{uuid.uuid4().hex}.arrow"
        per_batch = max(1, _BATCH // (self.length * self.width)) * self.length
        waiting, begins, size, ids, texts = [], [], 0, 0, 0
        sink = schema = None

        def flush(upto: int) -> None:
            """Write the first ``upto`` waiting ids; the last sequence is filled up."""
            nonlocal waiting, begins, size
            joined = np.concatenate(waiting)
            rows = -(-upto // self.length)
            block = np.zeros(rows * self.length, joined.dtype)
            block[:upto] = joined[:upto]
            now = [b for b in begins if b[1] < upto]
            at = np.array([b[1] for b in now], np.int64)
            starts = np.searchsorted(at, np.arange(rows + 1) * self.length)
            kind = schema.field("begins").type
            listed = pa.StructArray.from_arrays(
                [pa.array([b[0] for b in now], kind.value_type[0].type), pa.array(at % self.length, pa.int32())],
                fields=list(kind.value_type))
            writer.write_batch(pa.RecordBatch.from_arrays([
                pa.FixedSizeListArray.from_arrays(pa.array(block), type=schema.field("ids").type),
                pa.FixedSizeListArray.from_arrays(pa.array(np.arange(len(block)) < upto), type=schema.field("mask").type),
                pa.ListArray.from_arrays(pa.array(starts, pa.int32()), listed, type=kind)], schema=schema))
            waiting, size = [joined[upto:]], size - upto
            begins = [(i, at - upto) for i, at in begins[len(now):]]

        for batch in iterator:
            if sink is None:
                schema = _sequence_type(self.width, self.length, batch.column(0).type)
                sink = store.open_output_stream(f"{folder}/{name}")
                writer = pa.ipc.new_file(sink, schema)
            for text, own in zip(*batch.columns):
                own = np.frombuffer(own.as_buffer(), f"<u{self.width}")
                begins.append((text.as_py(), size))
                waiting.append(own)
                size += len(own)
                ids += len(own)
                texts += 1
                while size >= per_batch:
                    flush(per_batch)
        if sink is not None:
            if size:
                flush(size)
            writer.close()
            sink.close()
        return _Written(partition, name, ids, texts)

    def commit(self, messages: list[WriterCommitMessage | None]) -> None:
        files = sorted((m for m in messages if m and m.texts), key=lambda m: m.partition)
        store, folder = fs.FileSystem.from_uri(self.path)
        store.create_dir(folder, recursive=True)
        if store.get_file_info(f"{folder}/{_CONTENTS}").type != fs.FileType.NotFound:
            raise FileExistsError(f"{self.path} holds token files already")
        contents = {"id_type": self.id_type, "width": self.width, "length": self.length,
                    "files": [{"name": m.name, "ids": m.ids, "texts": m.texts} for m in files]}
        with store.open_output_stream(f"{folder}/{_CONTENTS}") as out:
            out.write(json.dumps(contents).encode())


def _contents(path: str) -> dict:
    store, folder = fs.FileSystem.from_uri(path)
    with store.open_input_stream(f"{folder}/{_CONTENTS}") as file:
        return json.loads(file.read())


@dataclass
class _File(InputPartition):
    name: str
    start: int


class _Reader(DataSourceReader):
    def __init__(self, path: str):
        self.path = path

    def partitions(self) -> list[InputPartition]:
        files = _contents(self.path)["files"]
        starts = accumulate((f["ids"] for f in files), initial=0)
        # Spark asks for one part at least.
        return [_File(f["name"], start) for f, start in zip(files, starts)] or [_File("", 0)]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        if not partition.name:
            return
        store, folder = fs.FileSystem.from_uri(self.path)
        start, text, parts = partition.start, None, []
        with store.open_input_file(f"{folder}/{partition.name}") as source, pa.ipc.open_file(source) as file:
            kind = file.schema.field("begins").type.value_type[0].type

            def rows(done: list) -> pa.RecordBatch:
                return pa.RecordBatch.from_arrays(
                    [pa.array([d[0] for d in done], kind), pa.array([d[1] for d in done], pa.int64()),
                     pa.array([d[2] for d in done], pa.binary())], ["id", "start", "ids"])

            for k in range(file.num_record_batches):
                batch, done = file.get_batch(k), []
                ids, mask, begins = batch.columns
                values = ids.flatten().to_numpy()[:mask.flatten().true_count]
                of = np.repeat(np.arange(len(begins)), begins.value_lengths().to_numpy())
                listed = begins.flatten()
                at = (of * ids.type.list_size + listed.field("offset").to_numpy()).tolist()
                for name, begin, end in zip(listed.field("id"), at, [*at[1:], len(values)]):
                    if begin == at[0]:
                        parts.append(values[:begin])
                    if text is not None:
                        done.append((text.as_py(), start, b"".join(p.astype("<u4").tobytes() for p in parts)))
                        start += sum(map(len, parts))
                    text, parts = name, [values[begin:end]]
                if not at:
                    parts.append(values)
                if done:
                    yield rows(done)
            yield rows([(text.as_py(), start, b"".join(p.astype("<u4").tobytes() for p in parts))])


class TokenFiles(DataSource):
    """Rows ``id, ids``, sorted by ``id`` over all partitions, as Arrow files; read back with ``start``.

    Options for writing: ``width`` (bytes of an id in the ``ids`` column and in the
    files, 2 or 4) and ``length`` (ids in a sequence). ``start`` is the number of
    ids before the text in the whole folder; ``ids`` are read as little-endian
    unsigned 32-bit numbers. Paths are those that Arrow's file systems open.
    """

    @classmethod
    def name(cls) -> str:
        return "token_files"

    def schema(self) -> str:
        return f"id {_contents(self.options['path'])['id_type']}, start bigint, ids binary"

    def reader(self, schema) -> DataSourceReader:
        return _Reader(self.options["path"])

    def writer(self, schema, overwrite: bool) -> DataSourceArrowWriter:
        width, length = int(self.options.get("width", 4)), int(self.options.get("length", SEQUENCE))
        return _Writer(self.options["path"], schema[0].dataType.simpleString(), width, length)


class Sequences:
    """Sequences of a folder of token files by number, each as (ids, mask).

    In a local folder the ids are a view of the mapped file. Elsewhere the batch
    that holds the sequence is read.
    """

    def __init__(self, path: str):
        contents = _contents(path)
        self.store, self.folder = fs.FileSystem.from_uri(path)
        self.length, self.names = contents["length"], [f["name"] for f in contents["files"]]
        self.first = list(accumulate((-(-f["ids"] // self.length) for f in contents["files"]), initial=0))
        self.open = lru_cache(maxsize=64)(self._open)

    def _open(self, name: str):
        path = f"{self.folder}/{name}"
        local = isinstance(self.store, fs.LocalFileSystem)
        file = pa.ipc.open_file(pa.memory_map(path) if local else self.store.open_input_file(path))
        return file, len(file.get_batch(0))

    def __len__(self) -> int:
        return self.first[-1]

    def __getitem__(self, i: int) -> tuple[np.ndarray, np.ndarray]:
        if not 0 <= i < len(self):
            raise IndexError(i)
        k = bisect_right(self.first, i) - 1
        file, per_batch = self.open(self.names[k])
        batch, row = divmod(i - self.first[k], per_batch)
        ids, mask, _ = file.get_batch(batch).slice(row, 1).columns
        return ids.flatten().to_numpy(), mask.flatten().to_numpy(zero_copy_only=False)


@lru_cache(maxsize=1)
def _encoder(definition: str) -> WordEndIds:
    """One encoder per Python worker, for all its tasks."""
    return WordEndIds(definition)


def _encode(definition, end: int, width: int):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = _encoder(definition.value)
        mark = np.array([end], f"<u{width}").tobytes()
        for batch in batches:
            own = [ids(t.as_py() or "").astype(f"<u{width}").tobytes() + mark for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(own, pa.binary())], ["id", "ids"])

    return encode


def write_token_files(
    docs: DataFrame, path: str, id_col: str = "doc_id", text_col: str = "text", *, tokenizer: str | None = None,
    end: int = END, length: int = SEQUENCE,
) -> None:
    """Encode every text and write the ids to a new folder of token files, in ascending order of ``id_col``.

    A null text counts as empty: its end mark alone. A null id comes first; rows
    that repeat an id all stay, ordered by their texts' hashes. Texts are sorted into
    ranges by Spark, and each range becomes one file. ``tokenizer`` is a file of the
    ``tokenizers`` library whose tokens mark the ends of words, by default
    ``word_bpe_49k.json`` in ``TOKENIZER_DIR``.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        definition = f.read()
    width = 2 if max(end, *json.loads(definition)["model"]["vocab"].values()) < 1 << 16 else 4
    # The last column parts copies of a row, so that no range has to hold all of them.
    order = ["id", "hash", "row"]
    rows = docs.select(
        F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("hash"),
        F.monotonically_increasing_id().alias("row"))
    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order).select("id", "text")
    kind = rows.schema["id"].dataType.simpleString()
    encoded = ordered.mapInArrow(_encode(spark.sparkContext.broadcast(definition), end, width), f"id {kind}, ids binary")
    spark.dataSource.register(TokenFiles)
    encoded.write.format("token_files").options(width=width, length=length).mode("append").save(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The texts of a folder of token files: ``id``, ``start`` and ``ids``."""
    ship_package(spark)
    spark.dataSource.register(TokenFiles)
    return spark.read.format("token_files").load(path)
