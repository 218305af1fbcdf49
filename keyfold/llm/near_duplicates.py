"""Texts whose sets of word n-grams are similar, found by MinHash bands and verified exactly.

Texts with equal n-gram sets count as one class from the start. One row per
class and band goes to the band's hash; classes that meet in a band are
compared on their full n-gram sets, in blocks, by the first band they share.
Each block returns one row per class, never its pairs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyfold.llm.bloom import flag
from keyfold.llm.components import connected_components
from keyfold.llm.groups import join_groups
from keyfold.llm.words import mix, ngram_hashes, word_hashes
from keyfold.session import ship_package
from keyfold.sources.paths import ensure_checkpoint_dir

NGRAM = 5
SIMILARITY = 0.8
RECALL = 0.999
MAX_HASHES = 64
# Classes, and n-grams in them, that one block compares with another.
BLOCK_CLASSES = 1024
BLOCK_NGRAMS = 2_000_000


def bands_for(similarity: float, recall: float, max_hashes: int) -> tuple[int, int]:
    """Numbers of bands and of rows per band.

    Two texts of the given similarity share a band with probability ``recall``
    or more. Of the choices within ``max_hashes`` the one with most rows is
    taken, as it lets the fewest dissimilar texts meet.
    """
    best = None
    for rows in range(1, max_hashes + 1):
        bands = 1 if similarity == 1 else ceil(log(1 - recall) / log(1 - similarity**rows))
        if bands * rows <= max_hashes:
            best = bands, rows
    if best is None:
        raise ValueError(f"{max_hashes} hashes cannot reach recall {recall} at {similarity}")
    return best


def _minima(ngrams: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """For each hash function the least value over all n-grams, in slices that fit the cache."""
    least = np.full(len(factors), np.iinfo(np.uint64).max, np.uint64)
    for i in range(0, len(ngrams), 2048):
        np.minimum(least, (ngrams[None, i:i + 2048] * factors[:, None]).min(1), out=least)
    return least


def _signer(ngram: int, bands: int, rows: int):
    factors = mix(np.arange(1, bands * rows + 1, dtype=np.uint64)) | np.uint64(1)
    weights = mix(np.arange(1001, 1001 + rows, dtype=np.uint64)) | np.uint64(1)
    number = np.arange(bands, dtype=np.uint64)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, sizes, signatures = [], [], []
            for text in batch.column(1):
                grams = np.unique(ngram_hashes(word_hashes(text.as_py() or b"")[2], ngram))
                sizes.append(len(grams))
                if not len(grams):
                    keys.append(None)
                    signatures.append(None)
                    continue
                keys.append(hashlib.blake2b(grams.tobytes(), digest_size=16).digest())
                least = _minima(grams, factors).reshape(bands, rows)
                signatures.append(mix((mix(least) * weights).sum(1, dtype=np.uint64) + number).view(np.int64))
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array(keys, pa.binary()), pa.array(sizes, pa.int64()),
                pa.array(signatures, pa.list_(pa.int64())),
            ], ["id", "class", "ngrams", "bands"])

    return sign


def _ngram_sets(ngram: int):
    """Full n-gram sets of the texts that represent a class; ids may repeat, so the class is checked."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, grams = [], []
            for i, (text, key) in enumerate(zip(batch.column(0), batch.column(1))):
                found = np.unique(ngram_hashes(word_hashes(text.as_py() or b"")[2], ngram)).tobytes()
                if hashlib.blake2b(found, digest_size=16).digest() == key.as_py():
                    rows.append(i)
                    grams.append(found)
            kept = batch.select([1, 2, 3, 4]).take(pa.array(rows, pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [*kept.columns, pa.array(grams, pa.binary())], ["class", "copies", "bands", "meets", "grams"])

    return read


def similar_in_group(grams: list[np.ndarray], wanted: np.ndarray, similarity: float) -> np.ndarray:
    """Which of the wanted pairs of sets are similar, as a symmetric boolean matrix.

    Each set is held as its difference from the n-grams that most sets of the
    group have. Near copies differ from those in a few places only, so counting
    common differences costs little even for thousands of them.
    """
    n = len(grams)
    values, counts = np.unique(np.concatenate(grams), return_counts=True)
    common = values[2 * counts > n]
    apart = [np.setxor1d(g, common, assume_unique=True) for g in grams]
    sizes = np.array([len(g) for g in grams])
    lengths = np.array([len(a) for a in apart])
    owner = np.repeat(np.arange(n), lengths)
    flat = np.concatenate(apart)
    order = np.argsort(flat, kind="stable")
    holders = owner[order]
    _, place, held = np.unique(flat[order], return_index=True, return_counts=True)
    rank = np.empty(len(flat), np.int64)
    rank[order] = np.repeat(np.arange(len(place)), held)
    ends = np.cumsum(lengths)
    similar = np.zeros((n, n), np.bool_)
    for i in np.flatnonzero(wanted.any(1)):
        mine = rank[ends[i] - lengths[i]:ends[i]]
        spans = held[mine]
        offsets = np.repeat(place[mine] - np.cumsum(spans) + spans, spans) + np.arange(spans.sum())
        shared = np.bincount(holders[offsets], minlength=n)
        differing = lengths[i] + lengths - 2 * shared
        both = (sizes[i] + sizes - differing) // 2
        similar[i] = wanted[i] & (both / (sizes[i] + sizes - both) >= similarity)
    return similar | similar.T


def _comparer(similarity: float):
    def rows_of(batches):
        for batch in batches:
            columns = [c.to_pylist() for c in batch.columns]
            yield from zip(*columns)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: list[tuple] = []
        for (_, low, high), rows in groupby(rows_of(batches), key=lambda r: r[:3]):
            rows = list({r[5]: r for r in rows}.values())
            if len(rows) < 2:
                continue
            band = rows[0][3]
            bands = np.array([r[7] for r in rows], np.int64)
            block = np.array([r[4] for r in rows])
            wanted = np.triu(np.ones((len(rows),) * 2, np.bool_), 1)
            if low != high:
                wanted &= block[:, None] != block[None, :]
            for earlier in range(band):
                wanted &= bands[:, None, earlier] != bands[None, :, earlier]
            used = np.flatnonzero(wanted.any(0) | wanted.any(1))
            if not len(used):
                continue
            similar = similar_in_group(
                [np.frombuffer(rows[i][8], np.uint64) for i in used], wanted[np.ix_(used, used)], similarity)
            links = similar @ np.array([rows[i][6] for i in used], np.int64)
            label = np.arange(len(used))
            while True:
                least = np.minimum(label, np.where(similar, label[None, :], len(used)).min(1))
                if (least == label).all():
                    break
                label = least
            out += [(rows[used[i]][5], rows[used[label[i]]][5], int(links[i])) for i in np.flatnonzero(links)]
            if len(out) > 10_000:
                yield _links(out)
                out = []
        yield _links(out)

    return compare


def _links(rows: list[tuple]) -> pa.RecordBatch:
    kinds = (("class", pa.binary()), ("other", pa.binary()), ("links", pa.int64()))
    return pa.RecordBatch.from_arrays(
        [pa.array([r[i] for r in rows], kind) for i, (_, kind) in enumerate(kinds)], [n for n, _ in kinds])


def without_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Keep one row of each group of similar texts, the one with the smallest id.

    All columns of the input are returned, whatever their names. Texts without
    words stay; of rows that repeat both id and text one stays.
    """
    rows = docs.select(
        F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("hash")).alias("key"),
        F.col(text_col).alias("text"), F.struct("*").alias("row"))
    ensure_checkpoint_dir(docs.sparkSession)
    groups = near_duplicates(rows, "key", "text")
    # Most rows are neither similar to an earlier one nor repeated; they are not shuffled.
    dropped = F.bool_or(F.col("key") != F.col("class_id"))
    doubtful = (
        groups.groupBy("key").agg(dropped.alias("dropped"), F.count("*").alias("n")).where("dropped or n > 1")
        .checkpoint()
    )
    flagged = flag(rows.withColumn("hash", F.xxhash64("key")), "doubtful", doubtful.select(F.xxhash64("key").alias("hash")))
    chosen = (
        flagged.where("doubtful").join(doubtful.where("dropped"), "key", "left_anti").dropDuplicates(["key"])
    )
    return flagged.where("not doubtful").select("row").unionByName(chosen.select("row")).select("row.*")


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *, ngram: int = NGRAM,
    similarity: float = SIMILARITY, recall: float = RECALL, max_hashes: int = MAX_HASHES,
) -> DataFrame:
    """Group texts by Jaccard similarity of their word n-grams.

    Returns one row per input row: ``id_col``, ``class_id`` (the smallest id
    among all texts connected by links), ``n_links`` (other rows whose
    similarity to this one is at least ``similarity``) and ``ngram_class`` (equal
    for texts with equal n-gram sets).

    A text of fewer words than ``ngram`` has one n-gram, all its words. A text
    without words (or null) is similar to nothing: it is a class of its own
    without links. Repeated rows and ids are separate rows with links to each
    other. Any two similar texts are compared with probability ``recall`` or
    more, and every comparison is on full sets.
    """
    spark = docs.sparkSession
    ship_package(spark)
    ensure_checkpoint_dir(spark)
    bands, rows = bands_for(similarity, recall, max_hashes)
    texts = docs.select(F.col(id_col).alias("id"), F.encode(text_col, "UTF-8").alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    signed = texts.mapInArrow(
        _signer(ngram, bands, rows), f"id {kind}, class binary, ngrams bigint, bands array<bigint>"
    ).checkpoint()

    classes = (
        signed.where("class is not null").groupBy("class", "ngrams", "bands")
        .agg(F.min("id").alias("first_id"), F.count("*").alias("copies"))
    )
    members = classes.select("class", "ngrams", F.posexplode("bands").alias("band", "key"))
    crowded = (
        members.groupBy("key").agg(F.count("*").alias("n"), F.sum("ngrams").alias("size")).where("n > 1")
        .select("key", F.ceil(F.greatest(F.col("n") / BLOCK_CLASSES, F.col("size") / BLOCK_NGRAMS))
                .cast("int").alias("blocks"))
    )
    meets = (
        members.join(crowded, "key").groupBy("class")
        .agg(F.collect_list(F.struct("key", "band", "blocks")).alias("meets"))
    )
    candidates = classes.join(meets, "class")
    hashed = texts.withColumn("hash", F.xxhash64("id"))
    wanted = flag(hashed, "wanted", candidates.select(F.xxhash64("first_id").alias("hash"))).where("wanted")
    sets = (
        wanted.join(candidates, wanted["id"].eqNullSafe(candidates["first_id"]))
        .select("text", "class", "copies", "bands", "meets")
        .mapInArrow(_ngram_sets(ngram), "class binary, copies bigint, bands array<bigint>, "
                    "meets array<struct<key:bigint,band:int,blocks:int>>, grams binary")
    )
    block = F.expr("pmod(xxhash64(class), meet.blocks)").cast("int")
    placed = (
        sets.select("class", "copies", "bands", "grams", F.explode("meets").alias("meet"))
        .withColumn("block", block)
        .withColumn("with", F.explode(F.expr("sequence(0, meet.blocks - 1)")))
        .select(F.col("meet.key").alias("key"), F.least("block", "with").alias("low"),
                F.greatest("block", "with").alias("high"), F.col("meet.band").alias("band"),
                "block", "class", "copies", "bands", "grams")
    )
    found = (
        placed.repartition("key", "low", "high").sortWithinPartitions("key", "low", "high")
        .mapInArrow(_comparer(similarity), "class binary, other binary, links bigint").checkpoint()
    )
    components = connected_components(found.select(F.col("class").alias("a"), F.col("other").alias("b")))
    groups = (
        classes.select("class", "first_id", "copies")
        .join(found.groupBy("class").agg(F.sum("links").alias("links")), "class", "left")
        .join(components.withColumnRenamed("node", "class"), "class", "left")
        .withColumn("component", F.coalesce("component", "class"))
    )
    components = groups.groupBy("component").agg(F.min("first_id").alias("class_id"), F.count("*").alias("size"))
    n_rows = signed.count()
    named = join_groups(groups, components, "component", n_rows).select(
        "class", "class_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.col("copies").alias("size")).checkpoint()
    rows = signed.select("id", "class")
    wordless = rows.where("class is null").select(
        "id", "class", F.col("id").alias("class_id"), F.lit(0).cast("bigint").alias("n_links"))
    return join_groups(rows, named, "class", n_rows).drop("size").unionByName(wordless).select(
        F.col("id").alias(id_col), F.coalesce("class_id", "id").alias("class_id"), "n_links",
        F.col("class").alias("ngram_class"))
