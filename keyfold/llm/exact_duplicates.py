"""Copies of a text, found with a Bloom filter of the hashes that occur more than once.

A first pass counts how many texts hit each position of the filter and keeps
the positions hit twice or more. A text with an unrepeated hash is unique and
never leaves its partition; only the others are grouped by their SHA-256.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyfold.llm.bloom import flag
from keyfold.llm.groups import join_groups
from keyfold.sources.paths import ensure_checkpoint_dir


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Say for every row which row with the same text stays.

    Texts are equal when identical; null counts as empty. The row with the
    largest id stays (a null id is smallest); of rows that repeat that id too,
    exactly one. Returns ``id_col``, ``keep_id``, ``group_size``, ``kept`` and
    ``text_sha256``, one row per input row.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    text = F.coalesce(F.col(text_col), F.lit(""))
    keyed = docs.select(
        F.col(id_col).alias("id"), F.monotonically_increasing_id().alias("row"),
        F.unhex(F.sha2(text, 256)).alias("sha"), F.xxhash64(text).alias("hash"),
    ).checkpoint()
    flagged = flag(keyed, "repeated", keyed.select("hash"), repeated=True)
    candidates = flagged.where("repeated")
    groups = candidates.groupBy("sha").agg(F.max(F.struct("id", "row")).alias("keep"), F.count("*").alias("size"))
    grouped = join_groups(candidates, groups, "sha", keyed.count()).select(
        "id", F.col("keep.id").alias("keep_id"), F.col("size").alias("group_size"),
        (F.col("keep.row") == F.col("row")).alias("kept"), "sha")
    unique = flagged.where("not repeated").select(
        "id", F.col("id").alias("keep_id"), F.lit(1).cast("bigint").alias("group_size"), F.lit(True).alias("kept"), "sha")
    return unique.unionByName(grouped).select(
        F.col("id").alias(id_col), "keep_id", "group_size", "kept", F.lower(F.hex("sha")).alias("text_sha256"))


def without_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Keep one row of each text, by the rules of :func:`exact_duplicates`, with all its columns."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(
        F.struct(F.col(id_col)).alias("rank"), F.sha2(text, 256).alias("sha"), F.xxhash64(text).alias("hash"),
        F.struct("*").alias("row"))
    flagged = flag(rows, "repeated", docs.select(F.xxhash64(text).alias("hash")), repeated=True)
    unique = flagged.where("not repeated").select("row")
    chosen = flagged.where("repeated").groupBy("sha").agg(F.max_by("row", "rank").alias("row")).select("row")
    return unique.unionByName(chosen).select("row.*")
