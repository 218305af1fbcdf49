"""The operators applied to the stored tables, with production parameters.

Each function takes the session and the folder of the tables.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.llm.chat_format import format_conversations, loss_text, read_turns
from keyfold.llm.decontamination import contamination
from keyfold.llm.exact_duplicates import exact_duplicates
from keyfold.llm.language import language_of, train
from keyfold.llm.licenses import licences_in
from keyfold.llm.near_duplicates import near_duplicates
from keyfold.llm.packing import Limits, pack
from keyfold.llm.secret_scan import KINDS, secrets_in
from keyfold.llm.token_alignment import align_tokens
from keyfold.llm.token_counts import LIMIT, token_counts
from keyfold.llm.token_files import read_token_files, write_token_files
from keyfold.llm.toxicity import THRESHOLD, labelled_texts, toxicity
from keyfold.llm.toxicity import train as toxicity_model
from keyfold.llm.whitening import whitened_components
from keyfold.sources.paths import new_run_dir


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share most of their five-word runs, and how many each is similar to."""
    return near_duplicates(_table(spark, folder, "documents"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold passages of the benchmark, and how many of their words lie in them."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    found = contamination(docs, _table(spark, folder, "benchmark"))
    of = F.col("contamination")
    return found.select(
        "doc_id", of["n_words"].alias("n_words"), of["n_hit"].alias("n_hit"),
        F.size(of["items"]).cast("bigint").alias("n_items"),
        F.sha2(F.array_join(of["items"], ","), 256).alias("items_sha256"),
        (of["n_hit"] > 0).alias("contaminated"))


def duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """For every document the one that stays of all with the same text."""
    return exact_duplicates(_table(spark, folder, "documents"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and how much of it fits into a context of 2,048 tokens."""
    docs = _table(spark, folder, "documents")
    counted = docs.select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"),
        token_counts(spark, F.col("text")).alias("tokens"))
    return counted.select(
        "doc_id", "n_bytes", F.col("tokens")["n_tokens"].alias("n_tokens"),
        (F.col("tokens")["n_tokens"] > LIMIT).alias("over_limit"), F.col("tokens")["fitting"].alias("fitting_chars"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where every token of the documents lies in training sequences of 1,024 tokens."""
    return packed_pieces(_table(spark, folder, "documents"))


def packed_pieces(docs: DataFrame) -> DataFrame:
    """Pack documents; ids are given by their checksum.

    Any number of documents may share a sequence, so short ones leave no padding.
    """
    limits = Limits()
    return pack(docs, limits=replace(limits, segments=limits.tokens)).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
        F.col("example_tokens").alias("doc_tokens"), "sequence_id", "offset")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in documents, plain or encoded, and where they stand."""
    docs = _table(spark, folder, "documents")
    found = docs.select("doc_id", secrets_in(spark, F.col("text")).alias("found"))
    plain = F.filter("found", lambda s: s["layers"] == 0)

    def listed(secrets):
        return F.array_join(F.transform(
            secrets, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def number(kind: str):
        return F.size(F.filter(plain, lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    return found.select(
        "doc_id", *map(number, KINDS), F.sha2(listed(plain), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learnt from four fifths of the labelled ones."""
    docs = _table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    model = train(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language_of(spark, F.col("text"), model).alias("found"))
    return found.select(
        "doc_id", "held_out", F.col("found")["language"].alias("lang_pred"), F.col("found")["score"].alias("score"))


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """Digests of conversations, read back from their training text."""
    formatted = format_conversations(turns)
    read = formatted.select(
        "conv_id", read_turns(F.col("formatted")).alias("turns"),
        loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss"),
        F.length("formatted").cast("bigint").alias("formatted_chars"))
    said = F.array_join(F.transform(
        "turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("bigint").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length("loss").cast("bigint").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars")


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic, learnt from two thirds of the labelled ones."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    model = toxicity_model(labelled_texts(docs, labels.where(~held_out)))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity(spark, F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def licensed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that documents name, and where the best-known ones stand."""
    found = _table(spark, folder, "documents").select("doc_id", licences_in(F.col("text")).alias("found"))
    phrases, licences = F.col("found")["phrases"], F.col("found")["licences"]

    def joined(labels):
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    return found.select(
        "doc_id", F.col("found")["n_words"].alias("n_words"), F.size(phrases).cast("bigint").alias("n_base"),
        F.array_min(phrases["start"]).alias("first_word"), F.array_max(phrases["start"]).alias("last_word"),
        joined(phrases["label"]).alias("base_labels"),
        joined(F.concat(phrases["label"], licences["label"])).alias("labels"),
        F.coalesce(F.array_max(F.concat(phrases["certainty"], licences["certainty"])), F.lit(0.0)).alias("score"))


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's tokens stand in token files written for all documents, and their checksum."""
    path = new_run_dir(spark, "token_files")
    write_token_files(_table(spark, folder, "documents"), path)
    return read_token_files(spark, path).select(
        F.col("id").alias("doc_id"), "start", (F.length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The four largest principal components of every embedding, whitened."""
    return whitened_components(_table(spark, folder, "embeddings"))


def aligned_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and of a sentencepiece vocabulary lie over each other in every document."""
    return align_tokens(_table(spark, folder, "documents"), digest=True).withColumnRenamed("groups", "groups_sha256")
