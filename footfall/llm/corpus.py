"""Corpus table readers and column expressions shared by all operators."""

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    from_json,
    lit,
    regexp_extract_all,
    struct,
    xxhash64,
)

from footfall.operators.joins import MAX_BROADCAST_ROWS, prevent_broadcast
from footfall.sources.tables import table_path
from footfall.storage import materialize

WHITESPACE = " \t\n\x0b\x0c\r"
WORD = r"[^\x20\x09-\x0D]+"

# Sentinel that makes null document ids sort last.
MAX_DOC_ID = 2**63 - 1


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return spark.read.parquet(table_path(data_dir, "documents"))


def read_labels(spark: SparkSession, data_dir: str, label_col: str) -> DataFrame:
    """Read ``doc_id`` and the column ``label_col``, aliased to ``label``, from the labels table."""
    return spark.read.parquet(table_path(data_dir, "labels")).select(
        "doc_id", col(label_col).alias("label")
    )


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``item_id`` and ``text`` of the evaluation items that must be excluded from training data."""
    return spark.read.parquet(table_path(data_dir, "benchmark"))


def words(text: Column | str = "text") -> Column:
    """Tokenize the text on ASCII whitespace. Null text yields an empty array."""
    return regexp_extract_all(coalesce(text, lit("")), lit(WORD), 0)


def doc_id_sort_key() -> Column:
    return coalesce(col("doc_id").cast("bigint"), lit(MAX_DOC_ID))


def doc_key(*extra_cols: str) -> Column:
    """Build a composite key from the document id and a hash of the text and ``extra_cols``.

    The key identifies a document even if its id is null or not unique. Rows with equal keys are
    duplicates of one document. Keys sort by id first.
    """
    return struct(
        doc_id_sort_key().alias("id"), xxhash64("text", *extra_cols).alias("tag")
    )


def lookup_rows_by_key(
    docs: DataFrame, lookup_keys: DataFrame, key: Column | None = None
) -> DataFrame:
    """Join ``lookup_keys`` on ``doc_key`` to one matching row of ``docs``, added as the struct column ``row``."""
    keyed_docs = docs.select(
        (doc_key() if key is None else key).alias("doc_key"), struct("*").alias("row")
    )
    return keyed_docs.dropDuplicates(["doc_key"]).join(
        prevent_broadcast(lookup_keys), "doc_key"
    )


def join_labels(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return ``text`` and ``label`` for the rows whose id is labelled 0 or 1. Conflicting labels resolve to 1.

    Uses a broadcast join for up to ``MAX_BROADCAST_ROWS`` labels, and a shuffle join otherwise.
    """
    label = col("label").cast("int")
    doc_labels = (
        labels.filter(label.isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max(label).alias("label"))
    )
    doc_labels = materialize(doc_labels, "labels")
    lookup = (
        broadcast(doc_labels)
        if doc_labels.count() <= MAX_BROADCAST_ROWS
        else prevent_broadcast(doc_labels)
    )
    return docs.select("doc_id", "text").join(lookup, "doc_id").drop("doc_id")


def nested_literal(value: object, schema: str) -> Column:
    """Encode a small nested Python value as a single literal, regardless of its element count."""
    return from_json(lit(json.dumps(value)), schema)
