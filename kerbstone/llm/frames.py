"""Helpers for document keys, intermediate tables and filtering documents by key.

Operators work on narrow rows of document keys, so applying their results shuffles the full text at
most once more, and only when even the key hashes of the documents to drop are too big to broadcast.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    lit,
    struct,
    xxhash64,
)

from kerbstone.operators.joins import broadcast_if_small, fits_broadcast
from kerbstone.session import default_settings
from kerbstone.sources import files
from kerbstone.workspace import get_shared_dir, generate_unique_name

DOCUMENT_KEY_TYPE = "struct<unnamed: boolean, doc_id: bigint, text_hash: bigint>"

JOB_SETTINGS = {
    # Upstream shuffle files are never read again once a table is materialized.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # A Python worker uses several times the batch size in memory and retains it for later jobs.
    "spark.sql.execution.arrow.maxBytesPerBatch": "6m",
}

# Thread-local Spark property that holds the current scratch directory.
SCRATCH_DIR_PROPERTY = "kerbstone.scratchFolder"


def stored(rows: DataFrame, name_prefix: str, parent: str | None = None) -> DataFrame:
    """Write ``rows`` to shared storage, where they survive executor loss, and read them back."""
    spark = rows.sparkSession
    path = f"{parent or _get_scratch_dir(spark)}/{generate_unique_name(name_prefix)}"
    with default_settings(spark, JOB_SETTINGS):
        rows.write.parquet(path, compression="zstd")
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def scratch_tables(
    spark: SparkSession,
) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """Delete the tables written by :func:`stored` in this context when it exits successfully.

    Yields a variant of :func:`stored` for results that must outlive the context.
    """
    sc = spark.sparkContext
    parent_dir = _get_scratch_dir(spark)
    previous_dir = sc.getLocalProperty(SCRATCH_DIR_PROPERTY)
    with files.staging_folder(spark, parent_dir) as scratch_dir:
        sc.setLocalProperty(SCRATCH_DIR_PROPERTY, scratch_dir)
        try:
            yield partial(stored, parent=parent_dir)
        finally:
            sc.setLocalProperty(SCRATCH_DIR_PROPERTY, previous_dir)


def document_key(documents: DataFrame) -> Column:
    """Build a compact ``document`` key from each row's id and text hash.

    Keys sort by id, nulls last, and match in joins even when the id is null.
    """
    doc_id = documents["doc_id"].cast("bigint")
    return struct(
        doc_id.isNull().alias("unnamed"),
        doc_id.alias("doc_id"),
        xxhash64(documents["text"]).alias("text_hash"),
    ).alias("document")


def text_bytes(text: Column) -> Column:
    """Encode ``text`` as UTF-8 bytes, treating null as empty."""
    return coalesce(text, lit("")).cast("binary")


def get_labelled_texts(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Return ``text`` and ``label`` for the documents labelled 0 or 1 in ``labels``.

    Other labels are ignored, and 1 takes precedence if a document has both.
    """
    label = col("label").try_cast("int")
    valid_labels = labels.filter(label.isin(0, 1))
    doc_labels = stored(
        valid_labels.groupBy("doc_id").agg(F.max(label).alias("label")), "labels"
    )
    texts = documents.select("doc_id", "text")
    return texts.join(broadcast_if_small(doc_labels), "doc_id").select("text", "label")


def exclude_documents(documents: DataFrame, excluded_keys: DataFrame) -> DataFrame:
    """Drop the rows of ``documents`` whose key is in the materialized table ``excluded_keys``."""
    return _join_on_document_key(documents, excluded_keys, "left_anti")


def prefilter_by_key_hash(documents: DataFrame, lookup: DataFrame) -> DataFrame:
    """Filter ``documents`` to the keys in the materialized ``lookup``, with rare false positives.

    Only key hashes are compared, since a broadcast fits five times as many hashes as full keys.
    """
    return _join_on_key_hash(
        documents, broadcast_if_small(_select_key_hashes(lookup)), "left_semi"
    )


def keep_canonical_documents(
    documents: DataFrame, group_members: DataFrame
) -> DataFrame:
    """Deduplicate ``documents`` to one unchanged row per ``document`` that is its own ``leader``.

    ``group_members`` must have one row for each row of ``documents``.
    """
    is_canonical = bool_or(col("document") == col("leader")).alias("leads")
    key_counts = group_members.groupBy("document").agg(
        is_canonical, count("*").alias("rows")
    )
    duplicate_keys = stored(
        key_counts.filter(~col("leads") | (col("rows") > 1)), "surplus"
    )
    unique_canonical = _join_on_document_key(documents, duplicate_keys, "left_anti")
    repeated_canonical_keys = duplicate_keys.filter("leads")
    if repeated_canonical_keys.isEmpty():
        return unique_canonical
    repeated_canonical = _join_on_document_key(
        documents, repeated_canonical_keys, "left_semi"
    )
    return unique_canonical.union(repeated_canonical.dropDuplicates(["doc_id", "text"]))


def _get_scratch_dir(spark: SparkSession) -> str:
    return spark.sparkContext.getLocalProperty(SCRATCH_DIR_PROPERTY) or get_shared_dir(
        spark
    )


def _join_on_document_key(
    documents: DataFrame, lookup: DataFrame, how: str
) -> DataFrame:
    keys = lookup.select("document")
    key = document_key(documents)
    if fits_broadcast(keys):
        return documents.join(broadcast(keys), key == keys["document"], how)
    # Join on the hash first: sorting by the key alone would rehash both texts on every comparison.
    join_condition = (xxhash64(key) == xxhash64(keys["document"])) & (
        key == keys["document"]
    )
    hashes = _select_key_hashes(lookup)
    if not fits_broadcast(hashes):
        return documents.join(keys, join_condition, how)
    join_on_hash = partial(_join_on_key_hash, documents, broadcast(hashes))
    verified = join_on_hash("left_semi").join(keys, join_condition, how)
    return join_on_hash("left_anti").union(verified) if how == "left_anti" else verified


def _select_key_hashes(lookup: DataFrame) -> DataFrame:
    return lookup.select(xxhash64("document").alias("key_hash"))


def _join_on_key_hash(documents: DataFrame, hashes: DataFrame, how: str) -> DataFrame:
    return documents.join(
        hashes, xxhash64(document_key(documents)) == hashes["key_hash"], how
    )
