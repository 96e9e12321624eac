"""Importance resampling to select documents that resemble a target corpus.

Follows Xie et al., "Data Selection for Language Models via Importance Resampling" (2023). The
target and raw corpora are each modelled as a bag of hashed unigrams and bigrams. A document's
weight is the ratio of its probabilities under the two generative models. Adding Gumbel noise to
the log weights and taking the top k samples k documents without replacement, in proportion to
their weights.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, lit, log, shiftrightunsigned, xxhash64

from kerbstone.llm.frames import document_key, stored, text_bytes, exclude_documents
from kerbstone.llm.text_blocks import (
    TextBlock,
    sliding_uint_view,
    mix_bits,
    iter_text_blocks,
)
from kerbstone.operators.ordering import SlicedGroups

BLOCK_BYTES = 1 << 18
BUCKET_BITS = 14
SMOOTHING = 1.0

# Tokens are case-sensitive runs of word bytes (1) or punctuation (2). Whitespace (0) is skipped.
BYTE_CLASS_TABLE = bytes(
    1 if byte > 0x7F or chr(byte).isalnum() else 0 if chr(byte).isspace() else 2
    for byte in range(256)
)


@dataclass(frozen=True)
class ImportanceModel:
    """Holds the log ratio of target probability to raw probability for each n-gram bucket."""

    log_ratios: np.ndarray

    @classmethod
    def fit(
        cls,
        target: DataFrame,
        raw: DataFrame,
        bucket_bits: int = BUCKET_BITS,
        smoothing: float = SMOOTHING,
    ) -> "ImportanceModel":
        """Fit on the ``text`` n-grams of both corpora, hashed into ``2 ** bucket_bits`` buckets.

        The target model gets an average of ``smoothing`` pseudocounts per bucket, following the raw
        distribution. This shrinks a small target corpus towards the raw model, and an empty one
        gives all documents the same weight.
        """
        target_counts, raw_counts = (
            _count_ngrams_per_bucket(df, bucket_bits) for df in (target, raw)
        )
        raw_probs = (raw_counts + 1) / (raw_counts + 1).sum()
        smoothed_counts = target_counts + smoothing * len(raw_probs) * raw_probs
        return cls(np.log(smoothed_counts / smoothed_counts.sum() / raw_probs))

    def log_weight(self, text: Column) -> Column:
        """Return the log importance weight of the full ``text``, or 0 if it is null or blank."""
        log_ratios = self.log_ratios
        bucket_bits = len(self.log_ratios).bit_length() - 1

        @arrow_udf("double")
        def log_importance(texts: pa.Array) -> pa.Array:
            log_weights = []
            for block in iter_text_blocks(texts, BLOCK_BYTES):
                rows, buckets = hash_ngrams_to_buckets(block, bucket_bits)
                log_weights.append(
                    np.bincount(rows, log_ratios[buckets], len(block.bounds) - 1)
                )
            return pa.array(np.concatenate(log_weights), pa.float64())

        return log_importance(text_bytes(text))

    def draw_order(self, documents: DataFrame, seed: int = 0) -> DataFrame:
        """Return each row's ``document`` key, ``log_weight`` and 0-based sampling rank ``draw``.

        The first k ranks form a sample of size k. The noise is a hash of the key and ``seed``, so
        task retries and reruns are deterministic. Ties are broken by key, with null ids last, and
        duplicate rows get consecutive ranks. Empty input returns no rows, and extra columns are
        ignored.
        """
        log_weight = self.log_weight(documents["text"]).alias("log_weight")
        weights = stored(
            documents.select(document_key(documents), log_weight), "weights"
        )
        uniform = (
            shiftrightunsigned(xxhash64("document", lit(seed)), 12) + 0.5
        ) / 2.0**52
        gumbel = -log(-log(uniform))
        perturbed = weights.withColumn("lateness", -(col("log_weight") + gumbel))
        ranked = SlicedGroups(perturbed, [], ["lateness", "document"]).with_position(
            "draw"
        )
        return ranked.select("document", "log_weight", "draw")

    def resample(self, documents: DataFrame, k: int, seed: int = 0) -> DataFrame:
        """Return the top ``k`` input rows, unchanged, as ranked by :meth:`draw_order`.

        Duplicate rows are kept or dropped together, so fewer than ``k`` rows are returned if the
        cutoff falls within a group of duplicates.
        """
        unsampled = self.draw_order(documents, seed).filter(col("draw") >= k)
        return exclude_documents(
            documents, stored(unsampled.select("document"), "undrawn")
        )


def hash_ngrams_to_buckets(
    block: TextBlock, bucket_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash bucket of every unigram and bigram in ``block``.

    A token is hashed by its length and its first and last eight bytes.
    """
    byte_classes = block.translated(BYTE_CLASS_TABLE).data
    run_starts = np.flatnonzero(
        (byte_classes != np.roll(byte_classes, 1)) | block.first_bytes()
    )
    is_token = byte_classes[run_starts] != 0
    starts = run_starts[is_token]
    lengths = np.diff(run_starts, append=len(byte_classes))[is_token]

    windows = sliding_uint_view(np.append(block.data, np.zeros(8, np.uint8)), 8)
    padding_bits = (8 * np.maximum(8 - lengths, 0)).astype(np.uint64)
    prefixes = windows[starts]
    suffixes = windows[starts + np.maximum(lengths - 8, 0)]
    prefixes = mix_bits(mix_bits(prefixes << padding_bits) + lengths.astype(np.uint64))
    unigrams = mix_bits(prefixes + (suffixes << padding_bits))

    rows = np.repeat(
        np.arange(len(block.bounds) - 1), np.diff(starts.searchsorted(block.bounds))
    )
    is_same_row = rows[1:] == rows[:-1]
    bigrams = mix_bits(mix_bits(unigrams[:-1]) + unigrams[1:])[is_same_row]
    buckets = np.append(unigrams, bigrams) >> np.uint64(64 - bucket_bits)
    return np.append(rows, rows[1:][is_same_row]), buckets.view(np.int64)


def _count_ngrams_per_bucket(corpus: DataFrame, bucket_bits: int) -> np.ndarray:
    """Count n-grams per bucket. Each task and the final sum emit at most one row per bucket."""

    def count_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << bucket_bits, np.int64)
        for batch in batches:
            for block in iter_text_blocks(batch["text"], BLOCK_BYTES):
                np.add.at(counts, hash_ngrams_to_buckets(block, bucket_bits)[1], 1)
        nonempty_buckets = np.flatnonzero(counts)
        yield pa.record_batch(
            {"bucket": nonempty_buckets, "ngrams": counts[nonempty_buckets]}
        )

    texts = corpus.select(text_bytes(corpus["text"]).alias("text"))
    partial_counts = texts.mapInArrow(count_buckets, "bucket bigint, ngrams bigint")
    buckets, totals = partial_counts.groupBy("bucket").sum("ngrams").toArrow().columns
    return np.bincount(buckets.to_numpy(), totals.to_numpy(), 1 << bucket_bits)
