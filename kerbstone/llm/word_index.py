"""A positional inverted index of all words in a corpus, with phrase and proximity search.

The index is a Parquet table, sharded by document into *segments* of a few megabytes of text. Each
row holds one word's positions in one segment, so posting lists stay short even for the most
frequent word, and building the index requires no shuffle.

Words are runs of ASCII letters, digits and any non-ASCII characters. Only A to Z are lowercased.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    coalesce,
    col,
    collect_list,
    explode,
    inline,
    lit,
    pmod,
    posexplode,
    regexp_extract_all,
    sort_array,
    spark_partition_id,
    split,
    struct,
    translate,
    xxhash64,
)

from kerbstone.llm.frames import DOCUMENT_KEY_TYPE, document_key, stored, text_bytes
from kerbstone.llm.text_blocks import (
    TextBlock,
    pack_binary_array,
    unpack_binary_array,
    expand_ragged_indices,
    iter_text_blocks,
)
from kerbstone.operators.joins import broadcast_if_small

SEGMENT_BYTES = 8 << 20
PHRASES_PER_BLOCK = 500_000
CANDIDATE_BATCH_SIZE = 1 << 20

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Maps each byte to its lowercase form, or to 0 if it is a word separator.
NORMALIZATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else 0 for byte in range(256)
).lower()

# Positions are delta-encoded as 32-bit integers. Each segment has one row under this sentinel
# term, which is never a real word, that lists its documents instead.
DIRECTORY_TERM = ""
INDEX_SCHEMA = (
    "segment bigint, term string, frequency int, steps binary, "
    f"documents array<struct<document: {DOCUMENT_KEY_TYPE}, n_words: bigint>>"
)
MATCH_SCHEMA = f"document {DOCUMENT_KEY_TYPE}, phrase string, start bigint, end bigint, gaps bigint"


def tokenize_words(text: Column) -> Column:
    """Tokenize ``text`` the same way as the index. Null text returns an empty array."""
    lowercased = translate(coalesce(text, lit("")), ascii_uppercase, ascii_lowercase)
    return regexp_extract_all(lowercased, lit(WORD_PATTERN), 0)


@dataclass(frozen=True)
class WordIndex:
    """A word index backed by ``rows``. Write them to Parquet to reuse the index later."""

    rows: DataFrame

    @classmethod
    def build(
        cls, documents: DataFrame, segment_bytes: int = SEGMENT_BYTES
    ) -> "WordIndex":
        """Index every word of every row, writing to the shared folder. Null text has no words."""

        def index_segments(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            segment_number = 0
            for batch in batches:
                for block in iter_text_blocks(batch["text"], segment_bytes):
                    segment_id = batch["task"][0].as_py() << 32 | segment_number
                    yield _build_segment_rows(
                        segment_id, block, batch["document"][block.rows]
                    )
                    segment_number += 1

        texts_df = documents.select(
            spark_partition_id().alias("task"),
            document_key(documents),
            text_bytes(documents["text"]).alias("text"),
        )
        return cls(
            stored(texts_df.mapInArrow(index_segments, INDEX_SCHEMA), "word_index")
        )

    def documents(self) -> DataFrame:
        """Return the ``document`` key and ``n_words`` of every indexed row."""
        return self.rows.filter(col("term") == DIRECTORY_TERM).select(
            inline("documents")
        )

    def search(
        self,
        phrases: DataFrame,
        max_gaps: int = 0,
        phrases_per_block: int = PHRASES_PER_BLOCK,
    ) -> DataFrame:
        """Find all matches of each ``phrase``: :func:`tokenize_words` output joined by single spaces.

        A match contains the words in order within one ``document``, from word position ``start``
        to ``end`` (exclusive). ``gaps`` counts the intervening words: 0 for an exact match, and at
        most ``max_gaps``.

        A phrase is routed only to the segments that contain its rarest word. Each UDF call handles
        one segment and one block of phrases, regardless of how many there are of either.
        """
        plans_df = self._plans(
            phrases.select("phrase").filter(col("phrase") != "").distinct()
        )
        n_blocks = max(ceil(plans_df.count() / phrases_per_block), 1)
        plans_df = plans_df.withColumn("block", pmod(xxhash64("phrase"), lit(n_blocks)))

        rarest_terms_df = broadcast_if_small(
            plans_df.withColumnRenamed("rarest", "term")
        )
        queries_df = (
            self.rows.select("segment", "term")
            .join(rarest_terms_df, "term")
            .drop("term")
        )
        terms = explode(array_append(split("phrase", " "), DIRECTORY_TERM)).alias(
            "term"
        )
        query_terms_df = stored(
            plans_df.select("block", terms).distinct(), "needed_terms"
        )
        postings_df = self.rows.join(broadcast_if_small(query_terms_df), "term")

        def search_segment(postings: pa.Table, queries: pa.Table) -> pa.Table:
            return _Segment(postings).matches(queries, max_gaps)

        # Both sides derive from the index, so rename to avoid ambiguous column references.
        queries_df = queries_df.withColumnRenamed("segment", "visited")
        cogrouped = postings_df.groupBy("segment", "block").cogroup(
            queries_df.groupBy("visited", "block")
        )
        return cogrouped.applyInArrow(search_segment, MATCH_SCHEMA)

    def _plans(self, phrases: DataFrame) -> DataFrame:
        """Return phrases with all words indexed, their ``rarest`` word and ``offsets`` by rarity."""
        exploded_terms = posexplode(split("phrase", " ")).alias("offset", "term")
        terms_df = stored(phrases.select("phrase", exploded_terms), "phrase_terms")
        query_terms_df = broadcast_if_small(terms_df.select("term").distinct())
        by_term = self.rows.join(query_terms_df, "term", "left_semi").groupBy("term")
        frequencies_df = stored(
            by_term.agg(F.sum("frequency").alias("frequency")), "frequencies"
        )
        sorted_terms = sort_array(collect_list(struct("frequency", "offset", "term")))
        by_phrase = terms_df.join(
            broadcast_if_small(frequencies_df), "term", "left"
        ).groupBy("phrase")
        by_phrase = by_phrase.agg(sorted_terms.alias("terms"))
        rarest = col("terms")[0]
        plans_df = by_phrase.filter(rarest["frequency"].isNotNull()).select(
            "phrase",
            rarest["term"].alias("rarest"),
            col("terms.offset").alias("offsets"),
        )
        return stored(plans_df, "phrase_plans")


def _build_segment_rows(
    segment_id: int, block: TextBlock, doc_keys: pa.Array
) -> pa.RecordBatch:
    """Build one postings row per term in a text block, followed by its directory row."""
    block = block.translated(NORMALIZATION_TABLE)
    in_word = block.data != 0
    run_starts = np.flatnonzero((in_word != np.roll(in_word, 1)) | block.first_bytes())
    tokens = block.split(run_starts, in_word[run_starts])
    encoded = tokens.values.dictionary_encode()
    term_ids = encoded.indices.to_numpy().astype(np.int64)
    frequencies = np.bincount(term_ids, minlength=len(encoded.dictionary) + 1)
    term_offsets = np.append(0, np.cumsum(frequencies))

    positions = np.sort(term_ids << 32 | np.arange(len(term_ids))).astype("<i4")
    deltas = positions - np.roll(positions, 1)
    deltas[term_offsets[:-2]] = positions[term_offsets[:-2]]

    fields = [doc_keys, tokens.value_lengths().cast(pa.int64())]
    doc_entries = pa.StructArray.from_arrays(fields, ["document", "n_words"])
    directory_offsets = np.append(np.zeros(len(frequencies)), len(doc_entries)).astype(
        np.int32
    )
    return pa.record_batch(
        {
            "segment": np.full(len(frequencies), segment_id),
            "term": pa.concat_arrays(
                [encoded.dictionary.view(pa.string()), pa.array([DIRECTORY_TERM])]
            ),
            "frequency": frequencies.astype(np.int32),
            "steps": pack_binary_array(deltas, 4 * term_offsets),
            "documents": pa.ListArray.from_arrays(directory_offsets, doc_entries),
        }
    )


class _Segment:
    """A subset of one segment's postings, as a sorted array of ``term_id * 2**32 + position``.

    A term's id is its row number in the postings table.
    """

    FAR = 1 << 31

    def __init__(self, postings: pa.Table) -> None:
        self.terms = postings["term"].combine_chunks()
        self.frequencies = postings["frequency"].to_numpy().astype(np.int64)
        self.firsts = np.cumsum(self.frequencies) - self.frequencies
        deltas = unpack_binary_array(postings["steps"].combine_chunks())[0].view("<i4")
        prefix_sums = np.append(0, np.cumsum(deltas, dtype=np.int64))
        bases = (np.arange(len(self.terms)) << 32) - prefix_sums[self.firsts]
        keys = prefix_sums[1:] + np.repeat(bases, self.frequencies)
        self.keys = np.concatenate([[-(1 << 62)], keys, [1 << 62]])
        self.documents, doc_lengths = (
            postings["documents"].combine_chunks().flatten().flatten()
        )
        self.bounds = np.append(0, np.cumsum(doc_lengths.to_numpy()))

    def matches(self, queries: pa.Table, max_gaps: int) -> pa.Table:
        """Return the matches of the phrases routed to this segment."""
        phrases = queries["phrase"].combine_chunks()
        tokens = pc.split_pattern(phrases, " ")
        lengths = tokens.value_lengths().to_numpy()
        phrase_starts = tokens.offsets.to_numpy()[:-1]
        term_ids = (
            pc.index_in(tokens.values, self.terms)
            .fill_null(-1)
            .to_numpy()
            .astype(np.int64)
        )
        offsets = queries["offsets"].combine_chunks().flatten().to_numpy()
        rarest_ids = term_ids[phrase_starts + offsets[phrase_starts]]

        candidate_spans = []
        batch_ids = np.cumsum(self.frequencies[rarest_ids]) // CANDIDATE_BATCH_SIZE
        for batch in np.split(
            np.arange(len(phrases)), np.flatnonzero(np.diff(batch_ids)) + 1
        ):
            parent_idx, posting_idx = expand_ragged_indices(
                self.frequencies[rarest_ids[batch]]
            )
            phrase_idx = batch[parent_idx]
            pivot = self.keys[1 + self.firsts[rarest_ids[phrase_idx]] + posting_idx] & (
                self.FAR - 1
            )
            for rank in range(1, lengths.max(initial=0)):
                first = phrase_starts[phrase_idx]
                offset = offsets[first + np.minimum(rank, lengths[phrase_idx] - 1)]
                expected_pos = pivot + offset - offsets[first]
                next_pos = self._first_from(
                    term_ids[first + offset], expected_pos - max_gaps
                )
                in_range = next_pos <= expected_pos + max_gaps
                phrase_idx = phrase_idx[in_range]
                pivot = pivot[in_range]
            first = phrase_starts[phrase_idx]
            last = phrase_starts[phrase_idx] + lengths[phrase_idx] - 1
            span = self._tightest_span(
                term_ids, first, first + offsets[first], last, pivot
            )
            candidate_spans.append(np.unique(np.stack([phrase_idx, *span]), axis=1))

        phrase_idx, start, end = np.concatenate(candidate_spans, axis=1)
        gaps = end - start - lengths[phrase_idx]
        doc_idx = np.searchsorted(self.bounds, np.maximum(start, 0), "right") - 1
        matches = {
            "document": self.documents.take(doc_idx),
            "phrase": phrases.take(phrase_idx),
            "start": start - self.bounds[doc_idx],
            "end": end - self.bounds[doc_idx],
            "gaps": gaps,
        }
        return pa.table(matches).filter(
            (gaps <= max_gaps) & (end <= self.bounds[doc_idx + 1])
        )

    def _tightest_span(
        self, term_ids, first, pivot_idx, last, pivot
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the shortest span containing ``term_ids[first..last]`` in order.

        The term at ``pivot_idx`` is fixed at position ``pivot``.
        """
        start, end = pivot, pivot + 1
        for step in range(1, (last - first).max(initial=0) + 1):
            prev_pos = self._last_before(
                term_ids[np.maximum(pivot_idx - step, first)], start
            )
            next_pos = self._first_from(
                term_ids[np.minimum(pivot_idx + step, last)], end
            )
            start = np.where(pivot_idx - step >= first, prev_pos, start)
            end = np.where(pivot_idx + step <= last, next_pos + 1, end)
        return start, end

    def _first_from(self, term_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
        keys = self.keys[np.searchsorted(self.keys, (term_ids << 32) + positions)]
        return np.minimum(keys - (term_ids << 32), self.FAR)

    def _last_before(self, term_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
        keys = self.keys[np.searchsorted(self.keys, (term_ids << 32) + positions) - 1]
        return np.maximum(keys - (term_ids << 32), -self.FAR)
