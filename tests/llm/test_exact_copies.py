from collections import Counter
from hashlib import sha256

import pytest
from pyspark.sql.functions import col

from kerbstone.llm import queries, sql
from kerbstone.llm.exact_copies import ExactDeduplicator
from tests.llm.brute_force import normalize_whitespace
from tests.llm.support import (
    assert_equals_sql,
    documents,
    make_edge_case_documents,
    generate_text,
)
from tests.support import assert_rows_equal, collect_sorted_rows

FIRST = generate_text(1, 600)
SECOND = generate_text(2, 600)
ROWS = [
    (5, f"{FIRST} {SECOND}"),
    (4, f"{FIRST}\r\n\v\f{SECOND}"),
    (None, f"{FIRST}\t{SECOND}"),
    (6, f"{SECOND} {FIRST}"),
    (7, f"{FIRST} {SECOND} "),
    (8, f" {FIRST} {SECOND}"),
    (9, f"{FIRST}\u00a0{SECOND}"),
    (10, f"{FIRST.upper()} {SECOND}"),
    *((doc_id, "a" * (40_000 + doc_id % 2)) for doc_id in range(20, 24)),
    *((doc_id, f"short {doc_id % 9}") for doc_id in range(30, 60)),
    *make_edge_case_documents(),
]


def test_duplicate_groups_query_matches_sql(spark, odd_corpus):
    actual_df = queries.exact_duplicate_groups(spark, odd_corpus)
    assert_equals_sql(actual_df, sql.EXACT_DUPLICATE_GROUPS, odd_corpus, "documents")


@pytest.mark.parametrize("digest_bits", [64, 2])
def test_groups_are_correct_despite_hash_collisions(spark, no_broadcast, digest_bits):
    normalized_rows = [(doc_id, normalize_whitespace(text)) for doc_id, text in ROWS]
    group_sizes = Counter(text for _, text in normalized_rows)
    expected = [
        (
            doc_id,
            min(
                (
                    other_id
                    for other_id, other_text in normalized_rows
                    if other_text == text and other_id is not None
                ),
                default=None,
            ),
            group_sizes[text],
            sha256(text.encode()).hexdigest(),
        )
        for doc_id, text in normalized_rows
    ]
    groups_df = ExactDeduplicator(digest_bits=digest_bits).groups(
        documents(spark, ROWS)
    )
    canonical_id = col("leader.doc_id").alias("keep_id")
    assert_rows_equal(
        groups_df.select("document.doc_id", canonical_id, "group_size", "text_sha256"),
        expected,
    )


def test_insertion_changes_only_adjacent_chunks(spark):
    text = generate_text(3, 20_000)
    corpus_df = documents(
        spark, [(1, text), (2, "New words " + text), (3, "b" * 50_000)]
    )
    chunked_df = corpus_df.select(
        "doc_id", ExactDeduplicator().chunked(corpus_df["text"])["chunks"]
    )
    original, edited, uniform = (
        chunks for _, chunks in collect_sorted_rows(chunked_df)
    )
    assert b"".join(original) == text.encode() and len(original) > 50
    assert len(set(edited) - set(original)) <= 2
    assert max(map(len, uniform)) <= 8 * 1024


def test_keeps_one_unmodified_row_per_distinct_text(spark):
    corpus_df = documents(spark, ROWS)
    deduplicated_df = ExactDeduplicator().drop_copies(corpus_df)
    rows = collect_sorted_rows(deduplicated_df, "doc_id", "text")
    assert deduplicated_df.columns == corpus_df.columns and set(rows) <= set(ROWS)
    distinct_texts = {normalize_whitespace(text) for _, text in ROWS}
    assert sorted(normalize_whitespace(text) for _, text in rows) == sorted(
        distinct_texts
    )
    assert {4, -7} <= {doc_id for doc_id, _ in rows}


def test_only_duplicate_candidates_are_chunked_twice(spark):
    chunked_text_count = spark.sparkContext.accumulator(0)

    class CountingDeduplicator(ExactDeduplicator):
        def _chunk_starts(self, block):
            chunked_text_count.add(len(block.bounds) - 1)
            return super()._chunk_starts(block)

    unique_rows = [
        (doc_id, f"{FIRST} {generate_text(doc_id, 300)}") for doc_id in range(10, 40)
    ]
    duplicate_rows = [(1, SECOND), (2, SECOND.replace(" ", "\n"))]
    deduplicated_df = CountingDeduplicator().drop_copies(
        documents(spark, unique_rows + duplicate_rows)
    )
    assert_rows_equal(
        deduplicated_df.select("doc_id", "text"), [duplicate_rows[0], *unique_rows]
    )
    assert chunked_text_count.value == len(unique_rows) + 2 * len(duplicate_rows)
