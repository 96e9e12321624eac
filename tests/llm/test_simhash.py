import random

import pytest

from kerbstone.llm import queries
from kerbstone.llm.simhash import SimHash
from tests.llm import brute_force
from tests.llm.support import (
    documents,
    make_edge_case_documents,
    generate_text,
    read_table_rows,
)
from tests.support import assert_rows_equal, create_df, collect_sorted_rows


def expected_groups(rows):
    fingerprints = [brute_force.simhash(text) for _, text in rows]
    components = brute_force.find_hamming_components(fingerprints, 2)
    candidates = [
        (doc_id, fingerprint)
        for (doc_id, _), fingerprint in zip(rows, fingerprints)
        if doc_id is not None
    ]
    for (doc_id, _), fingerprint in zip(rows, fingerprints):
        yield doc_id, fingerprint, min(
            (
                other_id
                for other_id, other_fingerprint in candidates
                if other_fingerprint in components[fingerprint]
            ),
            default=None,
        )


def test_query_matches_brute_force(spark, odd_corpus):
    groups = expected_groups(read_table_rows(odd_corpus, "documents", "doc_id", "text"))
    expected = [
        (doc_id, f"{fingerprint:016x}", canonical_id)
        for doc_id, fingerprint, canonical_id in groups
    ]
    assert_rows_equal(queries.near_duplicate_groups(spark, odd_corpus), expected)


def test_groups_edge_cases_and_chained_near_duplicates(spark, no_broadcast):
    revisions = [(100 - step, generate_text(1, 900 + 4 * step)) for step in range(30)]
    rows = revisions + make_edge_case_documents(long_words=70_000)
    groups_df = SimHash().groups(documents(spark, rows))
    actual = collect_sorted_rows(
        groups_df, "document.doc_id", "fingerprint", "leader.doc_id"
    )
    actual_unsigned = [
        (doc_id, fingerprint % 2**64, canonical_id)
        for doc_id, fingerprint, canonical_id in actual
    ]
    assert sorted(actual_unsigned, key=str) == sorted(expected_groups(rows), key=str)
    assert len({row[2] for row in actual}) < len({row[1] for row in actual})


@pytest.mark.parametrize(
    "distance, pairwise_limit", [(2, 1000), (2, 4), (2, 1), (3, 2), (1, 1)]
)
def test_connected_components_match_brute_force_with_skewed_buckets(
    spark, distance, pairwise_limit
):
    rng, fingerprints = random.Random(distance), set()
    for base_fingerprint in (0, 2**63, rng.getrandbits(64)):
        for _ in range(100):
            flip_mask = sum(
                1 << bit for bit in rng.sample(range(0, 64, 3), rng.randint(1, 6))
            )
            fingerprints.add((base_fingerprint ^ flip_mask) - 2**63)
    simhash = SimHash(max_distance=distance, pairwise_limit=pairwise_limit)
    edges = collect_sorted_rows(
        simhash.links(create_df(spark, "fingerprint bigint", zip(fingerprints)))
    )
    assert all(((src ^ dst) % 2**64).bit_count() <= distance for src, dst in edges)
    assert brute_force.find_connected_components(
        fingerprints, edges
    ) == brute_force.find_hamming_components(fingerprints, distance)


def test_deduplication_keeps_one_unchanged_row_per_group(spark):
    rows = [
        (3, "A b c d"),
        (2, "a B\nc d"),
        (2, "a B\nc d"),
        (None, "a b c d"),
        (None, "other"),
    ]
    corpus_df = documents(spark, rows)
    deduplicated_df = SimHash().drop_near_copies(corpus_df)
    assert deduplicated_df.columns == corpus_df.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == [
        (None, "other"),
        (2, "a B\nc d"),
    ]


def test_rejects_too_few_blocks_for_max_distance():
    with pytest.raises(ValueError):
        SimHash(max_distance=5)
