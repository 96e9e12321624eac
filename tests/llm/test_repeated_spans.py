import random
from hashlib import sha256

import pytest

from kerbstone.llm import passages, queries
from kerbstone.llm.prefix_doubling import plan_doubling_steps, find_repeated_windows
from kerbstone.llm.repeated_spans import SuffixDeduplicator
from tests.llm.brute_force import remove_duplicate_spans
from tests.llm.support import (
    documents,
    make_edge_case_documents,
    generate_text,
    read_table_rows,
)
from tests.support import assert_rows_equal, create_df, collect_sorted_rows


def assert_matches_brute_force(spark, deduplicator, rows):
    distinct_rows = sorted(set(rows), key=lambda row: (row[0] is None, row[0] or 0))
    results = dict(
        zip(
            distinct_rows,
            remove_duplicate_spans(
                [t for _, t in distinct_rows], deduplicator.window_bytes
            ),
        )
    )
    expected = [(row[0], len((row[1] or "").encode()), *results[row]) for row in rows]
    actual = [
        (doc_id, size, [tuple(span) for span in removed_spans], bytes(deduplicated))
        for doc_id, size, removed_spans, deduplicated in deduplicator.remove_repeats(
            documents(spark, rows)
        ).collect()
    ]
    assert sorted(actual, key=str) == sorted(expected, key=str)


def generate_overlapping_texts(seed, alphabet, count, max_length):
    """Generate texts from substrings of earlier ones, giving overlapping matches of all lengths."""
    rng, texts = random.Random(seed), [""]
    for _ in range(count):
        text = ""
        for _ in range(rng.randrange(6)):
            source = rng.choice([*texts, text])
            length = rng.randrange(max_length)
            start = rng.randint(0, len(source))
            text += source[start : start + length]
            text += "".join(rng.choices(alphabet, k=length // 3))
        texts.append(text)
    return list(zip(rng.sample(range(-500, 500), len(texts)), texts))


def test_query_matches_brute_force(spark, odd_corpus):
    rows = sorted(read_table_rows(odd_corpus, "documents", "doc_id", "text"))
    expected = []
    for (doc_id, text), (removed_spans, deduplicated) in zip(
        rows, remove_duplicate_spans([t for _, t in rows], 100)
    ):
        size = len((text or "").encode())
        expected.append(
            (
                doc_id,
                size,
                size - len(deduplicated),
                len(removed_spans),
                sha256(deduplicated).hexdigest(),
            )
        )
    assert_rows_equal(queries.repeated_text_removal(spark, odd_corpus), expected)


def test_handles_edge_cases_and_matches_near_length_threshold(spark, no_broadcast):
    source = generate_text(1, 400).encode("ascii", "ignore").decode()
    rows = [
        (1, source),
        *(
            (length, f"<{source[3 * length : 4 * length]}>")
            for length in (99, 100, 101)
        ),
        (200, source[700:760]),
        (201, source[760:820]),
        (202, "a" * 40_000),
        (203, "abc" * 200),
        (204, f"é{source[1000:1200]}é"),
        (205, f"ĩ{source[1000:1200]}è"),
        (None, source),
        *make_edge_case_documents(),
    ]
    assert_matches_brute_force(spark, SuffixDeduplicator(), rows)


@pytest.mark.parametrize(
    "window, seed_bytes, alphabet", [(100, 25, "abcdé "), (13, 1, "ab")]
)
def test_overlapping_matches_across_many_shards_and_salted_blocks(
    spark, monkeypatch, window, seed_bytes, alphabet
):
    monkeypatch.setattr(passages, "SHARD_BYTES", 500)
    monkeypatch.setattr(passages, "PASSAGES_PER_BUCKET", 200)
    deduplicator = SuffixDeduplicator(window, seed_bytes, passages_per_block=16)
    assert_matches_brute_force(
        spark,
        deduplicator,
        generate_overlapping_texts(window, alphabet, 150, 3 * window),
    )


def test_handles_duplicate_free_and_empty_corpora(spark):
    assert_matches_brute_force(
        spark,
        SuffixDeduplicator(),
        [(1, generate_text(1, 99)), (2, generate_text(2, 99))],
    )
    assert SuffixDeduplicator().remove_repeats(documents(spark, [])).isEmpty()


def test_step_widths_double_up_to_window_size():
    assert [step.width for step in plan_doubling_steps(100, 25)] == [25, 50, 100]
    assert [step.width for step in plan_doubling_steps(13, 1)] == [1, 2, 4, 7, 13]


def test_prefix_doubling_finds_repeats_across_blocks(spark):
    texts = [b"abcdefgh", b"xbcdefgx", b"cdxxbcde"]
    rows = [(block, True, 100 * block, text) for block, text in enumerate(texts)]
    schema = "block bigint, matches_elsewhere boolean, position bigint, content binary"
    assert collect_sorted_rows(
        find_repeated_windows(create_df(spark, schema, rows), 5, 1)
    ) == [(101, 102), (203, 203)]
