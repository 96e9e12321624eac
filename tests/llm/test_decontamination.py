import random
import re
from hashlib import sha256

from kerbstone.llm import queries
from kerbstone.llm.decontamination import build_contamination_report, drop_contaminated
from kerbstone.llm.word_index import WordIndex
from tests.llm.brute_force import find_benchmark_matches, tokenize_words
from tests.llm.support import (
    documents,
    make_edge_case_documents,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, create_df, collect_sorted_rows

BENCHMARK_ITEM_WORDS = generate_text(1, 30).split()
BENCHMARK = [
    (10, " ".join(BENCHMARK_ITEM_WORDS)),
    (10, " ".join(BENCHMARK_ITEM_WORDS)),
    (9, " ".join(BENCHMARK_ITEM_WORDS[5:17])),
    (11, "Short, ÉTÉ item!"),
    (12, None),
    (13, "..."),
    (None, "nameless item"),
]
ROWS = [
    (1, f"before {' '.join(BENCHMARK_ITEM_WORDS[3:20])} after"),
    (2, ",\n".join(BENCHMARK_ITEM_WORDS[:10]).replace("w", "W")),
    (3, " ".join(BENCHMARK_ITEM_WORDS[:9])),
    (4, " ".join(BENCHMARK_ITEM_WORDS[9:15])),
    (
        5,
        " ".join(
            [*BENCHMARK_ITEM_WORDS[20:25], "two", "more", *BENCHMARK_ITEM_WORDS[25:]]
        ),
    ),
    (6, "a short ÉTÉ_item, short ÉTÉ item and a short été item"),
    (7, "the nameless item"),
    (None, " ".join(BENCHMARK_ITEM_WORDS[-10:])),
    *make_edge_case_documents(),
]


def items(spark, rows):
    return with_conflicting_columns(
        create_df(spark, "item_id bigint, text string", rows)
    )


def test_contamination_query_matches_brute_force(spark, odd_corpus):
    benchmark = read_table_rows(odd_corpus, "benchmark", "item_id", "text")
    expected = []
    for doc_id, text in read_table_rows(odd_corpus, "documents", "doc_id", "text"):
        matched_positions, matched_item_ids = find_benchmark_matches(text, benchmark)
        digest = sha256(
            ",".join(sorted(map(str, matched_item_ids))).encode()
        ).hexdigest()
        expected.append(
            (
                doc_id,
                len(tokenize_words(text)),
                len(matched_positions),
                len(matched_item_ids),
                digest,
                bool(matched_positions),
            )
        )
    assert any(row[-1] for row in expected)
    assert_rows_equal(
        queries.benchmark_contamination(spark, odd_corpus).drop("n_near_items"),
        expected,
    )


def test_contamination_report_handles_edge_cases(spark, no_broadcast):
    expected = []
    for doc_id, text in ROWS:
        matched_positions, matched_item_ids = find_benchmark_matches(text, BENCHMARK)
        exact_match_ids = sorted(map(str, matched_item_ids - {None}))
        near_match_ids = ["10"] if doc_id == 5 else []
        expected.append(
            (
                doc_id,
                len(tokenize_words(text)),
                len(matched_positions),
                exact_match_ids,
                near_match_ids,
            )
        )
    assert_rows_equal(
        build_contamination_report(documents(spark, ROWS), items(spark, BENCHMARK)),
        expected,
    )


def test_drop_contaminated_preserves_clean_rows(spark):
    corpus_df = documents(spark, ROWS)
    clean_df = drop_contaminated(corpus_df, items(spark, BENCHMARK))
    assert clean_df.columns == corpus_df.columns
    expected = [row for row in ROWS if not find_benchmark_matches(row[1], BENCHMARK)[0]]
    assert_rows_equal(clean_df.select("doc_id", "text"), expected)


def test_handles_empty_benchmark_or_corpus(spark):
    assert drop_contaminated(documents(spark, ROWS), items(spark, [])).count() == len(
        ROWS
    )
    assert build_contamination_report(
        documents(spark, []), items(spark, BENCHMARK)
    ).isEmpty()


def test_phrase_search_with_gaps_across_segments_and_blocks(spark):
    rng = random.Random(1)
    texts = [" ".join(rng.choices("abcd", k=rng.randrange(25))) for _ in range(60)]
    phrases = {" ".join(rng.choices("abcde", k=rng.randint(1, 6))) for _ in range(60)}
    index = WordIndex.build(documents(spark, enumerate(texts)), segment_bytes=200)
    matches_df = index.search(
        create_df(spark, "phrase string", zip(phrases)), 2, phrases_per_block=10
    )
    actual = collect_sorted_rows(
        matches_df, "document.doc_id", "phrase", "start", "end", "gaps"
    )

    valid_matches = {
        (doc_id, phrase, start, end, end - start - len(phrase.split()))
        for doc_id, text in enumerate(text.replace(" ", "") for text in texts)
        for phrase in phrases
        for start in range(len(text))
        for end in range(start, min(start + len(phrase.split()) + 2, len(text)) + 1)
        if re.fullmatch(phrase.replace(" ", ".*"), text[start:end])
    }
    assert len(set(actual)) == len(actual) and set(actual) <= valid_matches
    assert {row for row in actual if not row[4]} == {
        row for row in valid_matches if not row[4]
    }
    assert {row[:2] for row in actual} == {row[:2] for row in valid_matches}
