"""All credentials in this module are synthetic test data."""

import random
import re
from hashlib import sha256

import pytest

from kerbstone.llm import queries
from kerbstone.llm.secret_scan import RULES, Rule, find_secrets
from kerbstone.llm.trigram_index import (
    MATCH_ALL,
    build_index,
    find_candidate_blocks,
    build_trigram_query,
)
from tests.llm.support import documents, make_edge_case_documents, read_table_rows
from tests.support import assert_rows_equal, get_physical_plan, collect_sorted_rows

ASSIGNMENT_PATTERN = (
    r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
)
BASE_RULES = [
    ("assign", ASSIGNMENT_PATTERN, 2, 8),
    ("access", "AKIA[A-Z0-9]+", 0, 16),
    ("hex", "[0-9a-f]+", 0, 32),
]


def find_base_rule_spans(text):
    matches = [
        (match.start(), rule_index, kind, match.end())
        for rule_index, (kind, pattern, group, min_length) in enumerate(BASE_RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


def collect_findings(df):
    return sorted(
        ((doc_id, list(map(tuple, findings))) for doc_id, findings in df.collect()),
        key=str,
    )


def matches_query(query, text):
    if isinstance(query, str):
        return query in text.lower()
    return (all if query.needs_all else any)(
        matches_query(subquery, text) for subquery in query.parts
    )


def test_query_matches_regex_reference_without_python_udfs(spark, odd_corpus):
    expected = []
    for doc_id, text in read_table_rows(odd_corpus, "documents", "doc_id", "text"):
        spans = find_base_rule_spans(text)
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        counts = (sum(span[0] == kind for span in spans) for kind, *_ in BASE_RULES)
        expected.append(
            (doc_id, *counts, sha256(serialized.encode()).hexdigest(), serialized)
        )
    actual_df = queries.secret_findings(spark, odd_corpus)
    assert_rows_equal(actual_df, expected)
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(actual_df))


def test_handles_edge_cases_and_overlapping_secrets(spark, no_broadcast):
    rng = random.Random(1)
    fragments = [
        "ToKen",
        "api_key",
        "APIKEY",
        "passwd",
        "to\u212aen",
        "=",
        ": ",
        "'",
        " ",
        "😀",
        "İ",
    ]
    fragments += ["AKIA", "ABCDEF123456", "0123456789abcdef", "short", "\n", "=", "="]
    rows = [(i * 37, "".join(rng.choices(fragments, k=40))) for i in range(-200, 200)]
    rows += [
        (10_000 + pad, "x" * pad + " secret=12345678") for pad in range(1015, 1030)
    ]
    rows += [
        (None, "token=token: 123456789"),
        (3, "token=abcdefgh " * 5000),
        *make_edge_case_documents(),
    ]
    expected = sorted(
        ((doc_id, find_base_rule_spans(text)) for doc_id, text in rows), key=str
    )
    assert collect_findings(find_secrets(documents(spark, rows))) == expected


def test_detects_additional_secret_formats(spark):
    text = (
        f"ghp_{'Z' * 36} postgres://user:hunter2@host -----BEGIN RSA PRIVATE KEY-----"
    )
    ((_, findings),) = collect_findings(find_secrets(documents(spark, [(1, text)])))
    assert [kind for kind, *_ in findings] == [
        "github_token",
        "url_password",
        "private_key",
    ]


def test_stored_index_returns_only_candidate_documents(spark, tmp_path):
    corpus_df = documents(
        spark, [(0, "needle 1"), (1, "need"), (2, "edle NEEd"), (64, "hay")]
    )
    build_index(corpus_df).write.parquet(str(tmp_path / "index"))
    index_df = spark.read.parquet(str(tmp_path / "index"))
    assert collect_sorted_rows(
        find_candidate_blocks(index_df, [build_trigram_query(r"needle \d")])
    ) == [(0, [0b101])]
    rules = [Rule("needle", r"needle \d"), Rule("letters", r"^\p{L}{3}$")]
    expected = [(0, [("needle", 0, 8)]), (1, []), (2, []), (64, [("letters", 0, 3)])]
    assert collect_findings(find_secrets(corpus_df, rules, index_df)) == expected


def test_handles_empty_table(spark):
    assert find_secrets(documents(spark, [])).isEmpty()


def test_only_hex_rule_requires_full_scan():
    assert [
        rule.kind for rule in RULES if build_trigram_query(rule.pattern) == MATCH_ALL
    ] == ["hex"]


@pytest.mark.parametrize(
    "pattern", ["ab", "abc|d", "(abc)*", r"\Qabc\E", "[a[b]]cde", "a.c.e"]
)
def test_patterns_without_required_trigrams_fall_back_to_match_all(pattern):
    assert build_trigram_query(pattern) == MATCH_ALL


def test_trigram_query_has_no_false_negatives():
    rng = random.Random(2)

    def generate_pattern(depth):
        atoms = ["a", "b", "ab", "bca", "C", "[ab]", "[^a]", ".", "(?:(?=a))"]
        atoms += (
            [f"({generate_pattern(depth - 1)}|{generate_pattern(depth - 1)})"] * 3
            if depth
            else []
        )
        quantifiers = (
            ["", "", "", "", "?", "+", "*", "{2}", "{2,5}"] if depth else ["", "", "?"]
        )
        return "".join(rng.choice(atoms) + rng.choice(quantifiers) for _ in range(3))

    texts = ["".join(rng.choices("abcC", k=10)) for _ in range(300)]
    selective_query_count = 0
    for pattern in (generate_pattern(1) for _ in range(600)):
        query = build_trigram_query(pattern)
        selective_query_count += query != MATCH_ALL
        assert all(
            matches_query(query, text) for text in texts if re.search(pattern, text)
        ), pattern
    assert selective_query_count > 100
