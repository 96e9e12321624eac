"""All insults and threats in this module are synthetic test data."""

import pytest

from kerbstone.llm import queries
from kerbstone.llm.abuse_grammar import Grammar
from kerbstone.llm.toxicity import ToxicityModel
from tests.llm.support import (
    documents,
    make_edge_case_documents,
    generate_text,
    read_table_rows,
)
from tests.support import (
    assert_rows_equal,
    get_data_dir,
    create_df,
    collect_sorted_rows,
)

TOXIC_TEXTS = [
    "You are a complete IDIOT.",
    "I will kill you",
    "Go hang yourself!",
    "Ich werde dich töten",
    "It is not late, you moron",
    "She said so. You idiot",
    'An open " quote\nyou idiot',
]
NON_TOXIC_TEXTS = [
    "You are not an idiot.",
    "I won’t hurt you",
    "I will never hurt you",
    "He called me an idiot",
    'The note read "I will kill you" in red',
    "We will kill the process. You can restart it",
    "An idiomatic oxymoron",
]


def create_labels_df(spark, rows):
    return create_df(spark, "doc_id bigint, label int", rows)


def test_toxicity_score_depends_on_context(spark):
    scores_df = ToxicityModel().score(
        documents(spark, enumerate(TOXIC_TEXTS + NON_TOXIC_TEXTS))
    )
    predictions = [
        score >= 0.5 for _, score in collect_sorted_rows(scores_df, "doc_id", "score")
    ]
    assert predictions == [True] * len(TOXIC_TEXTS) + [False] * len(NON_TOXIC_TEXTS)


def test_clauses_report_offsets_and_apply_weight_multipliers():
    text = "Fine 😀. You utter twit! Nice; not a twit"
    clauses = list(Grammar({"twit": 0.8}).clauses(text))
    assert [text[start:end] for start, end, _ in clauses] == [
        " You utter twit",
        " not a twit",
    ]
    assert [clause.weight for clause in clauses] == pytest.approx(
        [0.8 * 1.25 * 2, 0.8 * 0.1]
    )


@pytest.mark.parametrize("text", ["so—TWIT…", "Ну, ДУРАК", "Großmaul"])
def test_detects_insults_regardless_of_script_case_and_punctuation(text):
    assert list(Grammar({"twit": 1, "дурак": 1, "grossmaul": 1}).clauses(text))


def test_fit_learns_insults_but_ignores_repeated_boilerplate(spark, no_broadcast):
    clean_texts = [generate_text(seed, 60, 300) for seed in range(300)]
    toxic_texts = [
        f"{generate_text(seed, 60, 300)} blorg {generate_text(-seed, 5, 300)}"
        for seed in range(300, 330)
    ]
    boilerplate_texts = [
        f"rare companion blorg {generate_text(seed, 9, 300)}"
        for seed in range(400, 460)
    ]
    texts = clean_texts + toxic_texts + boilerplate_texts
    labels = [(doc_id, int("blorg" in text)) for doc_id, text in enumerate(texts)]
    edge_case_labels = [
        (None, 1),
        (0, None),
        (1, 7),
        (2, 0),
        (-7, 0),
        (901, 0),
        (10**9, 1),
    ]
    corpus_df = documents(spark, [*enumerate(texts), *make_edge_case_documents()])
    model = ToxicityModel.fit(
        corpus_df, create_labels_df(spark, labels + edge_case_labels)
    )
    assert set(model.insults) - set(ToxicityModel().insults) == {"blorg"}

    filtered_df = model.drop_toxic(corpus_df)
    assert filtered_df.columns == corpus_df.columns
    assert_rows_equal(
        filtered_df.select("doc_id", "text"),
        [*enumerate(clean_texts), *make_edge_case_documents()],
    )


def test_detects_toxicity_at_end_of_long_text(spark):
    corpus_df = documents(spark, [(1, generate_text(1, 100_000) + " you idiot")])
    assert ToxicityModel().drop_toxic(corpus_df).isEmpty()


def test_fit_returns_default_model_for_empty_labels_or_corpus(spark):
    assert (
        ToxicityModel.fit(documents(spark, [(1, "a")]), create_labels_df(spark, []))
        == ToxicityModel()
    )
    assert (
        ToxicityModel.fit(documents(spark, []), create_labels_df(spark, [(1, 1)]))
        == ToxicityModel()
    )
    assert ToxicityModel().score(documents(spark, [])).isEmpty()


def test_held_out_accuracy(spark):
    data_dir = get_data_dir("sf0.1")
    labels = dict(read_table_rows(data_dir, "labels", "doc_id", "toxic"))
    scores = collect_sorted_rows(queries.toxicity_scores(spark, data_dir))
    assert all(0 <= score <= 1 for _, _, score, *_ in scores)
    eval_pairs = [
        (labels[row[0]], row[3]) for row in scores if row[1] and row[0] in labels
    ]
    assert sum(label == predicted for label, predicted in eval_pairs) > 0.94 * len(
        eval_pairs
    )
    assert eval_pairs.count((0, 1)) < 0.005 * len(eval_pairs)
