import corpus_pipeline
from kerbstone.llm import queries
from kerbstone.llm.frames import stored
from kerbstone.llm.subwords import Vocabulary
from tests.llm import brute_force
from tests.llm.support import (
    documents,
    make_edge_case_documents,
    generate_text,
    read_table_rows,
)
from tests.support import assert_rows_equal, collect_sorted_rows


def test_pipeline_matches_chained_reference_implementations(spark, odd_corpus):
    is_toxic_by_id = dict(
        collect_sorted_rows(
            queries.toxicity_scores(spark, odd_corpus), "doc_id", "predicted"
        )
    )
    rows = sorted(
        read_table_rows(odd_corpus, "documents", "doc_id", "text"), reverse=True
    )
    rows = [row for row in rows if not is_toxic_by_id[row[0]]]
    rows = sorted(
        {brute_force.normalize_whitespace(row[1]): row for row in rows}.values(),
        reverse=True,
    )
    fingerprints = [brute_force.simhash(text) for _, text in rows]
    components = brute_force.find_hamming_components(fingerprints, 2)
    rows = {
        components[fingerprint]: row for fingerprint, row in zip(fingerprints, rows)
    }.values()
    benchmark = read_table_rows(odd_corpus, "benchmark", "item_id", "text")
    rows = [
        row
        for row in rows
        if not brute_force.find_benchmark_matches(row[1], benchmark)[0]
    ]

    encoded_df = corpus_pipeline.run_pipeline(spark, odd_corpus)
    decoded_df = encoded_df.select(
        "doc_id", Vocabulary.load().decode(encoded_df["token_ids"])
    )
    assert_rows_equal(decoded_df, [(doc_id, text or "") for doc_id, text in rows])


def test_each_stage_removes_its_target_rows_from_edge_case_corpus(spark, odd_corpus):
    (benchmark_text,), *_ = read_table_rows(odd_corpus, "benchmark", "text")
    # The insult is synthetic test data.
    cases = [
        (1, "you idiot, you moron"),
        (2, "x  y"),
        (3, "X Y"),
        (4, f"{generate_text(4, 50)} {benchmark_text}"),
    ]
    corpus_df = documents(spark, [(0, "x y"), *cases, *make_edge_case_documents()])
    input_columns = corpus_df.columns
    ids_by_stage = []
    for stage_name, stage in corpus_pipeline.STAGES:
        assert corpus_df.columns == input_columns
        corpus_df = stored(stage(spark, corpus_df, odd_corpus), stage_name)
        ids_by_stage.append(
            [doc_id for (doc_id,) in collect_sorted_rows(corpus_df, "doc_id")]
        )
    remaining_case_ids = [
        [doc_id for doc_id, _ in cases if doc_id in ids] for ids in ids_by_stage
    ]
    assert remaining_case_ids == [[2, 3, 4], [3, 4], [4], [], []]
    assert ids_by_stage[-1] == [None, -7, 0, 903, 904, 905, 905, 906, 2**62]


def test_every_stage_handles_empty_input(spark, odd_corpus):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, documents(spark, []), odd_corpus).isEmpty()
