import numpy as np
import pytest
from pyspark.sql.functions import col

from kerbstone.llm import queries
from kerbstone.llm.resampling import ImportanceModel
from tests.llm.support import (
    documents,
    make_edge_case_documents,
    generate_text,
    read_table_rows,
)
from tests.support import get_data_dir, collect_sorted_rows


def test_held_out_accuracy(spark):
    data_dir = get_data_dir("sf0.1")
    labels = dict(read_table_rows(data_dir, "labels", "doc_id", "quality"))
    rows = collect_sorted_rows(
        queries.quality_selection(spark, data_dir).filter("held_out"), "doc_id", "kept"
    )
    correct = [
        predicted == labels[doc_id] for doc_id, predicted in rows if doc_id in labels
    ]
    assert sum(correct) > 0.97 * len(correct)


def test_log_weight_sums_unigrams_and_bigrams_per_document(spark):
    rows = [(1, "one two, three"), (2, "four"), (3, None), (4, " \n")]
    corpus_df = documents(spark, rows).coalesce(1)
    weights_df = corpus_df.select(
        "doc_id", ImportanceModel(np.ones(16)).log_weight(corpus_df["text"])
    )
    assert collect_sorted_rows(weights_df) == [(1, 7.0), (2, 1.0), (3, 0.0), (4, 0.0)]


def test_samples_documents_in_proportion_to_weight(spark):
    corpus_df = documents(
        spark, [(doc_id, "x" if doc_id % 2 else "") for doc_id in range(40_000)]
    )
    ranked_df = ImportanceModel(np.full(16, np.log(3))).draw_order(corpus_df)
    high_weight_count = ranked_df.filter(
        (col("draw") < 1000) & (col("log_weight") > 0)
    ).count()
    assert high_weight_count == pytest.approx(750, abs=45)


def test_sample_resembles_target_regardless_of_partitioning(
    spark, many_slices, no_broadcast
):
    clean_rows = [(doc_id, generate_text(doc_id, 80, 50)) for doc_id in range(40)]
    noisy_rows = [
        (doc_id, generate_text(doc_id, 80, 50).replace(" ", " | "))
        for doc_id in range(40, 60)
    ]
    corpus_df = documents(spark, clean_rows + noisy_rows)
    model = ImportanceModel.fit(
        documents(spark, clean_rows[:20]), corpus_df, bucket_bits=8
    )
    sample_df = model.resample(corpus_df, 30)
    assert sample_df.columns == corpus_df.columns
    sampled_rows = collect_sorted_rows(sample_df, "doc_id", "text")
    assert len(sampled_rows) == 30 and set(sampled_rows) <= set(clean_rows)
    assert (
        collect_sorted_rows(
            model.resample(corpus_df.repartition(7), 30), "doc_id", "text"
        )
        == sampled_rows
    )


def test_ranks_every_edge_case_row_with_empty_target(spark):
    corpus_df = documents(spark, make_edge_case_documents())
    empty_df = documents(spark, [])
    ranked_rows = collect_sorted_rows(
        ImportanceModel.fit(empty_df, corpus_df).draw_order(corpus_df),
        "draw",
        "log_weight",
    )
    assert ranked_rows == [
        (rank, pytest.approx(0, abs=1e-6))
        for rank in range(len(make_edge_case_documents()))
    ]
    assert ImportanceModel.fit(empty_df, empty_df).resample(empty_df, 5).isEmpty()
