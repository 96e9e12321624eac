from pathlib import Path

import pytest
from pyspark.sql.functions import col

from kerbstone.llm.frames import (
    document_key,
    keep_canonical_documents,
    scratch_tables,
    stored,
    exclude_documents,
)
from kerbstone.operators.joins import BROADCAST_LIMIT_SETTING
from kerbstone.sources.task_files import resolve_filesystem
from tests.llm.support import documents, make_edge_case_documents
from tests.support import assert_rows_equal, get_physical_plan

NUMBERED_ROWS = [(doc_id, f"text {doc_id}") for doc_id in range(100)]


@pytest.fixture
def only_hashes_broadcast(configure):
    """Set the broadcast limit to fit about a hundred key hashes, but not the full keys."""
    configure(BROADCAST_LIMIT_SETTING, "3000")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")


def test_scratch_tables_are_deleted_unless_persisted(spark):
    with scratch_tables(spark) as persist_table:
        scratch_df = stored(spark.range(3), "passing")
        persisted_df = persist_table(scratch_df, "lasting")
    assert not Path(resolve_filesystem(scratch_df.inputFiles()[0])[1]).exists()
    assert persisted_df.count() == stored(persisted_df, "later").count() == 3


def test_large_exclusion_list_uses_broadcast_anti_join(spark, only_hashes_broadcast):
    excluded_df = documents(spark, [*NUMBERED_ROWS, (None, "unwanted")])
    excluded_keys_df = stored(excluded_df.select(document_key(excluded_df)), "unwanted")
    retained_rows = [(0, "another text"), *make_edge_case_documents()]
    filtered_df = exclude_documents(
        stored(excluded_df.union(documents(spark, retained_rows)), "corpus"),
        excluded_keys_df,
    )
    assert_rows_equal(filtered_df.select("doc_id", "text"), retained_rows)
    plan_lines = get_physical_plan(filtered_df).splitlines()
    assert any(
        "BroadcastHashJoin" in line and "LeftAnti" in line for line in plan_lines
    )


def test_large_list_of_duplicated_canonical_documents_keeps_each_once(
    spark, only_hashes_broadcast
):
    corpus_df = documents(spark, [*NUMBERED_ROWS, *NUMBERED_ROWS, (None, None)])
    members_df = corpus_df.select(document_key(corpus_df)).withColumn(
        "leader", col("document")
    )
    assert_rows_equal(
        keep_canonical_documents(corpus_df, members_df).select("doc_id", "text"),
        [*NUMBERED_ROWS, (None, None)],
    )
