"""Detect and remove training documents that have n-gram overlap with a benchmark."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    array_join,
    coalesce,
    col,
    collect_set,
    explode,
    greatest,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from kerbstone.llm.frames import scratch_tables, stored, exclude_documents
from kerbstone.llm.word_index import WordIndex, tokenize_words
from kerbstone.operators.joins import broadcast_if_small

WINDOW_WORDS = 10


def find_benchmark_matches(
    index: WordIndex,
    benchmark_df: DataFrame,
    ngram_size: int = WINDOW_WORDS,
    max_gaps: int = 0,
) -> DataFrame:
    """Return the :meth:`WordIndex.search` results for each benchmark n-gram, with its ``item_id``.

    An n-gram is ``ngram_size`` consecutive words of an item's ``text``. A shorter item forms one
    n-gram, and an item with null text or no words has none. Duplicate items count once.
    """
    items_df = benchmark_df.select(
        "item_id", tokenize_words(benchmark_df["text"]).alias("words")
    )
    starts = sequence(lit(1), greatest(size("words") - ngram_size + 1, lit(1)))
    phrases = transform(
        starts, lambda pos: array_join(F.slice("words", pos, ngram_size), " ")
    )
    ngrams_df = items_df.select("item_id", explode(phrases).alias("phrase"))
    ngrams_df = stored(ngrams_df.distinct(), "benchmark_windows")
    return index.search(ngrams_df, max_gaps).join(
        broadcast_if_small(ngrams_df), "phrase"
    )


def build_contamination_report(
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    ngram_size: int = WINDOW_WORDS,
    max_gaps: int = 2,
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and benchmark overlap metrics for each input row.

    ``n_hit`` counts the words covered by exact n-gram matches, and ``items`` lists the matching
    item ids as sorted strings. ``near_items`` lists the other items with an n-gram that matches
    with up to ``max_gaps`` words inserted.

    Null text has zero words. Null ids are reported like any other, and duplicate rows get identical
    results. An item with a null id counts toward ``n_hit`` but is not listed. An empty benchmark
    produces no matches, an empty corpus produces no rows, and other columns are ignored.
    """
    with scratch_tables(documents_df.sparkSession) as persist:
        index = WordIndex.build(documents_df)
        matches_df = find_benchmark_matches(index, benchmark_df, ngram_size, max_gaps)
        overlap_df = broadcast_if_small(
            persist(_aggregate_by_document(matches_df), "contaminated")
        )
        word_counts_df = persist(index.documents(), "word_counts")
    empty_array = array().cast("array<string>")
    return word_counts_df.join(overlap_df, "document", "left").select(
        "document.doc_id",
        "n_words",
        coalesce("n_hit", lit(0)).alias("n_hit"),
        coalesce("items", empty_array).alias("items"),
        coalesce(array_except("all_items", "items"), empty_array).alias("near_items"),
    )


def drop_contaminated(
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    ngram_size: int = WINDOW_WORDS,
    max_gaps: int = 0,
) -> DataFrame:
    """Filter out documents that contain a benchmark n-gram, leaving other rows unchanged.

    Null texts, null ids and duplicate rows are retained like any other uncontaminated row.
    """
    with scratch_tables(documents_df.sparkSession) as persist:
        matches_df = find_benchmark_matches(
            WordIndex.build(documents_df), benchmark_df, ngram_size, max_gaps
        )
        contaminated_df = persist(
            matches_df.select("document").distinct(), "contaminated"
        )
    return exclude_documents(documents_df, contaminated_df)


def _aggregate_by_document(matches_df: DataFrame) -> DataFrame:
    is_exact = col("gaps") == 0
    item_id = col("item_id").cast("string")
    return matches_df.groupBy("document").agg(
        _count_covered_positions(
            collect_set(when(is_exact, struct("start", "end")))
        ).alias("n_hit"),
        sort_array(collect_set(when(is_exact, item_id))).alias("items"),
        sort_array(collect_set(item_id)).alias("all_items"),
    )


def _count_covered_positions(spans: Column) -> Column:
    """Count the positions covered by the union of ``spans``."""

    def merge_span(acc: Column, span: Column) -> Column:
        max_end = greatest(acc["reach"], span["end"])
        newly_covered = max_end - greatest(acc["reach"], span["start"])
        return struct(
            (acc["total"] + newly_covered).alias("total"), max_end.alias("reach")
        )

    zero = lit(0).cast("bigint")
    initial_acc = struct(zero.alias("total"), zero.alias("reach"))
    return aggregate(sort_array(spans), initial_acc, merge_span)["total"]
