"""Queries that run each corpus operator on the full tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    avg,
    coalesce,
    col,
    concat_ws,
    format_string,
    length,
    lit,
    raise_error,
    sha1,
    sha2,
    size,
    transform,
    when,
)

from kerbstone.llm import secret_scan, toxicity, web_archives
from kerbstone.llm.decontamination import build_contamination_report
from kerbstone.llm.exact_copies import ExactDeduplicator
from kerbstone.llm.frames import get_labelled_texts, stored
from kerbstone.llm.main_text import extract_pages
from kerbstone.llm.repeated_spans import SuffixDeduplicator
from kerbstone.llm.resampling import ImportanceModel
from kerbstone.llm.simhash import SimHash
from kerbstone.llm.subwords import Vocabulary
from kerbstone.llm.tables import is_held_out, read_table, read_training_labels
from kerbstone.workspace import generate_scratch_path


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the minimum id in its connected component.

    Documents are connected when their fingerprints are within a Hamming distance of two.
    """
    groups = SimHash().groups(read_table(spark, data_dir, "documents"))
    return groups.select(
        "document.doc_id",
        format_string("%016x", "fingerprint").alias("fingerprint"),
        col("leader.doc_id").alias("component_id"),
    )


def subword_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each document and check whether its token ids decode to the original text."""
    encoding_result = Vocabulary.load().encode_and_check(col("text")).alias("checked")
    encoded = read_table(spark, data_dir, "documents").select("doc_id", encoding_result)
    n_tokens = size("checked.token_ids").cast("bigint").alias("n_tokens")
    return encoded.select("doc_id", "checked.token_ids", n_tokens, "checked.round_trip")


def repeated_text_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 100-byte windows that occur earlier in the corpus.

    Returns each document's removal counts and a digest of its remaining text.
    """
    deduplicated = SuffixDeduplicator().remove_repeats(
        read_table(spark, data_dir, "documents")
    )
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("removed").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document with the same whitespace-normalized text."""
    groups = ExactDeduplicator().groups(read_table(spark, data_dir, "documents"))
    return groups.select(
        "document.doc_id",
        col("leader.doc_id").alias("keep_id"),
        "group_size",
        (col("document") == col("leader")).alias("kept"),
        "text_sha256",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the article from each web page as plain text."""
    return extract_pages(read_table(spark, data_dir, "pages"))


def quality_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's importance weight and whether resampling selects it.

    Documents with a positive quality label form the target distribution. The sampling fraction
    equals the positive rate of the training labels.
    """
    documents = read_table(spark, data_dir, "documents")
    labelled = get_labelled_texts(
        documents, read_training_labels(spark, data_dir, "quality")
    )
    model = ImportanceModel.fit(
        target=labelled.filter(col("label") == 1), raw=documents
    )
    positive_rate = labelled.agg(coalesce(avg("label"), lit(1.0))).first()[0]
    return model.draw_order(documents).select(
        "document.doc_id",
        is_held_out(col("document.doc_id")).alias("held_out"),
        "log_weight",
        "draw",
        (col("draw") < round(positive_rate * documents.count())).alias("kept"),
    )


def web_archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to ZIP packages, read them back and return each record's metadata."""
    pages = read_table(spark, data_dir, "pages")
    packages = web_archives.write_packages(
        pages, generate_scratch_path(spark, "web_archives")
    )
    records = web_archives.read_records(web_archives.read_index(packages))
    error = col("problem")
    payload = when(error.isNull(), col("payload")).otherwise(raise_error(error))
    record_stats = records.select(
        "page_id",
        "record_type",
        "record_id",
        "refers_to",
        length(payload).cast("bigint").alias("payload_bytes"),
        sha1(payload).alias("payload_digest"),
    )
    payload_columns = ["payload_bytes", "payload_digest"]
    return web_archives.resolve_revisits(
        stored(record_stats, "records"), payload_columns
    ).select(
        "page_id",
        *payload_columns,
        "record_type",
        col("original_page_id").alias("refers_to"),
    )


def train_toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train a toxicity model on the labels in ``data_dir``, excluding the held-out set."""
    documents = read_table(spark, data_dir, "documents")
    return toxicity.ToxicityModel.fit(
        documents, read_training_labels(spark, data_dir, "toxic")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and whether its label was held out from training."""
    scores = train_toxicity_model(spark, data_dir).score(
        read_table(spark, data_dir, "documents")
    )
    return scores.select(
        "doc_id",
        is_held_out(col("doc_id")).alias("held_out"),
        "score",
        (col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
        size("clauses").alias("n_clauses"),
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report secrets per document: counts and a digest for the base rules, spans for all rules."""
    base_kinds = [rule.kind for rule in secret_scan.BASE_RULES]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_findings(findings: Column) -> Column:
        spans = transform(
            findings, lambda f: concat_ws(":", f["kind"], f["start"], f["end"])
        )
        return array_join(spans, ",")

    return secret_scan.find_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_findings(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_findings(col("findings")).alias("spans"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word overlap with the benchmark and the items it matches."""
    documents = read_table(spark, data_dir, "documents")
    return build_contamination_report(
        documents, read_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("items").cast("bigint").alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
        size("near_items").cast("bigint").alias("n_near_items"),
    )
