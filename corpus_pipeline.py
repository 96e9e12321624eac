"""Pipeline stages that transform raw documents into token ids for training.

Each stage takes the session, the previous stage's output, and the data directory containing the
labels and benchmark. All but the last stage filter rows and leave the columns unchanged. Null text
is treated as empty, a row with a null id is retained unless a duplicate has an id, the second stage
deduplicates identical rows, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from kerbstone.llm import decontamination, subwords
from kerbstone.llm.exact_copies import ExactDeduplicator
from kerbstone.llm.frames import stored
from kerbstone.llm.queries import train_toxicity_model
from kerbstone.llm.simhash import SimHash
from kerbstone.llm.tables import read_table
from kerbstone.session import build_session


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents using a model trained on the labelled data in ``sf_dir``."""
    return train_toxicity_model(spark, sf_dir).drop_toxic(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalised text, keeping the document with the smallest id."""
    return ExactDeduplicator().drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping the document with the smallest id per SimHash cluster."""
    return SimHash(shingle_words=3, max_distance=2).drop_near_copies(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents containing a word 10-gram of a benchmark item, or a whole shorter item."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document, returning ``doc_id``, ``token_ids`` and ``n_tokens``."""
    return subwords.tokenize(docs, subwords.Vocabulary.load())


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("sentencepiece", tokenize),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materialising each output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description="Prepare a corpus for training.")
    parser.add_argument(
        "data", help="folder with the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="new folder for the token ids")
    args = parser.parse_args()
    run_pipeline(build_session("corpus pipeline"), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
