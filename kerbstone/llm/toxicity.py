"""Toxicity scoring based on the clauses matched by :mod:`kerbstone.llm.abuse_grammar`.

Training on labelled documents learns the grammar's insult lexicon, in any language, and calibrates
the total weight of a text's clauses to a probability. Scores depend only on the text.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from math import log
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    bool_or,
    col,
    count_distinct,
    count_if,
    desc,
    exp,
    explode,
    lit,
    log1p,
    split,
    struct,
)

from kerbstone.llm.abuse_grammar import Grammar, tokenize
from kerbstone.llm.frames import get_labelled_texts, scratch_tables, stored, text_bytes
from kerbstone.llm.text_blocks import mix_bits
from kerbstone.operators.joins import broadcast_if_small

# Seed lexicon: words that are insults in nearly any context and need no training labels.
COMMON_INSULTS = (
    "asshole bastard cretin dimwit dumbass halfwit idiot idiots imbecile jackass moron morons "
    "scumbag arschloch dummkopf trottel vollidiot abruti connard crétin imbécile gilipollas idiota "
    "imbécil pendejo"
).split()

THRESHOLD = 0.5
MAX_LEARNED_INSULTS = 100_000
MIN_PRECISION = 0.6
# Probability that at least one word is learned as an insult by chance.
FALSE_DISCOVERY_RATE = 0.1
MIN_CONTEXTS = 3
PRIOR_STRENGTH = 0.1

CLAUSES_TYPE = pa.list_(
    pa.struct({"start": pa.int64(), "end": pa.int64(), "weight": pa.float64()})
)
EXAMPLE_TYPE = pa.struct({"family": pa.int64(), "words": pa.string()})


@dataclass(frozen=True)
class ToxicityModel:
    """Scores a text as ``sigmoid(bias + slope * log(1 + total clause weight))``."""

    insults: Mapping[str, float] = field(
        default_factory=lambda: dict.fromkeys(COMMON_INSULTS, 1.0)
    )
    bias: float = -4.0
    slope: float = 6.0

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        max_insults: int = MAX_LEARNED_INSULTS,
    ) -> "ToxicityModel":
        """Train on all documents that have a ``label`` in ``labels``: 1 for toxic, 0 for clean.

        ``max_insults`` limits the size of the model, which is sent to every task. Returns the
        default model unless both classes are present.
        """
        labelled_df = get_labelled_texts(documents, labels)
        with scratch_tables(documents.sparkSession):
            examples_df = _deduplicate_examples(labelled_df)
            n_total, n_toxic = examples_df.agg(
                F.count("*"), count_if(col("label") == 1)
            ).first()
            if n_toxic in (0, n_total):
                return cls()
            learned_df = _drop_redundant_words(
                examples_df, _find_predictive_words(examples_df, n_toxic / n_total)
            )
            top_words = (
                learned_df.orderBy(desc("toxic"), "word").limit(max_insults).collect()
            )
        insults = {
            **cls().insults,
            **{row["word"]: row["precision"] for row in top_words},
        }
        return cls(insults)._calibrated(labelled_df)

    def clauses(self, text: Column) -> Column:
        """Return the ``start``, ``end`` and ``weight`` of each matched clause in the full ``text``."""
        grammar = Grammar(self.insults)

        @arrow_udf("array<struct<start: bigint, end: bigint, weight: double>>")
        def find_abusive_clauses(texts: pa.Array) -> pa.Array:
            return pa.array(
                [list(grammar.clauses(_decode_text(text))) for text in texts],
                CLAUSES_TYPE,
            )

        return find_abusive_clauses(text_bytes(text))

    def score(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id``, a ``score`` from 0 to 1 and the matched ``clauses`` for each row.

        Null or empty text has no clauses and gets the minimum score. Null ids and duplicate rows
        are scored normally, empty input returns no rows, and other columns are ignored.
        """
        matched_df = documents.select(
            "doc_id", self.clauses(documents["text"]).alias("clauses")
        )
        return matched_df.select(
            "doc_id", self._score(col("clauses")).alias("score"), "clauses"
        )

    def drop_toxic(
        self, documents: DataFrame, threshold: float = THRESHOLD
    ) -> DataFrame:
        """Return the rows whose :meth:`score` is below ``threshold``, unchanged."""
        return documents.filter(
            self._score(self.clauses(documents["text"])) < threshold
        )

    def _score(self, clauses: Column) -> Column:
        return 1 / (1 + exp(-self.bias - self.slope * _compute_evidence_score(clauses)))

    def _calibrated(self, labelled_df: DataFrame) -> "ToxicityModel":
        """Fit a logistic curve to the evidence histogram, regularized toward the current one."""
        evidence = F.round(_compute_evidence_score(self.clauses(col("text"))), 2).alias(
            "evidence"
        )
        histogram_df = (
            labelled_df.select(evidence, "label").groupBy("evidence", "label").count()
        )
        evidence, label, count = np.array(sorted(histogram_df.collect()), float).T
        features = np.stack([np.ones(len(evidence)), evidence], axis=1)
        prior = np.array([self.bias, self.slope])
        coefs = np.zeros(2)
        for _ in range(50):
            prob = 0.5 + 0.5 * np.tanh(features @ coefs / 2)
            gradient = features.T @ (count * (label - prob)) + PRIOR_STRENGTH * (
                prior - coefs
            )
            hessian = (features.T * count * prob * (1 - prob)) @ features
            coefs += np.linalg.solve(hessian + PRIOR_STRENGTH * np.eye(2), gradient)
        return ToxicityModel(self.insults, float(coefs[0]), max(float(coefs[1]), 0.0))


def _compute_evidence_score(clauses: Column) -> Column:
    return log1p(
        aggregate(clauses, lit(0.0), lambda acc, clause: acc + clause["weight"])
    )


def _deduplicate_examples(labelled_df: DataFrame) -> DataFrame:
    """Keep the ``words`` of one text per near-duplicate cluster (``family``) and ``label``.

    Otherwise every rare word in a heavily duplicated toxic text would look like an insult.
    """

    @arrow_udf("struct<family: bigint, words: string>")
    def extract_features(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_featurize_text(_decode_text(text)) for text in texts], EXAMPLE_TYPE
        )

    features_df = labelled_df.select(
        "label", extract_features(text_bytes(col("text"))).alias("each")
    )
    deduplicated_df = features_df.groupBy("each.family", "label").agg(
        F.min("each.words").alias("words")
    )
    return stored(deduplicated_df, "toxicity_examples")


def _featurize_text(text: str) -> tuple[int, str]:
    """Return the MinHash of the word trigrams, shared by near duplicates, and the distinct words."""
    words = [token for token in tokenize(text) if token[0].isalnum()]
    hashes = np.fromiter(map(crc32, map(str.encode, ["", *words, "", ""])), np.uint64)
    trigram_hashes = mix_bits(
        mix_bits(mix_bits(hashes[:-2]) + hashes[1:-1]) + hashes[2:]
    )
    return int(trigram_hashes.view(np.int64).min()), " ".join(dict.fromkeys(words))


def _explode_words(examples_df: DataFrame) -> DataFrame:
    word = explode(split("words", " ")).alias("word")
    return examples_df.select("family", "label", word).filter(col("word") != "")


def _find_predictive_words(examples_df: DataFrame, base_rate: float) -> DataFrame:
    """Return words that occur mostly in ``toxic`` examples and pass a likelihood-ratio test."""
    by_word = _explode_words(examples_df).groupBy("word")
    counts_df = by_word.agg(F.sum("label").alias("toxic"), F.count("*").alias("seen"))
    counts_df = stored(counts_df.filter(col("toxic") > 1), "word_counts")
    precision = (col("toxic") + base_rate) / (col("seen") + 1)
    log_likelihood_ratio = col("toxic") * F.log(precision / base_rate) + (
        col("seen") - col("toxic")
    ) * F.log((1 - precision) / (1 - base_rate))
    is_significant = log_likelihood_ratio > log(
        max(counts_df.count(), 1) / FALSE_DISCOVERY_RATE
    )
    predictive_df = counts_df.filter(
        (precision > max(MIN_PRECISION, base_rate)) & is_significant
    )
    return predictive_df.select("word", "toxic", precision.alias("precision"))


def _drop_redundant_words(
    examples_df: DataFrame, predictive_df: DataFrame
) -> DataFrame:
    """Drop predictive words that merely co-occur with a more frequent one.

    Each toxic example is attributed to its most frequent predictive word, its ``explanation``. A
    word is kept if it explains an example or co-occurs with several distinct explanations.
    """
    toxic_words_df = _explode_words(examples_df.filter(col("label") == 1))
    matched_df = toxic_words_df.join(broadcast_if_small(predictive_df), "word")
    top_word = F.max(struct("toxic", "word")).over(Window.partitionBy("family"))
    attributed_df = matched_df.withColumn("explanation", top_word["word"])
    word_stats_df = attributed_df.groupBy(*predictive_df.columns).agg(
        bool_or(col("explanation") == col("word")).alias("explains"),
        count_distinct("explanation").alias("contexts"),
    )
    return word_stats_df.filter(col("explains") | (col("contexts") >= MIN_CONTEXTS))


def _decode_text(text: pa.Scalar) -> str:
    return text.as_py().decode(errors="replace")
