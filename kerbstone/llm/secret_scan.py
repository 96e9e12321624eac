"""Credential scanning using only built-in Spark functions.

Each rule's regex runs only on the candidate documents returned by the trigram index, so the cost of
an extra rule depends mostly on its candidate count. Patterns with no required trigram fall back to
a full scan.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    arrays_zip,
    coalesce,
    col,
    flatten,
    get,
    length,
    lit,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from kerbstone.llm import trigram_index
from kerbstone.llm.frames import stored
from kerbstone.operators.joins import broadcast_if_small


@dataclass(frozen=True)
class Rule:
    """A detection rule. ``pattern`` is a Java regex that must not match the empty string.

    Leftmost non-overlapping matches are reported as findings if capture group ``secret_group``
    has at least ``min_length`` characters.
    """

    kind: str
    pattern: str
    secret_group: int = 0
    min_length: int = 1


BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        secret_group=2,
        min_length=8,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", min_length=16),
    Rule("hex", r"[0-9a-f]{32,}"),
)

# Publicly documented key and token formats.
FORMAT_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    Rule("github_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("stripe_key", r"[rs]k_live_[A-Za-z0-9]{16,}"),
    Rule("google_key", r"AIza[\w-]{35}"),
    Rule("web_token", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    Rule("bearer", r"Bearer ([\w.~+/=-]{20,})", secret_group=1),
    Rule("url_password", r"://[^\s:/@]+:([^\s:/@]{3,})@", secret_group=1),
)

RULES = BASE_RULES + FORMAT_RULES


def find_secrets(
    documents: DataFrame, rules: Sequence[Rule] = RULES, index: DataFrame | None = None
) -> DataFrame:
    """Return each row's ``doc_id`` and ``findings`` (``kind``, ``start`` and ``end`` per match).

    Offsets are 0-based code point positions, and ``end`` is exclusive. Findings are sorted by
    start, then by rule order. ``index`` is an optional prebuilt trigram index of the same documents.

    Null or empty text has no findings. Null ids and duplicate rows are scanned normally. Empty
    input returns no rows, and extra columns are ignored.
    """
    texts = documents.select("doc_id", "text")
    queries = {rule: trigram_index.build_trigram_query(rule.pattern) for rule in rules}
    indexed_rules = [
        rule for rule in queries if queries[rule] != trigram_index.MATCH_ALL
    ]
    is_candidate = dict.fromkeys(rules, lit(True))
    if indexed_rules:
        index = trigram_index.build_index(texts) if index is None else index
        blocks = trigram_index.find_candidate_blocks(
            index, [queries[rule] for rule in indexed_rules]
        )
        texts = texts.withColumn("block", trigram_index.get_block_id(col("doc_id")))
        texts = texts.join(
            broadcast_if_small(stored(blocks, "candidates")), "block", "left"
        )
        doc_mask = trigram_index.get_doc_bitmask(col("doc_id"))
        for i, rule in enumerate(indexed_rules):
            is_candidate[rule] = col("bitmaps")[i].bitwiseAND(doc_mask) != 0

    text = col("text")
    rule_matches = (
        when(
            is_candidate[rule],
            when(text.rlike(rule.pattern), _find_rule_matches(text, rule, i)),
        )
        for i, rule in enumerate(rules)
    )
    sorted_matches = sort_array(flatten(array_compact(array(*rule_matches))))
    kinds = lit([rule.kind for rule in rules])

    def to_finding(match: Column) -> Column:
        offsets = (match[name].alias(name) for name in ("start", "end"))
        return struct(kinds[match["rule"]].alias("kind"), *offsets)

    return texts.select(
        "doc_id", transform(sorted_matches, to_finding).alias("findings")
    )


def _find_rule_matches(text: Column, rule: Rule, rule_index: int) -> Column:
    """Return the ``start``, ``rule`` index and ``end`` of each finding for one rule.

    Spark's regex extraction returns matches without their offsets, so offsets are derived from the
    lengths of the matches and the gaps between them.
    """
    parts = arrays_zip(
        split(text, rule.pattern).alias("gap"),
        regexp_extract_all(text, lit(rule.pattern), 0).alias("whole"),
        regexp_extract_all(text, lit(rule.pattern), rule.secret_group).alias("secret"),
    )

    def compute_lengths(part: Column) -> Column:
        return struct(
            (length(part["gap"]) + length(part["whole"])).alias("end"),
            length(part["whole"]).alias("length"),
            (length(part["secret"]) >= rule.min_length).alias("passes"),
        )

    def to_span(match: Column) -> Column:
        start = (match["end"] - match["length"]).alias("start")
        return struct(start, lit(rule_index).alias("rule"), match["end"].alias("end"))

    matches = _with_cumulative_ends(transform(parts, compute_lengths))
    return transform(F.filter(matches, lambda match: match["passes"]), to_span)


def _with_cumulative_ends(matches: Column) -> Column:
    """Compute the prefix sum of ``end``, doubling the stride to avoid an array copy per element."""

    def scan_step(acc: Column, stride: Column) -> Column:
        def add_preceding(match: Column, index: Column) -> Column:
            preceding_sum = coalesce(get(acc, index - stride)["end"], lit(0))
            return match.withField("end", match["end"] + preceding_sum)

        return when(stride < size(acc), transform(acc, add_preceding)).otherwise(acc)

    return aggregate(lit([1 << power for power in range(31)]), matches, scan_step)
