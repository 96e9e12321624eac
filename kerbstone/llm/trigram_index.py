"""An inverted trigram index that prefilters documents for regular expression search.

Follows Cox, "Regular Expression Matching with a Trigram Index" (2012). A pattern is compiled to a
Boolean query over the trigrams that any match must contain. Postings are bitmaps over blocks of 64
consecutive ids, so intersection and union are bitwise operations within each block, and no trigram
has a long posting list. All text processing uses built-in Spark functions.
"""

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from re import _constants as syntax
from re import _parser as parser

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    call_function,
    coalesce,
    col,
    collect_list,
    exists,
    explode,
    greatest,
    length,
    lit,
    lower,
    map_from_entries,
    sequence,
    shiftright,
    struct,
    substring,
)

STRIPE_BYTES = 1024
# A pattern position that allows more characters or trigrams than this is not selective enough.
MAX_CHARACTERS = 8
MAX_ALTERNATIVES = 32

REPEAT_OPCODES = (syntax.MAX_REPEAT, syntax.MIN_REPEAT, syntax.POSSESSIVE_REPEAT)
ZERO_WIDTH_OPCODES = (syntax.AT, syntax.ASSERT, syntax.ASSERT_NOT)
# Java parses a bracket or "&&" inside a character class as a set operation, but Python does not.
SET_OPERATION_PATTERN = re.compile(r"\[(?:\\.|[^\]\\])*(?:\[|&&)")


@dataclass(frozen=True)
class TrigramQuery:
    """An AND (if ``needs_all``) or OR over ``parts``, each a trigram or a nested query."""

    needs_all: bool
    parts: "tuple[Query | str, ...]"

    def trigrams(self) -> set[str]:
        """Return all trigrams referenced by the query."""
        trigram_sets = (
            {part} if isinstance(part, str) else part.trigrams() for part in self.parts
        )
        return set().union(*trigram_sets)

    def bitmap(self, postings: Column) -> Column:
        """Return the bitmap of ids that satisfy the query, given a block's trigram-to-bitmap map."""
        bitmaps = (
            (
                coalesce(postings[part], lit(0))
                if isinstance(part, str)
                else part.bitmap(postings)
            )
            for part in self.parts
        )
        if self.needs_all:
            return reduce(lambda a, b: a.bitwiseAND(b), bitmaps, lit(-1).cast("bigint"))
        return reduce(lambda a, b: a.bitwiseOR(b), bitmaps)


MATCH_ALL = TrigramQuery(True, ())


def build_trigram_query(pattern: str) -> TrigramQuery:
    """Build a query for the trigrams ``pattern`` requires, or ``MATCH_ALL`` if none are known."""
    if SET_OPERATION_PATTERN.search(pattern):
        return MATCH_ALL
    try:
        return _analyze_sequence(parser.parse(pattern), {""})[0]
    except re.error:
        return MATCH_ALL


def get_block_id(doc_id: Column) -> Column:
    """Return the block of ``doc_id``. Null shares the postings of id 0, which only adds candidates."""
    return shiftright(coalesce(doc_id.cast("bigint"), lit(0)), 6)


def get_doc_bitmask(doc_id: Column) -> Column:
    """Return a bitmask with only the bit for ``doc_id`` set."""
    bit_index = coalesce(doc_id.cast("bigint"), lit(0)).bitwiseAND(63).cast("int")
    return call_function("shiftleft", lit(1).cast("bigint"), bit_index)


def build_index(documents: DataFrame) -> DataFrame:
    """Index the byte trigrams of the lowercased texts as ``trigram``, ``block`` and ``bitmap``.

    Persist the result to reuse it across searches. If it is queried directly, Spark pushes the
    trigram filter below the aggregation, so only the matching postings are shuffled.
    """
    doc_id = documents["doc_id"]
    texts_df = documents.select(
        get_block_id(doc_id).alias("block"),
        get_doc_bitmask(doc_id).alias("bit"),
        lower(documents["text"]).cast("binary").alias("bytes"),
    )
    trigrams_df = _split_overlapping_slices(
        _split_overlapping_slices(texts_df, STRIPE_BYTES), 1
    )
    grouped = trigrams_df.groupBy(col("bytes").cast("string").alias("trigram"), "block")
    return grouped.agg(bit_or("bit").alias("bitmap"))


def find_candidate_blocks(
    index: DataFrame, queries: Sequence[TrigramQuery]
) -> DataFrame:
    """Return each ``block`` with a candidate for any query, and its ``bitmaps`` in query order."""
    query_trigrams = sorted(set().union(*(query.trigrams() for query in queries)))
    postings = map_from_entries(collect_list(struct("trigram", "bitmap"))).alias(
        "postings"
    )
    blocks_df = (
        index.filter(col("trigram").isin(query_trigrams)).groupBy("block").agg(postings)
    )
    bitmaps = array(*(query.bitmap(col("postings")) for query in queries))
    bitmaps_df = blocks_df.select("block", bitmaps.alias("bitmaps"))
    return bitmaps_df.filter(exists("bitmaps", lambda bitmap: bitmap != 0))


def _split_overlapping_slices(texts_df: DataFrame, stride: int) -> DataFrame:
    """Split ``bytes`` into overlapping slices of up to ``stride`` trigrams each."""
    last_start = greatest(length("bytes") - 2, lit(1))
    starts_df = texts_df.withColumn(
        "start", explode(sequence(lit(1), last_start, lit(stride)))
    )
    byte_slice = substring("bytes", col("start"), lit(stride + 2))
    return starts_df.select("block", "bit", byte_slice.alias("bytes"))


def _analyze_sequence(
    nodes: Iterable[tuple], suffixes: set[str]
) -> tuple[TrigramQuery, set[str]]:
    """Return the trigram query for a sequence of regex nodes, and the updated suffixes.

    ``suffixes`` holds the possible last two characters matched so far, where known.
    """
    queries = []
    for opcode, operand in nodes:
        query = MATCH_ALL
        if chars := _get_matchable_chars(opcode, operand):
            ngrams = {suffix + char for suffix in suffixes for char in chars}
            if len(ngrams) <= MAX_ALTERNATIVES and min(map(len, ngrams)) == 3:
                query = TrigramQuery(False, tuple(sorted(ngrams)))
            suffixes = {ngram[-2:] for ngram in ngrams}
        elif opcode is syntax.SUBPATTERN:
            query, suffixes = _analyze_sequence(operand[-1], suffixes)
        elif opcode is syntax.BRANCH:
            query, suffixes = _analyze_alternatives(operand[1], suffixes)
        elif opcode in REPEAT_OPCODES and operand[:2] == (0, 1):
            query, suffixes = _analyze_alternatives([operand[2], []], suffixes)
        elif opcode in REPEAT_OPCODES:
            min_repeats, max_repeats, body = operand
            query, suffixes = _analyze_sequence(
                list(body) * min(min_repeats, 3), suffixes
            )
            suffixes = suffixes if max_repeats == min(min_repeats, 3) else {""}
        elif opcode not in ZERO_WIDTH_OPCODES:
            suffixes = {""}
        queries.append(query)
    return (
        TrigramQuery(
            True, tuple(dict.fromkeys(query for query in queries if query != MATCH_ALL))
        ),
        suffixes,
    )


def _analyze_alternatives(
    alternatives: Iterable, suffixes: set[str]
) -> tuple[TrigramQuery, set[str]]:
    queries, suffix_sets = zip(
        *(_analyze_sequence(nodes, suffixes) for nodes in alternatives)
    )
    return (
        MATCH_ALL if MATCH_ALL in queries else TrigramQuery(False, queries)
    ), set().union(*suffix_sets)


def _get_matchable_chars(opcode, operand) -> set[str]:
    """Return the lowercased characters a node matches; empty unless a small printable ASCII set."""
    code_points = set()
    for member_opcode, bounds in (
        operand if opcode is syntax.IN else [(opcode, operand)]
    ):
        if member_opcode not in (syntax.LITERAL, syntax.RANGE):
            return set()
        low, high = bounds if member_opcode is syntax.RANGE else (bounds, bounds)
        if not ord(" ") <= low <= high <= ord("~"):
            return set()
        code_points.update(range(low, high + 1))
    chars = {chr(code_point).lower() for code_point in code_points}
    return chars if len(chars) <= MAX_CHARACTERS else set()
