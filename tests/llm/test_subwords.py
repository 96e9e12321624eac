import os
import random
from functools import cache

import pytest
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor

from kerbstone.llm import queries
from kerbstone.llm.subwords import DEFAULT_MODEL, Segmenter, Vocabulary, tokenize
from tests.llm.support import documents, make_edge_case_documents, read_table_rows
from tests.support import assert_rows_equal, create_df, collect_sorted_rows


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    )


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load()


def test_query_matches_sentencepiece_and_round_trips_text(spark, odd_corpus, library):
    rows = read_table_rows(odd_corpus, "documents", "doc_id", "text")
    encoded = [(doc_id, library.encode(text or "")) for doc_id, text in rows]
    expected = [
        (doc_id, token_ids, len(token_ids), True) for doc_id, token_ids in encoded
    ]
    assert_rows_equal(queries.subword_round_trip(spark, odd_corpus), expected)


def test_edge_cases_and_concatenated_pieces_match_sentencepiece(
    spark, monkeypatch, library, vocabulary
):
    monkeypatch.setattr("kerbstone.llm.subwords.BLOCK_BYTES", 1000)
    monkeypatch.setattr("kerbstone.llm.subwords.TRIE_BYTES", 5000)
    rng = random.Random(1)
    pieces = [*vocabulary.ids, *[" ", "\n", "\r", "𓀀"] * 2000]
    rows = [(i, "".join(rng.choices(pieces, k=60))) for i in range(300)]
    rows += [(-i, " " * i + "x") for i in range(70)]
    rows += [(400, "a" * 30_000), (401, "=" * 999), *make_edge_case_documents()]
    expected = [(doc_id, library.encode(text or "")) for doc_id, text in rows]
    assert_rows_equal(
        tokenize(documents(spark, rows), vocabulary).drop("n_tokens"), expected
    )


def test_arbitrary_bytes_round_trip(spark, vocabulary):
    texts = [
        b"",
        b" ",
        b"  two",
        "▁mark▁".encode(),
        b"<s></s><0x41>",
        b"\xff cut \xc3",
        b"\x80",
    ]
    text_col = col("raw").cast("string")
    decoded_col = vocabulary.decode(vocabulary.encode(text_col)).cast("binary")
    assert_rows_equal(
        create_df(spark, "raw binary", zip(texts)).select(decoded_col), zip(texts)
    )


def test_decode_skips_special_and_invalid_token_ids(spark, library, vocabulary):
    rows = [
        (1, [1, *library.encode("Hi there"), None, -5, 10**6, 2]),
        (2, None),
        (3, []),
    ]
    token_ids_df = create_df(spark, "number int, ids array<int>", rows)
    decoded_df = token_ids_df.select("number", vocabulary.decode(token_ids_df["ids"]))
    assert collect_sorted_rows(decoded_df) == [(1, "Hi there"), (2, None), (3, "")]


def test_unigram_segmentation_maximizes_score_regardless_of_word_order():
    rng = random.Random(2)
    pieces = sorted(
        {*"abc", *("".join(rng.choices("abc", k=k)) for k in (2, 3, 4) * 12)}
    )
    scores = {piece: -rng.uniform(1, 9) for piece in pieces}
    segmenter = Segmenter(
        Vocabulary({p: n for n, p in enumerate(pieces)}, scores, range(100, 356))
    )

    @cache
    def compute_best_score(word):
        prefixes = (piece for piece in pieces if word.startswith(piece))
        return max(
            (
                scores[piece] + compute_best_score(word[len(piece) :])
                for piece in prefixes
            ),
            default=0,
        )

    words = ["".join(rng.choices("abc", k=rng.randrange(9))) for _ in range(500)]
    for word, token_ids in zip(
        words + sorted(words), segmenter.segment(words + sorted(words))
    ):
        assert "".join(pieces[token_id] for token_id in token_ids) == word
        assert sum(scores[pieces[token_id]] for token_id in token_ids) == pytest.approx(
            compute_best_score(word)
        )
    assert list(segmenter.segment(["é"])) == [[100 + 0xC3, 100 + 0xA9]]
