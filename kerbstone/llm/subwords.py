"""Subword encoding and decoding with a SentencePiece model.

Each task splits its texts into words at boundaries that no piece can span, and segments each
distinct word once. Processing words in sorted order is a depth-first trie traversal, so each
Viterbi pass reuses the previous word's forward scores for their common prefix. No shuffle is needed.
"""

import os
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import batched, pairwise
from math import inf

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, concat, lit, size, substr, when
from sentencepiece import SentencePieceProcessor

from kerbstone.llm.frames import text_bytes
from kerbstone.llm.text_blocks import (
    TextBlock,
    pack_binary_array,
    sliding_uint_view,
    iter_row_ranges,
    iter_text_blocks,
)

DEFAULT_MODEL = "piece_bpe_32k.model"
WORD_BOUNDARY_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"
BLOCK_BYTES = 1 << 20
TRIE_BYTES = 32 << 20
BLOCK_TOKENS = 1 << 18
WORD_BATCH_SIZE = 1 << 12
MAX_CACHE_SIZE = 1 << 18
TOKEN_IDS_TYPE = pa.list_(pa.int32())

# An out-of-vocabulary character scores this much lower than the least likely piece.
FALLBACK_PENALTY = 10.0


@dataclass(frozen=True)
class Vocabulary:
    """Piece ``ids`` and ``scores``, with the word boundary marker stored as a space.

    In a unigram model the best segmentation has the highest total score. If ``merges`` is set,
    scores are BPE merge priorities instead. Out-of-vocabulary characters fall back to the 256
    ``byte_ids``. If ``marks_start`` is set, a space is prepended to the text before encoding.
    """

    ids: Mapping[str, int]
    scores: Mapping[str, float]
    byte_ids: Sequence[int]
    merges: bool = False
    marks_start: bool = True

    @classmethod
    def load(cls, path: str | None = None) -> "Vocabulary":
        """Load a model file, by default from ``TOKENIZER_DIR``. Executors do not need the file.

        The model must be lossless: it must use byte fallback and must not normalise text.
        """
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
        model = SentencePieceProcessor(model_file=path)
        probe = " \N{LATIN SMALL LIGATURE FI}  A\t\U0010fffd "
        if model.decode(model.encode(probe)) != probe:
            raise ValueError(
                f"{path} normalises text or lacks byte pieces, so it is not lossless"
            )
        special_token_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        ids = {
            model.id_to_piece(token_id).replace(WORD_BOUNDARY_MARKER, " "): token_id
            for token_id in range(len(model))
            if not any(is_special(token_id) for is_special in special_token_checks)
        }
        return cls(
            ids,
            {piece: model.get_score(token_id) for piece, token_id in ids.items()},
            [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)],
            merges=not _supports_nbest(model),
            marks_start=model.normalize("a").startswith(WORD_BOUNDARY_MARKER),
        )

    def encode(self, text: Column) -> Column:
        """Encode the full ``text`` as token ids. Null or empty text returns an empty array.

        The ids match SentencePiece, except that a literal word boundary marker in the text is
        encoded as bytes, so it decodes to itself instead of a space.
        """

        @arrow_udf("array<int>")
        def encode_pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return (ids for _, ids in Segmenter(self).encode(batches))

        return encode_pieces(self._marked(text))

    def decode(self, token_ids: Column) -> Column:
        """Decode ``token_ids`` to text, skipping ids that have no text. Null input returns null."""
        token_bytes = self._spellings()

        @arrow_udf("binary")
        def decode_pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for id_lists in batches:
                for rows in iter_row_ranges(id_lists.offsets.to_numpy(), BLOCK_TOKENS):
                    yield _decode_token_ids(id_lists[rows], token_bytes)

        text = decode_pieces(token_ids.cast("array<int>")).cast("string")
        if not self.marks_start:
            return text
        return when(text.startswith(" "), substr(text, lit(2))).otherwise(text)

    def encode_and_check(self, text: Column) -> Column:
        """Return a struct of the ``token_ids`` from :meth:`encode` and a ``round_trip`` flag.

        The flag is true if the ids decode to the original text. Both steps run in one Python worker
        to avoid transferring the ids a second time.
        """
        token_bytes = self._spellings()

        @arrow_udf("struct<token_ids: array<int>, round_trip: boolean>")
        def encode_and_decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for block, ids in Segmenter(self).encode(batches):
                is_lossless = pc.equal(
                    _decode_token_ids(ids, token_bytes),
                    pack_binary_array(block.data, block.bounds),
                )
                yield pa.StructArray.from_arrays(
                    [ids, is_lossless], ["token_ids", "round_trip"]
                )

        return encode_and_decode(self._marked(text))

    def _marked(self, text: Column) -> Column:
        return text_bytes(when(text != "", concat(lit(" " * self.marks_start), text)))

    def _spellings(self) -> pa.BinaryArray:
        """Build the id-to-bytes lookup table, with a trailing empty entry for out-of-range ids."""
        token_bytes = {token_id: piece.encode() for piece, token_id in self.ids.items()}
        token_bytes |= {
            token_id: bytes([byte]) for byte, token_id in enumerate(self.byte_ids)
        }
        return pa.array([token_bytes.get(i, b"") for i in range(max(token_bytes) + 2)])


def tokenize(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return ``doc_id``, ``token_ids`` and ``n_tokens`` for each row.

    Duplicate rows and null ids are preserved. Null or empty text has no tokens. Empty input returns
    no rows, and extra columns are ignored.
    """
    encoded = documents.select(
        "doc_id", vocabulary.encode(documents["text"]).alias("token_ids")
    )
    return encoded.withColumn("n_tokens", size("token_ids").cast("bigint"))


class Segmenter:
    """Viterbi segmenter that reuses scores across words with a common prefix.

    For a BPE model, the lattice allows two adjacent pieces only if applying the merges to their
    characters yields those same two pieces. Exactly one path then reaches each position, and it
    matches the BPE output (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023).
    """

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._vocabulary = vocabulary
        pieces = vocabulary.ids
        self._prefixes = {
            piece[:end] for piece in pieces for end in range(len(piece) + 1)
        } | {""}
        self._fallback_score = (
            min(vocabulary.scores.values(), default=0) - FALLBACK_PENALTY
        )
        self._steps = _ResultCache(self._step)
        self._can_follow = _ResultCache(self._stay_apart)
        self._reversed_ids = _ResultCache(self._spell_backwards)

        # Two bytes can be split if the second starts a character and no piece contains the pair.
        self._can_cut = np.ones((256, 256), bool)
        self._can_cut[0x80:0xC0] = False
        for first, second in {
            pair for piece in pieces for pair in pairwise(piece.encode())
        }:
            self._can_cut[second, first] = False

    def encode(
        self, batches: Iterable[pa.Array]
    ) -> Iterator[tuple[TextBlock, pa.ListArray]]:
        """Yield each block of binary texts and its ids, buffering about ``TRIE_BYTES`` per trie."""
        buffer, buffer_bytes = [], 0
        for texts in batches:
            for block in iter_text_blocks(texts, BLOCK_BYTES):
                buffer.append(block)
                buffer_bytes += len(block.data) + block.bounds.nbytes
                if buffer_bytes >= TRIE_BYTES:
                    yield from zip(buffer, self._encode_together(buffer))
                    buffer, buffer_bytes = [], 0
        if buffer:
            yield from zip(buffer, self._encode_together(buffer))

    def segment(self, words: Iterable[str]) -> Iterator[list[int]]:
        """Yield each word's ids, reusing scores for the prefix shared with the previous word."""
        transitions = self._steps
        can_follow = self._can_follow
        is_bpe = self._vocabulary.merges
        # One node per prefix of the current word: (forward score, last piece, backpointer, longest
        # suffix that is also a prefix of some piece).
        path, prev_word = [(0.0, "", None, "")], ""
        for word in words:
            prefix_length = 0
            for current_char, prev_char in zip(word, prev_word):
                if current_char != prev_char:
                    break
                prefix_length += 1
            del path[prefix_length + 1 :]
            prev_word, suffix = word, path[-1][3]

            for char in word[prefix_length:]:
                suffix, candidates = transitions[suffix + char]
                best = (-inf,)
                for piece, length, score in candidates:
                    prev_node = path[-length]
                    if not is_bpe:
                        if prev_node[0] + score > best[0]:
                            best = (prev_node[0] + score, piece, prev_node, suffix)
                    elif can_follow[prev_node[1], piece]:
                        best = (prev_node[0] + score, piece, prev_node, suffix)
                        break
                path.append(best)

            ids, node = [], path[-1]
            while node[2]:
                ids += self._reversed_ids[node[1]]
                node = node[2]
            yield ids[::-1]

    def _encode_together(self, blocks: Sequence[TextBlock]) -> Iterator[pa.ListArray]:
        distinct_words, word_indices = self._distinct_words(blocks)
        order = pc.sort_indices(distinct_words).to_numpy()
        sorted_words = (
            word.as_py().decode(errors="surrogateescape")
            for word in distinct_words.take(order)
        )
        chunks = (
            pa.array(ids, TOKEN_IDS_TYPE)
            for ids in batched(self.segment(sorted_words), WORD_BATCH_SIZE)
        )
        ids_by_word = pa.chunked_array(chunks, TOKEN_IDS_TYPE).combine_chunks()
        ranks = np.argsort(order)[word_indices]
        # Splitting the blocks again is cheaper than keeping all their words in memory.
        for bounds, words in map(self._words, blocks):
            ids, ranks = (
                ids_by_word.take(ranks[words.indices]),
                ranks[len(words.dictionary) :],
            )
            yield pa.ListArray.from_arrays(ids.offsets.take(bounds), ids.values)

    def _words(self, block: TextBlock) -> tuple[pa.Array, pa.DictionaryArray]:
        """Split a block into words and return per-text offsets and the dictionary-encoded words."""
        is_start = block.first_bytes()
        is_start[1:] |= self._can_cut.ravel()[sliding_uint_view(block.data, 2)]
        word_lists = block.split(np.flatnonzero(is_start))
        return word_lists.offsets, word_lists.values.dictionary_encode()

    def _distinct_words(self, blocks: Sequence[TextBlock]) -> tuple[pa.Array, pa.Array]:
        """Return the merged word dictionary and the index in it of each block dictionary entry."""
        dictionaries = [self._words(block)[1].dictionary for block in blocks]
        encoded = pa.concat_arrays(dictionaries).dictionary_encode()
        pa.default_memory_pool().release_unused()
        return encoded.dictionary, encoded.indices

    def _step(self, text: str) -> tuple[str, list[tuple[str, int, float]]]:
        """Return the longest suffix that starts a piece, and the pieces that end ``text``."""
        scores = self._vocabulary.scores
        suffixes = [text[start:] for start in range(len(text) + 1)]
        pieces = (suffix for suffix in suffixes if suffix in scores or len(suffix) == 1)
        candidates = [
            (piece, len(piece), scores.get(piece, self._fallback_score))
            for piece in pieces
        ]
        return (
            next(suffix for suffix in suffixes if suffix in self._prefixes),
            candidates,
        )

    def _stay_apart(self, pair: tuple[str, str]) -> bool:
        """Check whether BPE merges (highest priority first, then leftmost) reproduce ``pair``."""
        get_score = self._vocabulary.scores.get
        symbols = list("".join(pair))
        while len(symbols) > 1:
            scores = [
                get_score(left + right, -inf) for left, right in pairwise(symbols)
            ]
            if (best_score := max(scores)) == -inf:
                break
            merge_index = scores.index(best_score)
            symbols[merge_index] += symbols.pop(merge_index + 1)
        return symbols == [piece for piece in pair if piece]

    def _spell_backwards(self, piece: str) -> list[int]:
        if piece in self._vocabulary.ids:
            return [self._vocabulary.ids[piece]]
        piece_bytes = piece.encode(errors="surrogateescape")
        return [self._vocabulary.byte_ids[byte] for byte in reversed(piece_bytes)]


class _ResultCache(dict):
    """A memoization cache that is cleared when full. A hit costs a single dict lookup."""

    def __init__(self, compute: Callable) -> None:
        self._compute = compute

    def __missing__(self, key):
        if len(self) >= MAX_CACHE_SIZE:
            self.clear()
        return self.setdefault(key, self._compute(key))


def _decode_token_ids(
    id_lists: pa.ListArray, token_bytes: pa.BinaryArray
) -> pa.BinaryArray:
    empty_id = len(token_bytes) - 1
    token_ids = (
        id_lists.flatten()
        .fill_null(empty_id)
        .to_numpy()
        .view(np.uint32)
        .clip(0, empty_id)
    )
    bounds = np.append(0, np.cumsum(id_lists.value_lengths().fill_null(0)))
    pieces = pa.ListArray.from_arrays(bounds, token_bytes.take(token_ids))
    return pc.if_else(id_lists.is_valid(), pc.binary_join(pieces, b""), None)


def _supports_nbest(model: SentencePieceProcessor) -> bool:
    """Check whether the model supports n-best encoding, which only unigram models do."""
    try:
        return bool(model.nbest_encode_as_ids("a", 2))
    except RuntimeError:
        return False
