"""Brute-force reference implementations of the operators in plain Python."""

import re
from collections.abc import Iterable, Iterator, Sequence
from string import ascii_lowercase, ascii_uppercase

import xxhash

ASCII_LOWERCASE_TABLE = str.maketrans(ascii_uppercase, ascii_lowercase)


def normalize_whitespace(text: str | None) -> str:
    return re.sub(r"[ \t-\r]+", " ", text or "")


def simhash(text: str | None) -> int:
    words = re.findall(r"[^ \t-\r]+", (text or "").translate(ASCII_LOWERCASE_TABLE))
    shingle_starts = range(max(len(words) - 2, 1) if words else 0)
    hashes = [
        xxhash.xxh64(" ".join(words[i : i + 3]).encode(), 42).intdigest()
        for i in shingle_starts
    ]
    majority_bits = (
        bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )
    return sum(1 << bit for bit in majority_bits)


def find_connected_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the set of nodes in its connected component."""
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    return components


def find_hamming_components(fingerprints: Iterable[int], max_distance: int) -> dict:
    fingerprints = set(fingerprints)
    edges = (
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    )
    return find_connected_components(fingerprints, edges)


def tokenize_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
        (text or "").translate(ASCII_LOWERCASE_TABLE),
    )


def find_benchmark_matches(
    text: str | None, benchmark: Sequence[tuple]
) -> tuple[set[int], set[int]]:
    """Return the word positions covered by benchmark n-grams and the IDs of the matching items."""
    words = tokenize_words(text)
    matched_positions = set()
    matched_item_ids = set()
    padded_text = f" {' '.join(words)} "
    for item_id, item_text in benchmark:
        item_words = tokenize_words(item_text)
        for start in range(max(len(item_words) - 9, 1) if item_words else 0):
            ngram = item_words[start : start + 10]
            for i in range(len(words) if f" {' '.join(ngram)} " in padded_text else 0):
                if words[i : i + len(ngram)] == ngram:
                    matched_positions.update(range(i, i + len(ngram)))
                    matched_item_ids.add(item_id)
    return matched_positions, matched_item_ids


def remove_duplicate_spans(
    texts: Iterable[str | None], window_size: int
) -> Iterator[tuple[list, bytes]]:
    """Yield the removed duplicate spans and the remaining bytes for each text, in input order."""
    seen = set()
    for text in texts:
        data = (text or "").encode()
        duplicate_mask = bytearray(len(data))
        for i in range(len(data) - window_size + 1):
            if data[i : i + window_size] in seen:
                duplicate_mask[i : i + window_size] = b"x" * window_size
            seen.add(data[i : i + window_size])
        spans = [match.span() for match in re.finditer(b"x+", duplicate_mask)]
        yield spans, bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
