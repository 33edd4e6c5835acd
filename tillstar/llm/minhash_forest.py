"""In-memory MinHash LSH forest (Bawa, Condie and Ganesan, 2005) for use within a single task.

In each tree, a text has a label made of several MinHash digits. The probability that two texts
agree on a digit equals their Jaccard similarity, so similar texts share long prefixes. Each tree is
a trie stored as a sorted array, in which the texts under any node form a contiguous range.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
from xxhash import xxh3_64_intdigest

from tillstar.llm.batches import concat_ranges, iter_batch_slices

# Each label is packed into one integer, with the tree index in the high bits.
_DIGITS, _DIGIT_BITS, _MAX_TREES = 8, 7, 128
# Fibonacci hashing multiplier: 2**64 divided by the golden ratio, as an odd integer.
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHINGLES_PER_BATCH = 512
_ENTRIES_PER_BATCH = 1 << 19


def _combine_hashes(parts: Iterator[np.ndarray], state: np.ndarray) -> np.ndarray:
    """Combine ``parts`` element-wise into 64-bit hashes, starting from ``state``."""
    for part in parts:
        state = (state ^ state >> 29) * _MULTIPLIER + part
    return (state ^ state >> 32) * _MULTIPLIER


@dataclass(frozen=True)
class MinHashForest:
    """Match texts whose ``words``-word shingle sets have a Jaccard similarity >= ``threshold``.

    A pair exactly at the threshold is found with a probability of at least ``recall``. More similar
    pairs are missed far less often: with the defaults, the false negative rate at a similarity of
    0.9 is 1 in 30 billion.
    """

    words: int = 5
    threshold: float = 0.8
    recall: float = 0.9999
    trees: int = 32
    seed: int = 0

    def __post_init__(self):
        if (
            self.words < 1
            or not 0 < self.threshold <= 1
            or not 0 < self.trees <= _MAX_TREES
        ):
            raise ValueError("words, threshold or trees are out of range")
        if self.miss_chance(self.threshold, 1) > 1 - self.recall:
            raise ValueError("so few trees cannot reach this recall at this threshold")

    def miss_chance(
        self, similarity: float | np.ndarray, depth: int
    ) -> float | np.ndarray:
        """Return the probability that two texts share no prefix of length ``depth`` in any tree."""
        return (1 - similarity**depth) ** self.trees

    @cached_property
    def branch_depth(self) -> int:
        """The longest prefix that meets the recall target. Queries ascend at least this far."""
        depths = range(_DIGITS, 0, -1)
        return next(
            d for d in depths if self.miss_chance(self.threshold, d) <= 1 - self.recall
        )

    @cached_property
    def _permutations(self) -> np.ndarray:
        rng = np.random.default_rng(self.seed)
        return rng.integers(1 << 32, size=_DIGITS * self.trees, dtype=np.uint32) | 1

    def shingles(self, text: str) -> np.ndarray:
        """Return distinct 64-bit shingle hashes. A text below the shingle size is one shingle."""
        words = map(str.encode, text.lower().split())
        word_hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64)
        shingle_size = min(self.words, len(word_hashes))
        num_shingles = len(word_hashes) - shingle_size + 1
        parts = (
            word_hashes[offset : offset + num_shingles]
            for offset in range(shingle_size)
        )
        sorted_hashes = np.sort(
            _combine_hashes(parts, np.zeros(num_shingles, np.uint64))
        )
        return sorted_hashes[np.append(True, sorted_hashes[1:] != sorted_hashes[:-1])]

    def signature(self, shingles: np.ndarray, depth: int) -> np.ndarray:
        """Return the MinHash signature for the first ``depth`` digits, shaped (depth, trees)."""
        permutations = self._permutations[: depth * self.trees]
        values = (shingles >> 32).astype(np.uint32)[:, None] | 1
        starts = range(0, len(values), _SHINGLES_PER_BATCH)
        minima = [
            (values[i : i + _SHINGLES_PER_BATCH] * permutations).min(axis=0)
            for i in starts
        ]
        return np.minimum.reduce(minima).reshape(depth, self.trees)

    def branches(self, shingles: np.ndarray) -> np.ndarray:
        """Return one LSH bucket key per tree, identifying the text's node at ``branch_depth``."""
        digits = self.signature(shingles, self.branch_depth)
        return _combine_hashes(
            iter(digits), np.arange(self.trees, dtype=np.uint64)
        ).view(np.int64)

    def labels(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Return the full label of each shingle set (row) in each tree (column)."""
        signatures = np.stack(
            [self.signature(shingles, _DIGITS) for shingles in shingle_sets]
        )
        digits = (signatures * _MULTIPLIER >> 64 - _DIGIT_BITS).astype(np.int64)
        shifts = _DIGIT_BITS * np.arange(_DIGITS)[::-1, None]
        return (digits << shifts).sum(axis=1) | np.arange(
            self.trees
        ) << _DIGITS * _DIGIT_BITS

    def links(self, texts: list[str], is_query: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the unique matches ``(i, j, similarity)`` between query and non-query texts.

        If every text is a query, perform a self-join. Each query starts from its full labels and
        shortens the prefix in all trees at once, verifying new candidates at each depth. It stops
        once its expected number of missed matches is within the recall target, so a query with many
        matches near the threshold ascends further than one with few or high-similarity matches.
        """
        shingle_sets = [self.shingles(text) for text in texts]
        labels = self.labels(shingle_sets)
        verifier = JaccardVerifier(shingle_sets)
        queries = np.flatnonzero(is_query)
        is_self_join = len(queries) == len(texts)
        indexed = queries if is_self_join else np.flatnonzero(~is_query)
        order = labels[indexed].argsort(axis=None)
        trie = labels[indexed].ravel()[order]
        leaves = order // self.trees

        unverified = (queries[:, None] < indexed) | (not is_self_join)
        matches = [(np.zeros(0, int), np.zeros(0, int), np.zeros(0))]
        active_rows = np.flatnonzero(unverified.any(axis=1))
        for depth in range(_DIGITS, 0, -1):
            if not len(active_rows):
                break
            is_candidate = np.zeros_like(unverified)
            for rows, positions in _iter_prefix_matches(
                trie, labels[queries[active_rows]], depth
            ):
                is_candidate[active_rows[rows], leaves[positions]] = True
            rows, columns = np.nonzero(is_candidate & unverified)
            unverified &= ~is_candidate
            similarity = verifier.similarity(queries[rows], indexed[columns])
            is_match = similarity >= self.threshold
            matches.append((rows[is_match], columns[is_match], similarity[is_match]))

            miss_probs = (
                (rows, self.miss_chance(scores, depth)) for rows, _, scores in matches
            )
            expected_misses = sum(
                np.bincount(rows, probs, len(queries)) for rows, probs in miss_probs
            )
            below_recall = (
                expected_misses + self.miss_chance(self.threshold, depth)
                > 1 - self.recall
            )
            active_rows = np.flatnonzero(below_recall & unverified.any(axis=1))
        rows, columns, similarity = map(np.concatenate, zip(*matches))
        return queries[rows], indexed[columns], similarity


def _iter_prefix_matches(
    trie: np.ndarray, labels: np.ndarray, depth: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield batches of (label rows, trie positions) that share a prefix of length ``depth``."""
    suffix_mask = (1 << (_DIGITS - depth) * _DIGIT_BITS) - 1
    starts = trie.searchsorted(labels & ~suffix_mask)
    counts = trie.searchsorted(labels | suffix_mask, "right") - starts
    matches_per_row = counts.sum(axis=1)
    for batch in iter_batch_slices(matches_per_row, _ENTRIES_PER_BATCH):
        rows = np.repeat(np.arange(batch.start, batch.stop), matches_per_row[batch])
        yield rows, concat_ranges(starts[batch].ravel(), counts[batch].ravel())


class JaccardVerifier:
    """Compute exact Jaccard similarities using bitsets of the shingles found in multiple sets."""

    def __init__(self, shingle_sets: list[np.ndarray]):
        self.sizes = np.fromiter(map(len, shingle_sets), np.int64)
        shingles = np.concatenate(shingle_sets)
        order = shingles.argsort()
        shingles = shingles[order]
        set_ids = np.repeat(np.arange(len(shingle_sets)), self.sizes)[order]
        is_duplicate = np.append(False, shingles[1:] == shingles[:-1])
        is_shared = is_duplicate | np.append(is_duplicate[1:], False)
        bit_indices = np.cumsum(~is_duplicate[is_shared], dtype=np.uint64)
        self.bits = np.zeros(
            (len(shingle_sets), bit_indices.max(initial=0) // 64 + 1), np.uint64
        )
        np.bitwise_or.at(
            self.bits,
            (set_ids[is_shared], bit_indices >> 6),
            np.uint64(1) << (bit_indices & 63),
        )

    def similarity(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the Jaccard similarity of each pair of sets indexed by ``left`` and ``right``."""
        overlap = np.zeros(len(left), np.int64)
        batch_size = _ENTRIES_PER_BATCH // self.bits.shape[1] + 1
        for i in range(0, len(left), batch_size):
            intersection = (
                self.bits[left[i : i + batch_size]]
                & self.bits[right[i : i + batch_size]]
            )
            overlap[i : i + batch_size] = np.bitwise_count(intersection).sum(axis=1)
        return overlap / (self.sizes[left] + self.sizes[right] - overlap)
