"""Task-local near-duplicate detection: compute MinHash sketches and cluster the texts in a tile."""

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import xxhash

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)  # 2**64 divided by the golden ratio
_SHINGLE_BATCH_SIZE = 2048
_POSTING_LIST_BATCH_SIZE = 32


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for near-duplicate matching.

    Two texts match if the Jaccard similarity of their word shingles is at least ``percent``.
    Words are split on ASCII whitespace, and only A-Z is lowercased. A text with fewer than
    ``shingle_words`` words forms one shingle; a text with no words has none and never matches.
    The false negative rate for a pair exactly at the threshold is at most ``miss_rate``.
    """

    shingle_words: int = 5
    percent: int = 80
    coordinates: int = 128
    miss_rate: float = 1e-7

    def min_collisions(self) -> int:
        """Return the highest threshold on matching coordinates that satisfies ``miss_rate``."""
        n, p = self.coordinates, self.percent / 100
        probabilities = (math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n))
        return max(
            1,
            sum(
                cumulative <= self.miss_rate for cumulative in accumulate(probabilities)
            ),
        )


class MinHasher:
    """Computes MinHash signatures and joins them via an inverted index, for a `SimilarityConfig`."""

    def __init__(self, similarity: SimilarityConfig):
        self.similarity = similarity
        self.min_collisions = similarity.min_collisions()
        seeds = [
            xxhash.xxh3_64_intdigest(b"", seed)
            for seed in range(similarity.coordinates)
        ]
        self._salts = np.array(seeds, np.uint64)
        self._multipliers = (self._salts.astype(np.uint32) | np.uint32(1))[:, None]

    def sketch(self, text: bytes) -> tuple[int, bytes | None, np.ndarray | None]:
        """Return the size, 128-bit fingerprint and MinHash signature of a text's shingle set."""
        shingles = self._shingle_hashes(self._words(text))
        if not len(shingles):
            return 0, None, None
        return (
            len(shingles),
            xxhash.xxh3_128_digest(shingles),
            self._signature(shingles),
        )

    def link(self, texts: Sequence[bytes], group_ids: Sequence[int]) -> list[int]:
        """Merge the groups of near-duplicate texts and label each text with its smallest group ID.

        Pairs already in the same group are skipped, so a large cluster of near-duplicates costs
        about one comparison per text. Every text must contain at least one word.
        """
        tokenized = [self._words(text) for text in texts]
        signatures = np.array(
            [self._signature(self._shingle_hashes(words)) for words in tokenized]
        )
        postings = _Postings(signatures)
        shingle_sets = _ShingleSets(tokenized, self.similarity.shingle_words)
        labels = np.array(group_ids, np.int64)
        for probe in range(1, len(texts)):
            in_other_group = labels[:probe] != labels[probe]
            if not in_other_group.any():
                continue
            candidates = postings.colliding(probe, in_other_group, self.min_collisions)
            if len(candidates):
                matches = shingle_sets.similar(
                    probe, candidates, self.similarity.percent
                )
                labels_to_merge = labels[np.append(matches, probe)]
                labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()
        return labels.tolist()

    def _words(self, text: bytes) -> list[bytes]:
        """Tokenize ``text``, padding a non-empty result with empty tokens to at least one shingle."""
        words = text.lower().split()
        return words and words + [b""] * (self.similarity.shingle_words - len(words))

    def _shingle_hashes(self, words: list[bytes]) -> np.ndarray:
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
        )
        count = max(0, len(words) - self.similarity.shingle_words + 1)
        shingles = np.zeros(count, np.uint64)
        for offset in range(self.similarity.shingle_words):
            shingles = (shingles ^ hashes[offset : offset + count]) * _HASH_MULTIPLIER
            shingles ^= shingles >> np.uint64(32)
        return _sorted_unique(shingles)

    def _signature(self, shingles: np.ndarray) -> np.ndarray:
        """Return a 64-bit key per coordinate, identifying the coordinate and its min-hash shingle."""
        batch_minima = []
        for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
            batch = shingles[start : start + _SHINGLE_BATCH_SIZE]
            batch_minima.append(
                batch[(self._multipliers * batch.astype(np.uint32)).argmin(axis=1)]
            )
        candidates = np.array(batch_minima).T
        min_indices = (self._multipliers * candidates.astype(np.uint32)).argmin(axis=1)
        return (
            candidates[np.arange(len(min_indices)), min_indices] ^ self._salts
        ).view(np.int64)


class _Postings:
    """Inverted index from each (coordinate, value) pair to the texts in a tile that have it."""

    def __init__(self, signatures: np.ndarray):
        _, list_ids, self._sizes = np.unique(
            signatures, return_inverse=True, return_counts=True
        )
        self._lists_of = list_ids.reshape(signatures.shape).astype(np.int32)
        self._members = (
            np.argsort(list_ids, axis=None, kind="stable") // signatures.shape[1]
        )
        self._starts = np.cumsum(self._sizes) - self._sizes

    def colliding(
        self, probe: int, eligible: np.ndarray, min_collisions: int
    ) -> np.ndarray:
        """Find ``eligible`` earlier texts in at least ``min_collisions`` of the probe's posting lists.

        Any such text must appear in one of the shortest lists (the prefix), so only those are
        merged. The longer lists are checked only for existing candidates, and a candidate is pruned
        once the remaining lists cannot bring it to ``min_collisions`` (Li, Lu and Lu, ICDE 2008).
        """
        probe_lists = self._lists_of[probe]
        by_size = np.argsort(self._sizes[probe_lists])
        prefix_length = len(probe_lists) - min_collisions + 1
        prefix_lists = probe_lists[by_size[:prefix_length]]
        merged = self._members[
            _concat_ranges(self._starts[prefix_lists], self._sizes[prefix_lists])
        ]
        counts = np.bincount(merged, minlength=probe)[:probe]
        candidates = np.flatnonzero(eligible & (counts > 0))
        counts = counts[candidates]
        for start in range(prefix_length, len(probe_lists), _POSTING_LIST_BATCH_SIZE):
            coordinates = by_size[start : start + _POSTING_LIST_BATCH_SIZE]
            counts += (
                self._lists_of[candidates][:, coordinates] == probe_lists[coordinates]
            ).sum(axis=1)
            can_qualify = (
                counts + len(probe_lists) - start - len(coordinates) >= min_collisions
            )
            candidates = candidates[can_qualify]
            counts = counts[can_qualify]
        return candidates


class _ShingleSets:
    """Full shingle sets for a tile. Shingles get unique IDs, not hashes, so comparisons are exact."""

    def __init__(self, texts: Sequence[list[bytes]], width: int):
        vocabulary = defaultdict(lambda: len(vocabulary))
        word_ids = np.array(
            [vocabulary[word] for text in texts for word in text], np.int64
        )
        shingles = word_ids
        for offset in range(1, width):
            extended = shingles[:-1] * len(vocabulary) + word_ids[offset:]
            shingles = np.unique(extended, return_inverse=True)[1]
        bounds = list(accumulate(map(len, texts), initial=0))
        self._sets = [
            _sorted_unique(shingles[start : end - width + 1])
            for start, end in zip(bounds, bounds[1:])
        ]
        self._sizes = np.array([len(shingle_set) for shingle_set in self._sets])
        self._in_probe = np.zeros(len(word_ids), bool)

    def similar(
        self, probe: int, candidates: np.ndarray, min_percent: int
    ) -> np.ndarray:
        """Return the ``candidates`` with at least ``min_percent`` Jaccard similarity to the probe."""
        sizes = self._sizes[candidates]
        self._in_probe[self._sets[probe]] = True
        hits = self._in_probe[
            np.concatenate([self._sets[i] for i in candidates.tolist()])
        ]
        self._in_probe[self._sets[probe]] = False
        overlap = np.add.reduceat(hits, np.cumsum(sizes) - sizes, dtype=np.int64)
        return candidates[
            100 * overlap >= min_percent * (sizes + self._sizes[probe] - overlap)
        ]


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    ordered = np.sort(values)
    return np.concatenate((ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]))


def _concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``[start, start + size)`` into one array."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1]) + np.repeat(starts - (ends - sizes), sizes)
