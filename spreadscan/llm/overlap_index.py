"""Exact retrieval of candidate positions where a text has enough word overlap with a benchmark passage.

Cosine similarity scores whole passages by their rare words, so it can be low for real contamination. These
searches may return false positives but no false negatives. Positions are word offsets into the
concatenated texts of a slice.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from spreadscan.llm.ragged import concat_ranges, prefix_sums
from spreadscan.llm.words import buckets

Hits = tuple[np.ndarray, np.ndarray]

_BUCKET_BITS = 17
_WORD_BATCH_SIZE = 1 << 16
_PAIR_BATCH_SIZE = 4096
_ROW_BITS = 64
_NUM_PROBE_WORDS = 4
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class RunIndex:
    """Hash index of n-grams of ``length`` words.

    ``hashes`` is sorted, ``targets`` holds each n-gram's target, and ``offsets`` marks the start of each bucket.
    """

    length: int
    hashes: np.ndarray
    targets: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, ngrams: Iterable[tuple[int, Sequence[int]]], length: int) -> "RunIndex":
        """Build an index from (target, n-gram) pairs, where each n-gram is a sequence of word hashes."""
        ngrams = list(ngrams)
        hashes = _hash_ngrams(
            np.array([ngram for _, ngram in ngrams], np.uint64).ravel(), length
        )[::length]
        order = np.argsort(hashes)
        offsets = prefix_sums(
            np.bincount(buckets(hashes, _BUCKET_BITS), minlength=1 << _BUCKET_BITS)
        )
        return cls(
            length,
            hashes[order],
            np.array([target for target, _ in ngrams], np.int64)[order],
            offsets,
        )

    def find(self, words: np.ndarray, overlap: int = 0) -> Iterator[Hits]:
        """Yield the positions and targets of all indexed n-grams in ``words``, in batches overlapping by ``overlap`` words."""
        bucket_sizes = np.diff(self.offsets)
        for offset in range(0, len(words), _WORD_BATCH_SIZE):
            hashes = _hash_ngrams(
                words[offset : offset + _WORD_BATCH_SIZE + overlap + self.length - 1],
                self.length,
            )
            bucket_ids = buckets(hashes, _BUCKET_BITS)
            positions = np.flatnonzero(bucket_sizes.take(bucket_ids) > 0)
            counts = bucket_sizes[bucket_ids[positions]]
            entries = concat_ranges(self.offsets[bucket_ids[positions]], counts)
            positions = np.repeat(positions, counts)
            is_match = self.hashes[entries] == hashes[positions]
            yield offset + positions[is_match], self.targets[entries[is_match]]


@dataclass(frozen=True)
class Subsequences:
    """Passages of at most 64 words, stored as rows of 16-bit hashed terms. Hash collisions can only lengthen a match."""

    terms: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, passages: list[np.ndarray]) -> "Subsequences":
        terms = np.zeros((len(passages), _ROW_BITS), np.uint16)
        for row, passage in zip(terms, passages):
            row[: len(passage)] = buckets(passage, 16)
        return cls(terms, np.array([len(passage) for passage in passages]))

    def bounds(
        self,
        words: np.ndarray,
        starts: np.ndarray,
        stops: np.ndarray,
        targets: np.ndarray,
    ) -> np.ndarray:
        """Return an upper bound on the longest common subsequence (LCS) of each target and its ``words[start:stop]``.

        Uses the bit-parallel LCS algorithm (Hyyrö, 2004).
        """
        starts = np.maximum(starts, 0)
        window_sizes = np.minimum(stops, len(words)) - starts
        lcs_bounds = np.zeros(len(starts), np.int64)
        longest_first = np.argsort(-window_sizes)
        for offset in range(0, len(starts), _PAIR_BATCH_SIZE):
            batch = longest_first[offset : offset + _PAIR_BATCH_SIZE]
            terms = self.terms[targets[batch]]
            positions = starts[batch]
            bit_vectors = np.full(len(batch), ~np.uint64(0))
            for step, num_active in enumerate(
                np.searchsorted(
                    -window_sizes[batch], -np.arange(window_sizes[batch[0]])
                ).tolist()
            ):
                is_match = (
                    terms[:num_active]
                    == buckets(words[positions[:num_active] + step], 16).astype(
                        np.uint16
                    )[:, None]
                )
                active_vectors = bit_vectors[:num_active]
                match_bits = active_vectors & np.packbits(
                    is_match, bitorder="little"
                ).view("<u8")
                bit_vectors[:num_active] = (
                    active_vectors + match_bits | active_vectors - match_bits
                )
            lcs_bounds[batch] = np.bitwise_count(
                ~bit_vectors
                << (_ROW_BITS - self.lengths[targets[batch]]).astype(np.uint64)
            )
        return lcs_bounds


@dataclass(frozen=True)
class OrderIndex:
    """Finds a position in every window of ``spans`` words that contains ``needed`` words of a passage in order.

    Uses prefix filtering: a matching window misses at most ``length - needed`` of the passage's words, so it
    must contain at least ``witnesses`` of any ``length - needed + witnesses`` of them. Probing with the rarest
    words is only a performance optimisation.
    """

    passages: Subsequences
    rare_words: RunIndex
    needed: np.ndarray
    witnesses: np.ndarray
    spans: np.ndarray

    @classmethod
    def of(
        cls,
        passages: Subsequences,
        words_by_rarity: list[np.ndarray],
        min_matches: np.ndarray,
        spans: np.ndarray,
    ) -> "OrderIndex":
        min_probe_hits = np.minimum(min_matches, _NUM_PROBE_WORDS)
        prefix_lengths = np.where(
            min_matches <= passages.lengths,
            passages.lengths - min_matches + min_probe_hits,
            0,
        )
        probes = [
            (target, (word,))
            for target, words in enumerate(words_by_rarity)
            for word in set(words[: prefix_lengths[target]].tolist())
        ]
        return cls(passages, RunIndex.of(probes, 1), min_matches, min_probe_hits, spans)

    def find(self, words: np.ndarray) -> Iterator[Hits]:
        # Space the sort keys so that no span can cover hits from different targets.
        key_stride = len(words) + int(self.spans.max())
        for positions, targets in self.rare_words.find(
            words, overlap=int(self.spans.max())
        ):
            keys = np.sort(targets * key_stride + positions)
            targets = keys // key_stride
            padded_keys = np.append(
                keys, [len(self.spans) * key_stride] * _NUM_PROBE_WORDS
            )
            slack = self.spans[targets] - (
                padded_keys[np.arange(len(keys)) + self.witnesses[targets] - 1]
                - keys
                + 1
            )
            candidates = np.flatnonzero(slack >= 0)
            positions = keys[candidates] % key_stride
            targets = targets[candidates]
            lcs_bounds = self.passages.bounds(
                words,
                positions - slack[candidates],
                positions + self.spans[targets],
                targets,
            )
            meets_threshold = lcs_bounds >= self.needed[targets]
            yield positions[meets_threshold], targets[meets_threshold]


@dataclass(frozen=True)
class AnswerIndex:
    """Finds answer prefixes (``openings``) with ``needed`` words of their passage in order within ``reaches`` words."""

    passages: Subsequences
    openings: RunIndex
    needed: np.ndarray
    reaches: np.ndarray

    def find(self, words: np.ndarray) -> Iterator[Hits]:
        for positions, targets in self.openings.find(words):
            radius = self.reaches[targets]
            meets_threshold = (
                self.passages.bounds(
                    words, positions - radius, positions + radius, targets
                )
                >= self.needed[targets]
            )
            yield positions[meets_threshold], targets[meets_threshold]


def _hash_ngrams(words: np.ndarray, length: int) -> np.ndarray:
    hashes = words[: max(len(words) - length + 1, 0)].copy()
    for shift in range(1, length):
        hashes *= _HASH_MULTIPLIER
        hashes += words[shift : shift + len(hashes)]
    return hashes
