"""Split texts into lowercase words without punctuation and hash them, avoiding a Python object per word."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from spreadscan.llm.ragged import Ragged

_NON_ASCII_PUNCTUATION = r"[^\x00-\x7f\pL\pN\pM]"
# Scripts that are written without spaces; each of their characters counts as a word.
_UNSPACED_SCRIPTS = r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}]"
_IS_WORD_BYTE = bytes(byte >= 0x80 or chr(byte).isalnum() for byte in range(256))

_PREFIX_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
# The multipliers of the SplitMix64 generator.
_HASH_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mixed(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit hash mix, so that the high bits can be used as bucket indices."""
    values = values * _HASH_MULTIPLIERS[0]
    return (values ^ values >> 29) * _HASH_MULTIPLIERS[1]


def buckets(hashes: np.ndarray, bits: int) -> np.ndarray:
    return (hashes >> (64 - bits)).astype(np.int32)


@dataclass(frozen=True)
class Words:
    """Hashed words for a batch of texts. The words of text ``i`` are at ``offsets[i]:offsets[i + 1]``.

    A hash covers a word's length and its first, middle and last eight bytes.
    """

    hashes: np.ndarray
    heads: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        normalized = pc.utf8_lower(texts.cast(pa.string()))
        if pc.any(
            pc.match_substring_regex(
                normalized, f"{_NON_ASCII_PUNCTUATION}|{_UNSPACED_SCRIPTS}"
            )
        ).as_py():
            normalized = pc.replace_substring_regex(
                normalized, _NON_ASCII_PUNCTUATION, " "
            )
            normalized = pc.replace_substring_regex(
                normalized, _UNSPACED_SCRIPTS, r" \0 "
            )
        data = Ragged.from_arrow(pc.binary_join_element_wise(normalized, "", " "))
        padded = data.values.tobytes() + b" " * 8
        boundaries = np.flatnonzero(
            np.diff(np.frombuffer(padded.translate(_IS_WORD_BYTE), bool), prepend=False)
        )
        starts = boundaries[::2]
        lengths = boundaries[1::2] - boundaries[::2]

        uint64_view = np.ndarray(len(data.values), "<u8", padded, strides=(1,))
        heads = uint64_view[starts] & _PREFIX_MASKS[np.minimum(lengths, 8)]
        hashes = mixed(heads)
        long_indices = np.flatnonzero(lengths > 8)
        start = starts[long_indices]
        tail_length = lengths[long_indices] - 8
        for part in (
            tail_length.astype(np.uint64),
            uint64_view[start + tail_length // 2],
            uint64_view[start + tail_length],
        ):
            hashes[long_indices] = mixed(hashes[long_indices] ^ part)
        return cls(hashes, heads, np.searchsorted(starts, data.offsets))

    @property
    def by_text(self) -> Ragged:
        return Ragged(self.hashes, self.offsets)

    def prefixes(self, length: int) -> np.ndarray:
        """Hash each word's first ``length`` bytes (at most seven). Hashes for different lengths never collide."""
        return mixed(self.heads & _PREFIX_MASKS[length] | np.uint64(length << 56))
