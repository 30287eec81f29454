"""A byte-level BPE tokenizer for executors that caches the ``tokenizers`` library's encoding of each distinct word."""

import json
from collections.abc import Iterable
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from spreadscan.llm.ragged import Ragged, prefix_sums
from spreadscan.llm.vocabulary import (
    BYTE_CHARACTERS,
    load_tokenizer,
    read_tokenizer_json,
    spelled_bytes,
    token_to_bytes,
)

TOKEN_ID_DTYPE = np.dtype("<u4")

_CACHE_BYTES = 32 << 20
_WORDS_PER_CALL = 32

_WHITESPACE_BYTES = b" \t\n\r"
_PUNCTUATION_BYTES = b",."
_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])
# The UTF-8 lead byte of every whitespace character.
_WHITESPACE_LEAD_BYTES = bytes(range(0x21)) + b"\xc2\xe1\xe2\xe3"
# A space followed by Latin, Greek or Cyrillic letters: a single pre-token in any Unicode version.
_PLAIN_WORD_PATTERN = r"^ [^\PL\x{0500}-\x{10FFFF}]+$"
_INVALID_UTF8_BYTE = b"\xff"


def broadcast_byte_bpe(spark: SparkSession, path: str) -> Broadcast:
    """Validate that ``path`` is a plain byte-level BPE and broadcast its definition for ``load_byte_bpe``."""
    definition = read_tokenizer_json(path)
    config = json.loads(definition)
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported = [
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or config["normalizer"],
        pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True),
        *[
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        ],
        *[
            token[option]
            for token in config["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip")
        ],
        *[any(map(str.isspace, token["content"])) for token in config["added_tokens"]],
        any(character not in model["vocab"] for character in BYTE_CHARACTERS),
        any(
            spelled_bytes(_INVALID_UTF8_BYTE) in "".join(merge)
            for merge in model.get("merges", ())
        ),
    ]
    if any(unsupported):
        raise ValueError(
            f"{path} is not a byte-level BPE that leaves its input unchanged"
        )
    return spark.sparkContext.broadcast(definition)


@lru_cache(maxsize=1)
def load_byte_bpe(definition: str) -> "ByteBpe":
    """Return the per-process tokenizer, so that all tasks on a Python worker share its word cache."""
    return ByteBpe(definition)


class ByteBpe:
    """Encodes and decodes batches of texts. The word cache is bounded in size and never affects the results."""

    def __init__(self, definition: str, memo_bytes: int = _CACHE_BYTES):
        self._tokenizer = load_tokenizer(definition)
        self._merger = Tokenizer(self._tokenizer.model)
        added_tokens = self._tokenizer.get_added_tokens_decoder()
        bytes_by_id = {
            token_id: (
                token.encode() if token_id in added_tokens else token_to_bytes(token)
            )
            for token, token_id in self._tokenizer.get_vocab().items()
        }
        # The trailing empty entry is a sentinel for out-of-vocabulary ids.
        self._tokens = Ragged.from_arrow(
            pa.array(
                [
                    bytes_by_id.get(token_id, b"")
                    for token_id in range(max(bytes_by_id) + 2)
                ]
            )
        )
        self.token_lengths = self._tokens.lengths.astype(np.int32)

        self._is_blank = np.isin(np.arange(256), list(_WHITESPACE_BYTES))
        special_tokens = [token.content.encode() for token in added_tokens.values()]
        self._is_ordinary = ~np.isin(
            np.arange(256),
            [*_WHITESPACE_LEAD_BYTES, *(token[0] for token in special_tokens)],
        )
        self._is_stop = np.isin(
            np.arange(256), list(set(_PUNCTUATION_BYTES).difference(*special_tokens))
        )

        self._memo_bytes = memo_bytes
        self._words = self._word_ids = pa.array([], pa.large_binary())
        self._uses = np.zeros(0, np.int32)

    def word_edges(self, texts: Ragged) -> np.ndarray:
        """Return the byte offsets where texts can be split without changing tokenization, including text boundaries.

        The library always starts a new pre-token at whitespace followed by a character that is neither whitespace
        nor the start of a special token, and at a comma or period after a letter.
        """
        data = texts.values
        is_boundary = np.zeros(len(texts.values) + 1, bool)
        candidates = np.flatnonzero(
            data[:-1] <= max(_WHITESPACE_BYTES + _PUNCTUATION_BYTES)
        )
        punct_positions = candidates[self._is_stop[data[candidates]]]
        is_boundary[punct_positions[_IS_LETTER[data[punct_positions - 1]]]] = True
        is_boundary[self._word_starts(data, candidates)] = True
        is_boundary[texts.offsets - 1] = False
        is_boundary[texts.offsets] = True
        return np.flatnonzero(is_boundary)

    def encode(self, texts: Ragged) -> Ragged:
        """Encode UTF-8 texts to token ids, matching the library's output with ``add_special_tokens=False``."""
        boundaries = self.word_edges(texts)
        words = Ragged(texts.values, boundaries).to_arrow().dictionary_encode()
        ids = Ragged.from_arrow(
            self._recall(words.dictionary).take(words.indices), TOKEN_ID_DTYPE
        )
        return Ragged(
            ids.values, ids.offsets[np.searchsorted(boundaries, texts.offsets)]
        )

    def decode(self, ids: Ragged) -> list[str]:
        """Decode token id sequences to text, including special tokens. Unknown ids are skipped."""
        token_bytes = self._tokens.take(np.minimum(ids.values, self._tokens.size - 1))
        texts = Ragged(token_bytes.values, token_bytes.offsets[ids.offsets])
        return [text.decode(errors="replace") for text in texts.to_arrow().to_pylist()]

    def _word_starts(self, data: np.ndarray, positions: np.ndarray) -> np.ndarray:
        return positions[
            self._is_blank[data[positions]] & self._is_ordinary[data[1:][positions]]
        ]

    def _recall(self, words: pa.Array) -> pa.Array:
        """Return packed token ids for distinct words. A full cache evicts its least frequently used half."""
        word_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        hits = np.flatnonzero(word_indices >= 0)
        self._uses[hits] += 1
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices[hits]] = hits

        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        if len(misses):
            new_words = words.take(misses)
            self._word_ids = pa.concat_arrays(
                [self._word_ids, self._encode_new(new_words)]
            )
            self._words = pa.concat_arrays([self._words, new_words])
            self._uses = np.concatenate([self._uses, np.zeros(len(misses), np.int32)])
        packed_ids = self._word_ids.take(cache_indices)

        while (
            len(self._words)
            and self._words.nbytes + self._word_ids.nbytes > self._memo_bytes
        ):
            keep_indices = np.argsort(-self._uses, kind="stable")[
                : len(self._uses) // 2
            ]
            self._words, self._word_ids = self._words.take(
                keep_indices
            ), self._word_ids.take(keep_indices)
            self._uses = self._uses[keep_indices] // 2
        return packed_ids

    def _encode_new(self, words: pa.Array) -> pa.Array:
        is_plain = pc.match_substring_regex(
            words.cast(pa.large_string()), _PLAIN_WORD_PATTERN
        )
        plain_words = words.filter(is_plain)
        other_words = Ragged.from_arrow(words.filter(pc.invert(is_plain)))
        encoded = pa.concat_arrays(
            [
                self._split_and_merge(other_words).to_arrow(),
                self._merge(plain_words).to_arrow(),
            ]
        )
        return encoded.take(pc.sort_indices(pc.sort_indices(is_plain)))

    def _merge(self, words: pa.Array) -> Ragged:
        """Encode plain words without the pre-tokenizer, which takes half the library's runtime.

        Words are delimited by a byte that appears in no merge rule.
        """
        delimited = Ragged.from_arrow(
            pc.binary_replace_slice(words, 0, 0, _INVALID_UTF8_BYTE)
        )
        batches = Ragged(
            delimited.values,
            np.append(delimited.offsets[:-1:_WORDS_PER_CALL], len(delimited.values)),
        )
        ids = _encode_to_ids(
            self._merger, map(spelled_bytes, batches.to_arrow().to_pylist())
        )
        delimiter_indices = np.flatnonzero(
            ids == self._merger.token_to_id(spelled_bytes(_INVALID_UTF8_BYTE))
        )
        return Ragged(
            np.delete(ids, delimiter_indices),
            np.append(delimiter_indices, len(ids))
            - np.arange(len(delimiter_indices) + 1),
        )

    def _split_and_merge(self, words: Ragged) -> Ragged:
        """Encode words in batches where that doesn't change tokenization, then recover boundaries from token lengths."""
        starts = words.offsets[:-1]
        can_concat = np.zeros(len(words.values) + 1, bool)
        can_concat[self._word_starts(words.values, starts[words.lengths > 1])] = True
        can_concat[starts[::_WORDS_PER_CALL]] = False
        batches = Ragged(words.values, words.offsets[~can_concat[words.offsets]])
        ids = _encode_to_ids(
            self._tokenizer, map(bytes.decode, batches.to_arrow().to_pylist())
        )
        return Ragged(
            ids, np.searchsorted(prefix_sums(self.token_lengths[ids]), words.offsets)
        )


def _encode_to_ids(tokenizer: Tokenizer, texts: Iterable[str]) -> np.ndarray:
    encodings = (
        tokenizer.encode_batch_fast([text], add_special_tokens=False)[0]
        for text in texts
    )
    return np.fromiter(
        chain.from_iterable(encoding.ids for encoding in encodings), TOKEN_ID_DTYPE
    )
