"""Count tokens without materializing them, using a tokenizer compiled into a finite-state transducer.

Texts are split into fixed-width chunks that are processed in parallel. Each chunk becomes a transition map
from its entry state to its exit state and emitted token count. A parallel scan then composes the maps of
each text (Mytkowicz, Musuvathi and Schulte, "Data-parallel finite-state machines", 2014).
"""

import json
import re
import unicodedata
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from spreadscan.llm.batches import sanitize_text, with_computed_columns
from spreadscan.llm.ragged import prefix_sums
from spreadscan.llm.transducer import (
    CONTRACTIONS,
    FIRST_LEAD,
    LEADS,
    LETTER,
    NUMBER,
    OTHER,
    SPACE,
    START,
    CountingTransducer,
)
from spreadscan.llm.vocabulary import (
    BYTE_CHARACTERS,
    load_tokenizer,
    read_tokenizer_json,
)

# Prime, so that the chunks of a periodic text begin at every phase of its period.
CHUNK_BYTES = 127
_MAX_STATES = 80_000

# The normalization and pre-tokenization steps that the transducer supports, in tokenizer JSON format.
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PATTERN = "|".join([*CONTRACTIONS, r"[\p{L}]+", r"[\p{N}]", r"[^\s\p{L}\p{N}]+"])
_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``n_bytes`` and ``n_tokens``, matching the ``tokenizers`` library with ``add_special_tokens=False``.

    The file must define a lowercasing byte-level BPE with an end-of-word suffix. A special token that occurs
    in a text counts as one token. Null, empty and blank texts have zero tokens, and long texts are never
    truncated. Duplicate rows are preserved, existing columns with the same names are overwritten, and empty
    input gives empty output. Runs in a single scan with no shuffle.
    """
    definition = read_tokenizer_json(tokenizer_path)
    _validate_tokenizer_config(json.loads(definition))
    broadcast_definition = docs.sparkSession.sparkContext.broadcast(definition)

    def count_batch(texts: pa.Array) -> dict:
        return {
            "n_bytes": pc.binary_length(texts),
            "n_tokens": load_counter(broadcast_definition.value).count(
                texts.to_pylist()
            ),
        }

    return with_computed_columns(
        docs, sanitize_text(), count_batch, "n_bytes long, n_tokens long"
    )


def _parse_merges(model: dict) -> list[list[str]]:
    return [
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    ]


def _validate_tokenizer_config(config: dict) -> None:
    model = config["model"]
    word_suffix = config["model"].get("end_of_word_suffix")
    unsupported_options = ("single_word", "lstrip", "rstrip", "normalized")
    if (
        not word_suffix
        or (config["normalizer"] or {}).get("normalizers") != _NORMALIZERS
        or (config["pre_tokenizer"] or {}).get("pretokenizers") != _PRE_TOKENIZERS
        or any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
        )
        or any(
            token[option]
            for token in config["added_tokens"]
            for option in unsupported_options
        )
    ):
        raise ValueError(
            "only a lower-casing byte-level BPE with word ends can be compiled"
        )
    known_tokens = {
        character + suffix
        for character in BYTE_CHARACTERS
        for suffix in ("", word_suffix)
    }
    for left, right in _parse_merges(model):
        if (
            left not in known_tokens
            or right not in known_tokens
            or left + right in known_tokens
        ):
            raise ValueError(
                f"the merge of {left!r} and {right!r} does not make a new token from earlier ones"
            )
        known_tokens.add(left + right)
    if not known_tokens <= model["vocab"].keys():
        raise ValueError(
            "the vocabulary must hold every byte, with and without the word end"
        )


@lru_cache(maxsize=1)
def load_counter(definition: str) -> "TokenCounter":
    """Return a counter cached per process, so that all tasks on a Python worker reuse its compiled states."""
    return TokenCounter(definition)


class TokenCounter:
    """Preprocesses texts and runs the transducer. Uses ``tokenizers`` only for Unicode handling, never to tokenize."""

    def __init__(self, definition: str, max_states: int = _MAX_STATES):
        config = json.loads(definition)
        tokenizer = load_tokenizer(definition)
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        self._machine = CountingTransducer(
            _parse_merges(config["model"]), config["model"]["end_of_word_suffix"]
        )
        self._max_states = max_states
        special_tokens = sorted(
            (token["content"] for token in config["added_tokens"]),
            key=len,
            reverse=True,
        )
        self._special = re.compile("|".join(map(re.escape, special_tokens)) or "(?!)")
        self._kinds = np.full(0x110000, -1, np.int8)

    def count(self, texts: list[str], chunk_bytes: int = CHUNK_BYTES) -> np.ndarray:
        if self._machine.size > self._max_states:
            self._machine.forget()
        plain_texts, special_counts = zip(
            *(self._special.subn(" ", text) for text in texts)
        )
        normalized = [self._normalize(text).encode() for text in plain_texts]
        # Pad each text's last chunk with spaces; at least one is needed to terminate the last word.
        chunks_per_text = np.array(
            [len(text) // chunk_bytes + 1 for text in normalized]
        )
        data = b"".join(
            map(bytes.ljust, normalized, (chunks_per_text * chunk_bytes).tolist())
        )
        return np.array(special_counts) + _run_transducer(
            self._machine, self._symbols(data).reshape(-1, chunk_bytes), chunks_per_text
        )

    def _normalize(self, text: str) -> str:
        """Normalize a text, using ``str.lower`` as a fast path where it is equivalent to the library normalizer.

        The two can differ on a final sigma or on characters missing from Python's Unicode database.
        """
        has_only_known_chars = (
            text.isascii() or text.replace("\n", "").replace("\t", "").isprintable()
        )
        if (
            has_only_known_chars
            and "Σ" not in text
            and unicodedata.is_normalized("NFC", text)
        ):
            return text.lower()
        return self._normalizer.normalize_str(text)

    def _symbols(self, data: bytes) -> np.ndarray:
        raw = np.frombuffer(data, np.uint8)
        code_points = np.frombuffer(
            raw[raw >= 0x80].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        for code_point in np.unique(code_points[self._kinds[code_points] < 0]).tolist():
            self._kinds[code_point] = self._kind(chr(code_point))
        symbols = raw.astype(np.int16)
        symbols[raw >= FIRST_LEAD] += LEADS * self._kinds[code_points].astype(np.int16)
        return symbols

    def _kind(self, character: str) -> int:
        splits_when_doubled, splits_after_letter = (
            len(self._splitter.pre_tokenize_str(prefix + character))
            for prefix in (character, "a")
        )
        return {0: SPACE, 2: NUMBER}.get(
            splits_when_doubled, LETTER if splits_after_letter == 1 else OTHER
        )


def _run_transducer(
    transducer: CountingTransducer, chunks: np.ndarray, chunks_per_text: np.ndarray
) -> np.ndarray:
    """Return each text's token count, as if its chunks were processed sequentially."""
    chunk_offsets = prefix_sums(chunks_per_text)
    is_last = np.zeros(len(chunks), bool)
    is_last[chunk_offsets[1:] - 1] = True

    # A chunk's transition map covers the start state and every exit state of the previous chunk's map.
    # Map entries are encoded as ``chunk << 32 | state``; -1 marks the end of a text.
    entries = np.array([-1])
    targets = np.array([-1])
    counts = np.array([0])
    frontier = np.arange(len(chunks)) << 32 | START
    while len(frontier):
        chunk_indices = frontier >> 32
        states, emitted = transducer.run(chunks[chunk_indices], frontier & 0xFFFFFFFF)
        next_entries = np.where(
            is_last[chunk_indices], -1, (chunk_indices + 1) << 32 | states
        )
        entries, targets, counts = map(
            np.append, (entries, targets, counts), (frontier, next_entries, emitted)
        )
        frontier = np.setdiff1d(next_entries, entries)

    # Pointer jumping: each step composes every map with its successor, doubling the number of chunks it covers.
    order = np.argsort(entries)
    entries, counts = entries[order], counts[order]
    successors = np.searchsorted(entries, targets[order])
    while successors.any():
        counts = counts + counts[successors]
        successors = successors[successors]
    return counts[np.searchsorted(entries, chunk_offsets[:-1] << 32 | START)]
