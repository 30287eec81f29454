"""Load ``tokenizers`` JSON files and convert between bytes and their byte-level BPE representation."""

import codecs
import os
from pathlib import Path

from tokenizers import Tokenizer

BYTE_BPE = "byte_bpe_50k.json"
WORD_BPE = "word_bpe_49k.json"

MAX_DEFINITION_BYTES = 64 << 20

# Byte-level vocabularies map these bytes to the same code point, and the others to U+0100, U+0101 and so on.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CHAR_TO_BYTE = {chr(byte): byte for byte in _PRINTABLE} | {
    chr(0x100 + index): byte
    for index, byte in enumerate(sorted(set(range(256)).difference(_PRINTABLE)))
}
BYTE_CHARACTERS = "".join(sorted(_CHAR_TO_BYTE, key=_CHAR_TO_BYTE.get))


def get_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return str(Path(directory or os.environ["TOKENIZER_DIR"], name))


def read_tokenizer_json(path: str) -> str:
    """Read a tokenizer's JSON definition, raising ``ValueError`` if it is too large to broadcast."""
    if Path(path).stat().st_size > MAX_DEFINITION_BYTES:
        raise ValueError(f"{path} is larger than {MAX_DEFINITION_BYTES} bytes")
    return Path(path).read_text(encoding="utf-8")


def load_tokenizer(tokenizer_json: str) -> Tokenizer:
    """Load a tokenizer without truncation or padding. Parallelism defaults to off, as each task has one core."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def token_to_bytes(token: str) -> bytes:
    """Convert a byte-level BPE token to its raw bytes."""
    return bytes(map(_CHAR_TO_BYTE.__getitem__, token))


def spelled_bytes(data: bytes) -> str:
    """Convert raw bytes to their byte-level BPE string representation."""
    return codecs.charmap_decode(data, "strict", BYTE_CHARACTERS)[0]
