"""Small edge-case corpora and tokenizer stress-test inputs. All of them are synthetic."""

import random
from collections.abc import Iterable
from functools import cache
from pathlib import Path

import pyarrow.parquet as pq
from hypothesis import strategies as st
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from spreadscan.llm.vocabulary import get_tokenizer_path
from tests.support import frame

_SYLLABLES = "ba ko mi ru te sa lo ne vi du ga po fe zu ri an el or".split()
_TEXT_FRAGMENTS = [
    *(
        "the",
        " the",
        " tokenization",
        "aaaa",
        "a",
        "b",
        "s",
        "t",
        "r",
        "e",
        "v",
        "l",
        "A",
        "S",
        "1",
        "234",
    ),
    *(
        " ",
        "  ",
        "\n",
        "\n\n",
        "\r\n",
        "\t",
        "\x0b",
        "\x1c",
        "\x00",
        "\x85",
        "\xa0",
        "\u2028",
        "\u3000",
        "\u200b",
    ),
    *(
        "'",
        "'s",
        "'re",
        "'ll",
        ".",
        "...",
        "!",
        "-",
        "<",
        "|>",
        "</w>",
        "<|endoftext|>",
        "<|startoftext|>",
    ),
    *("é", "e\u0301", "à", "ß", "İ", "Σ", "ς", "ж", "中", "文"),
    *("한", "\u1112\u1161", "²", "٣", "🙂", "\u212a", "\u1c89"),
]

tricky_texts = st.lists(
    st.sampled_from(_TEXT_FRAGMENTS) | st.text(max_size=2), max_size=40
).map("".join)


def generate_text(seed: int, num_words: int) -> str:
    """Generate sentences of random pseudo-words. Texts from different seeds have no passages in common."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]
    return " ".join(
        word + rng.choices(["", ",", ".", ".\n"], [30, 2, 2, 1])[0] for word in words
    )


# Nulls, blanks, a very long text, the same text under two IDs, a duplicate row and an ID with two different texts.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \n\t "),
    (4, generate_text(4, 250_000)),
    (5, generate_text(5, 80)),
    (6, generate_text(5, 80)),
    (7, generate_text(7, 60)),
    (7, generate_text(7, 60)),
    (7, generate_text(8, 60)),
    (None, generate_text(9, 50)),
    (None, None),
    (-3, "Ünïcödé 中文 🙂 it's <|endoftext|> 42\x00"),
]


def documents(
    spark: SparkSession, rows: Iterable[tuple], extra_columns: str = ""
) -> DataFrame:
    """Create a ``(doc_id, text)`` DataFrame, adding the space-separated ``extra_columns`` to test name collisions."""
    return frame(spark, "doc_id long, text string", rows).withColumns(
        dict.fromkeys(extra_columns.split(), lit("own"))
    )


def read_sample_rows(
    data_root: Path, table: str = "documents", scale: str = "sf0.01"
) -> list[dict]:
    return pq.read_table(data_root / scale / f"{table}.parquet").to_pylist()


@cache
def library_tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(get_tokenizer_path(name))


def reference_token_ids(name: str, text: str | None) -> list[int]:
    return library_tokenizer(name).encode(text or "", add_special_tokens=False).ids
