import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spreadscan.llm import queries
from spreadscan.llm.token_counts import TokenCounter, count_tokens, load_counter
from spreadscan.llm.vocabulary import (
    BYTE_BPE,
    WORD_BPE,
    read_tokenizer_json,
    token_to_bytes,
    get_tokenizer_path,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    reference_token_ids,
    generate_text,
    read_sample_rows,
    tricky_texts,
)
from tests.support import assert_same_rows

PATH = get_tokenizer_path(WORD_BPE)
TOKENIZER_DEFINITION = read_tokenizer_json(PATH)


def assert_counts_match_reference(texts, chunk_bytes=127, counter=None):
    counts = (counter or load_counter(TOKENIZER_DEFINITION)).count(texts, chunk_bytes)
    assert dict(zip(texts, counts.tolist())) == {
        text: len(reference_token_ids(WORD_BPE, text)) for text in texts
    }


@settings(max_examples=600)
@given(st.lists(tricky_texts, min_size=1, max_size=6), st.sampled_from([2, 7, 31]))
def test_chunked_counts_match_reference_tokenizer(texts, chunk_bytes):
    assert_counts_match_reference(texts, chunk_bytes)


def test_counts_words_spanning_thousands_of_chunks():
    assert_counts_match_reference(
        ["b" + "a" * 200_000, "x" + "ha" * 50_000, "?" + "!" * 9999, "🙂" * 5000]
    )
    assert_counts_match_reference(
        ["".join(generate_text(1, 20_000).split()).replace(".", "").replace(",", "")]
    )


def test_counts_concatenated_vocabulary_tokens():
    tokens = list(json.loads(TOKENIZER_DEFINITION)["model"]["vocab"])[::5]
    decoded_tokens = [
        token_to_bytes(token.removesuffix("</w>")).decode(errors="ignore")
        for token in tokens
    ]
    assert_counts_match_reference(
        ["".join(decoded_tokens[i : i + 3]) for i in range(0, len(decoded_tokens), 3)]
    )


def test_counts_all_characters_in_first_two_unicode_planes():
    code_points = [
        code_point for code_point in range(0x20000) if not 0xD800 <= code_point < 0xE000
    ]
    assert_counts_match_reference(
        [
            "a".join(map(chr, code_points[i : i + 4]))
            for i in range(0, len(code_points), 4)
        ],
        23,
    )


def test_state_cache_eviction_does_not_change_counts():
    counter = TokenCounter(TOKENIZER_DEFINITION, max_states=10)
    for seed in range(3):
        assert_counts_match_reference([generate_text(seed, 200)], counter=counter)


def test_handles_edge_case_rows(spark):
    counts_df = count_tokens(
        documents(spark, EDGE_CASE_ROWS, "N_TOKENS computed"), PATH
    )
    expected = [
        (
            doc_id,
            len((text or "").encode()),
            len(reference_token_ids(WORD_BPE, text)),
            "own",
        )
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert_same_rows(
        counts_df.select("doc_id", "n_bytes", "n_tokens", "computed"), expected
    )
    assert count_tokens(documents(spark, []), PATH).collect() == []


def test_rejects_unsupported_tokenizer(spark):
    with pytest.raises(ValueError, match="word ends"):
        count_tokens(documents(spark, []), get_tokenizer_path(BYTE_BPE))


def test_query_matches_reference_counts_on_sample_data(spark, data_root):
    def build_expected_row(row):
        n_tokens = len(reference_token_ids(WORD_BPE, row["text"]))
        return (
            row["doc_id"],
            len((row["text"] or "").encode()),
            n_tokens,
            n_tokens > 2048,
        )

    assert_same_rows(
        queries.token_counts(spark, str(data_root / "sf0.01")),
        map(build_expected_row, read_sample_rows(data_root)),
    )
