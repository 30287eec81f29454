import hashlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spreadscan.llm import queries
from spreadscan.llm.byte_bpe import ByteBpe, load_byte_bpe
from spreadscan.llm.chunk_reuse import (
    split_content_defined_chunks,
    decode_documents,
    encode_documents,
    retokenize_boundaries,
    find_shared_chunks,
)
from spreadscan.llm.ragged import Ragged
from spreadscan.llm.vocabulary import (
    BYTE_BPE,
    WORD_BPE,
    read_tokenizer_json,
    get_tokenizer_path,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    reference_token_ids,
    library_tokenizer,
    generate_text,
    read_sample_rows,
    tricky_texts,
)
from tests.support import assert_same_rows, frame, collect_sorted_rows

PATH = get_tokenizer_path(BYTE_BPE)
TOKENIZER_DEFINITION = read_tokenizer_json(PATH)


def to_ragged(texts):
    return Ragged.from_arrow(pa.array(texts, pa.string()))


def listed(ids):
    return [ids.at(index).tolist() for index in range(ids.size)]


def pack_reference_ids(text):
    return np.array(reference_token_ids(BYTE_BPE, text), "<u4").tobytes()


@settings(max_examples=500)
@given(st.lists(tricky_texts, max_size=6))
def test_cached_encoding_matches_reference(texts):
    assert listed(load_byte_bpe(TOKENIZER_DEFINITION).encode(to_ragged(texts))) == [
        reference_token_ids(BYTE_BPE, text) for text in texts
    ]


def test_encoding_matches_reference_when_cache_is_full():
    tokenizer = ByteBpe(TOKENIZER_DEFINITION, memo_bytes=2000)
    for text in (generate_text(seed, 300) for seed in range(5)):
        assert listed(tokenizer.encode(to_ragged([text]))) == [
            reference_token_ids(BYTE_BPE, text)
        ]


@settings(max_examples=1000)
@given(st.lists(tricky_texts, min_size=1, max_size=4), st.sampled_from([1, 2, 5, 20]))
def test_retokenized_boundaries_match_full_text_encoding(texts, chunk_bytes):
    tokenizer = load_byte_bpe(TOKENIZER_DEFINITION)
    full_texts = to_ragged(texts)
    chunks = split_content_defined_chunks(full_texts, chunk_bytes)
    ids = retokenize_boundaries(
        tokenizer,
        full_texts,
        tokenizer.encode(chunks).values,
        np.setdiff1d(chunks.offsets, full_texts.offsets),
    )
    assert listed(ids) == [reference_token_ids(BYTE_BPE, text) for text in texts]


@settings(max_examples=300)
@given(st.lists(st.integers(0, 300) | st.integers(50_200, 50_300), max_size=12))
def test_decoding_arbitrary_ids_matches_reference(ids):
    decoded = load_byte_bpe(TOKENIZER_DEFINITION).decode(
        Ragged(np.array(ids, "<u4"), np.array([0, len(ids)]))
    )
    assert decoded == [
        library_tokenizer(BYTE_BPE).decode(ids, skip_special_tokens=False)
    ]


def test_shared_passage_yields_same_chunks_at_any_offset(spark):
    passage = generate_text(0, 2000)
    docs = documents(
        spark,
        [
            (n, generate_text(n, 37 * n) + passage + generate_text(-n, 50))
            for n in (1, 2, 3)
        ],
    ).repartition(3)
    chunks = [
        chunk
        for (chunk,) in collect_sorted_rows(find_shared_chunks(docs))
        if chunk in passage.encode()
    ]
    assert sum(map(len, chunks)) > 0.7 * len(passage)
    assert all(
        n_shared_chunks >= len(chunks)
        for (n_shared_chunks,) in collect_sorted_rows(
            encode_documents(docs, PATH), "n_shared_chunks"
        )
    )


@pytest.mark.parametrize("shared_bytes", [0, 300, 1 << 20])
def test_edge_case_rows_match_reference_for_any_shared_chunk_budget(
    spark, shared_bytes
):
    docs = documents(spark, EDGE_CASE_ROWS, "n_tokens computed")
    encoded = encode_documents(
        docs, PATH, round_trip=True, chunk_bytes=64, shared_bytes=shared_bytes
    )
    expected = [
        (doc_id, ids := pack_reference_ids(text), len(ids) // 4, text or "", "own")
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert_same_rows(
        encoded.select("doc_id", "token_ids", "n_tokens", "decoded", "computed"),
        expected,
    )


def test_decodes_stored_token_ids(spark):
    df = frame(
        spark,
        "token_ids binary",
        [
            (pack_reference_ids("déjà vu<|endoftext|>"),),
            (pack_reference_ids("🙂")[:4],),
            (None,),
        ],
    )
    assert_same_rows(
        decode_documents(df, PATH).select("decoded"),
        [("déjà vu<|endoftext|>",), ("�",), ("",)],
    )


def test_empty_input_returns_no_rows(spark):
    assert encode_documents(documents(spark, []), PATH).collect() == []


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        encode_documents(documents(spark, []), get_tokenizer_path(WORD_BPE))


def test_round_trip_query_hashes_match_reference_ids_and_text(spark, data_root):
    def build_expected_row(row):
        ids = pack_reference_ids(row["text"])
        text = (row["text"] or "").encode()
        return (
            row["doc_id"],
            len(ids) // 4,
            hashlib.sha256(ids).hexdigest(),
            hashlib.sha256(text).hexdigest(),
        )

    result = queries.bpe_round_trip(spark, str(data_root / "sf0.01")).drop(
        "n_shared_chunks"
    )
    assert_same_rows(result, map(build_expected_row, read_sample_rows(data_root)))
