import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException

from spreadscan.llm import queries
from spreadscan.llm.grammar import compress
from spreadscan.llm.token_store import (
    read_shards,
    read_token_range,
    read_token_store,
    write_token_store,
)
from spreadscan.llm.vocabulary import BYTE_BPE, get_tokenizer_path
from spreadscan.session import temporary_settings
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    reference_token_ids,
    generate_text,
    read_sample_rows,
)
from tests.support import assert_same_rows, collect_sorted_rows

PATH = get_tokenizer_path(BYTE_BPE)
END = 50_256


def stream(text, eos_token_id=END):
    return np.array([*reference_token_ids(BYTE_BPE, text), eos_token_id], "<u4")


@settings(max_examples=500)
@given(
    st.lists(
        st.tuples(st.lists(st.integers(0, 3), max_size=4), st.integers(1, 12)),
        max_size=12,
    ),
    st.data(),
)
def test_grammar_decodes_any_range_losslessly(runs, data):
    token_ids = np.array(
        [value * 30_000 for pattern, repeats in runs for value in pattern * repeats],
        "<u4",
    )
    grammar = compress(token_ids, min_count=2)
    start, stop = (data.draw(st.integers(0, len(token_ids) + 2)) for _ in range(2))
    assert grammar.decode().tolist() == token_ids.tolist()
    assert grammar.decode(start, stop).tolist() == token_ids[start:stop].tolist()


def test_compress_replaces_most_frequent_pair_and_nests_rules():
    grammar = compress(np.array([7, 8, 9, 7, 8, 9, 7, 8], "<u4"), min_count=2)
    assert grammar.terminals.tolist() == [7, 8, 9]
    assert grammar.rules[0].tolist() == [0, 1] and 3 in grammar.rules[1]
    assert grammar.expansions.tolist() == [2, 3] and len(grammar.sequence) == 3


@pytest.mark.parametrize("period", [[5], [5, 6], list(range(100))])
def test_periodic_input_compresses_to_small_grammar(period):
    token_ids = np.tile(np.array(period, "<u4"), 100_000 // len(period))
    grammar = compress(token_ids)
    assert (
        len(grammar.sequence) + len(grammar.rules) < 300
        and (grammar.decode() == token_ids).all()
    )


def test_symbol_dtype_widens_beyond_16_bits():
    token_ids = np.tile(np.random.default_rng(0).permutation(60_000).astype("<u4"), 6)
    grammar = compress(token_ids)
    assert grammar.sequence.itemsize == 4 and (grammar.decode() == token_ids).all()


def test_edge_case_rows_round_trip_in_order_across_shards(spark, output):
    rows = [*EDGE_CASE_ROWS, *[(1000 - n, generate_text(n, 100)) for n in range(60)]]
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_token_store(
            documents(spark, rows, "tie part start"),
            output,
            PATH,
            END,
            shard_text_bytes=2000,
        )
    partition_ids = collect_sorted_rows(read_shards(spark, output), "part")
    assert len(partition_ids) > len(set(partition_ids)) > 1

    stored_rows = collect_sorted_rows(
        read_token_store(spark, output), "start", "n_tokens", "doc_id", "token_ids"
    )
    starts, token_counts, doc_ids, token_buffers = zip(*stored_rows)
    assert list(starts) == [0, *np.cumsum(token_counts)[:-1]]
    assert list(doc_ids) == [
        *sorted(doc_id for doc_id, _ in rows if doc_id is not None),
        None,
        None,
    ]
    assert sorted(zip(map(str, doc_ids), token_buffers)) == sorted(
        (str(doc_id), stream(text).tobytes()) for doc_id, text in rows
    )

    stream_bytes = b"".join(token_buffers)
    for start, stop in [
        (0, 5),
        (starts[-30] + 7, starts[-5] + 3),
        (90, 90),
        (len(stream_bytes) // 4 - 3, len(stream_bytes)),
    ]:
        chunks = collect_sorted_rows(read_token_range(spark, output, start, stop))
        assert (
            b"".join(chunk for _, chunk in chunks) == stream_bytes[4 * start : 4 * stop]
        )


def test_empty_store_is_readable_and_not_overwritten(spark, output):
    write_token_store(documents(spark, []), output, PATH, END)
    assert (
        read_token_store(spark, output).collect()
        == read_token_range(spark, output, 0, 9).collect()
        == []
    )
    with pytest.raises(AnalysisException, match="exists"):
        write_token_store(documents(spark, [(1, "text")]), output, PATH, END)


def test_query_round_trips_sample_data(spark, data_root):
    expected, start = [], 0
    for row in sorted(read_sample_rows(data_root), key=lambda row: row["doc_id"]):
        token_ids = stream(row["text"], 2)
        expected.append((row["doc_id"], start, len(token_ids), zlib.crc32(token_ids)))
        start += len(token_ids)
    assert_same_rows(
        queries.token_store_round_trip(spark, str(data_root / "sf0.01")), expected
    )
