import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from spreadscan.llm.latent_index import Passages
from spreadscan.llm.tables import CORPUS_TABLES, read_corpus_table
from spreadscan.llm.vocabulary import BYTE_BPE
from spreadscan.llm.words import Words
from spreadscan.workspace import materialize
from tests.llm.support import documents, reference_token_ids, generate_text
from tests.support import arrow_table, assert_same_rows, collect_sorted_rows

BENCHMARK_ITEM = generate_text(1000, 30)
CLEAN_DOCS = [
    (1, generate_text(1, 3000)),
    (2, generate_text(2, 100)),
    (3, generate_text(3, 150_000)),
    (None, generate_text(4, 100)),
]
# The password is a dummy value, not a real credential.
WITH_SECRET, REDACTED = (
    (5, f"{generate_text(5, 50)} password={value} end")
    for value in ("madeup123", "[SECRET]")
)
REMOVED_DOCS_BY_STAGE = {
    "quality_rules": [
        (10, None),
        (11, ""),
        (12, "spam " * 99),
        (0, generate_text(1, 3000).upper()),
    ],
    "simhash_near_dedup": [
        (20, f"{generate_text(1, 3000)} more"),
        (21, generate_text(2, 100)),
        CLEAN_DOCS[1],
    ],
    "benchmark_decontamination": [
        (30, f"{generate_text(30, 200)} {BENCHMARK_ITEM} {generate_text(31, 200)}")
    ],
}


def write_corpus(corpus_dir, rows, benchmark_rows):
    doc_rows = [
        (doc_id, text, None, "web", text and len(text) or None) for doc_id, text in rows
    ]
    for table_name, table_rows in {
        "documents": doc_rows,
        "benchmark": benchmark_rows,
    }.items():
        pq.write_table(
            arrow_table(CORPUS_TABLES[table_name], table_rows),
            corpus_dir / f"{table_name}.parquet",
        )


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    rows = [
        *CLEAN_DOCS,
        WITH_SECRET,
        *(
            row
            for removed_rows in REMOVED_DOCS_BY_STAGE.values()
            for row in removed_rows
        ),
    ]
    write_corpus(tmp_path, rows, [(1, BENCHMARK_ITEM)])
    docs_df = source_df = read_corpus_table(spark, str(tmp_path), "documents")
    *cleaning_stages, (_, tokenize) = corpus_pipeline.STAGES
    for name, stage in cleaning_stages:
        docs_df = materialize(stage(spark, docs_df, str(tmp_path)), name)
        for row in REMOVED_DOCS_BY_STAGE.get(name, ()):
            rows.remove(row)
        assert docs_df.dtypes == source_df.dtypes
        assert_same_rows(
            docs_df.select("doc_id", "text"),
            rows if name in REMOVED_DOCS_BY_STAGE else [*CLEAN_DOCS, REDACTED],
        )
    assert all(
        len(text) == n_chars
        for text, n_chars in collect_sorted_rows(docs_df, "text", "n_chars")
    )

    tokenized_df = tokenize(spark, docs_df, str(tmp_path)).select(
        "doc_id", "token_ids", "lossless"
    )
    expected = [
        (doc_id, np.array(reference_token_ids(BYTE_BPE, text), "<u4").tobytes(), True)
        for doc_id, text in (*CLEAN_DOCS, REDACTED)
    ]
    assert_same_rows(tokenized_df, expected)


def test_decontamination_index_fit_includes_single_long_document(
    spark, tmp_path, fitted_indexes
):
    write_corpus(tmp_path, [], [(1, BENCHMARK_ITEM)])
    rows = [
        (n, BENCHMARK_ITEM if n % 50 == 0 else generate_text(2000 + n, 40))
        for n in range(600)
    ] + [(600, "left right " * 20_000)]
    clean_df = corpus_pipeline.decontaminate(
        spark, documents(spark, rows), str(tmp_path)
    )
    assert_same_rows(clean_df, [row for row in rows if row[1] != BENCHMARK_ITEM])

    # Two words that always co-occur form one latent dimension, with a squared loading of 0.5 each.
    (index,) = fitted_indexes
    terms = Passages.of(Words.of(pa.array(["left right"])).by_text, 2).lines.values[0]
    vectors = index.term_vectors[index.columns[terms]] / index.weights[terms, None]
    assert np.allclose(vectors @ vectors.T, 0.5, atol=0.01)


def test_empty_corpus_returns_empty_result(spark, tmp_path):
    write_corpus(tmp_path, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
