"""Benchmark decontamination tests. The generated benchmark items and contaminated documents are synthetic."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from spreadscan.llm import queries
from spreadscan.llm.decontamination import (
    DecontaminationSettings,
    lcs_length,
    drop_contaminated,
    find_leaks,
    with_contamination,
)
from spreadscan.llm.latent_index import BENCHMARK_STRIDE, TEXT_STRIDE, Passages
from spreadscan.llm.svd import randomized_svd
from spreadscan.llm.words import Words
from tests.llm.support import EDGE_CASE_ROWS, documents, generate_text, read_sample_rows
from tests.support import assert_same_rows, frame, collect_sorted_rows

BENCHMARK_SCHEMA = "item_id long, text string"


def embed_passage(seed, passage):
    return f"{generate_text(10_000 + seed, seed % 90)} {passage} {generate_text(20_000 + seed, seed % 70)}"


def perturb_text(rng, text):
    """Replace every fourth word, delete the middle word and insert two filler words."""
    words = [
        f"other{rng.randrange(999)}" if i % 4 == 1 else word
        for i, word in enumerate(text.split())
    ]
    del words[len(words) // 2]
    for _ in range(2):
        words.insert(rng.randrange(len(words)), "indeed")
    return " ".join(words)


@given(*[st.lists(st.integers(0, 4), max_size=90)] * 2)
def test_bit_parallel_lcs_matches_dynamic_programming(left, right):
    row = [0] * (len(right) + 1)
    for left_word in left:
        prev_row, row = row, [0]
        for i, right_word in enumerate(right):
            row.append(
                prev_row[i] + 1
                if left_word == right_word
                else max(prev_row[i + 1], row[-1])
            )
    assert lcs_length(left, right) == row[-1]


def test_randomized_svd_matches_exact_svd(spark):
    rng = np.random.default_rng(0)
    matrix = rng.normal(0, [9, 7, 5, 3, 2], (600, 5)) @ rng.normal(
        size=(5, 80)
    ) + rng.normal(0, 0.3, (600, 80))
    matrix_df = frame(
        spark,
        "columns array<int>, weights array<float>",
        [([*range(80)], row) for row in matrix.tolist()],
    )
    singular_values, singular_vectors = randomized_svd(
        matrix_df.repartition(4), width=80, rank=5
    )
    exact_svd = np.linalg.svd(matrix)
    assert np.allclose(singular_values, exact_svd.S[:5], rtol=1e-3)
    assert np.allclose(
        np.abs(exact_svd.Vh[:5] @ singular_vectors), np.eye(5), atol=1e-2
    )


@pytest.mark.parametrize("vocabulary, least_share", [(30, 0.99999), (600, 0.97)])
def test_latent_space_is_fitted_on_all_passages(
    spark, fitted_indexes, vocabulary, least_share
):
    rng, rank = random.Random(0), 24

    def generate_topic_text(n_words):
        topic_offset = rng.randrange(vocabulary // 30) * 30
        return " ".join(
            f"word{topic_offset + rng.randrange(30)}" for _ in range(n_words)
        )

    items = [generate_topic_text(40) for _ in range(60)]
    texts = [generate_topic_text(rng.randrange(120)) for _ in range(900)] + [
        "found in one long text " * 20_000
    ]
    docs_df = documents(spark, enumerate(texts)).repartition(3)
    find_leaks(
        docs_df,
        frame(spark, BENCHMARK_SCHEMA, enumerate(items)),
        DecontaminationSettings(rank=rank),
    )
    (index,) = fitted_indexes

    def compute_mean_gram_matrix(input_texts, stride):
        passages = Passages.of(Words.of(pa.array(input_texts)).by_text, stride)
        terms = passages.terms(passages.starts)
        matrix = np.zeros((len(terms), len(index.term_vectors)))
        np.add.at(
            matrix,
            (np.arange(len(terms))[:, None], index.columns[terms]),
            index.weights[terms],
        )
        matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
        return matrix.T @ matrix / len(matrix)

    gram = (
        compute_mean_gram_matrix(items, BENCHMARK_STRIDE)
        + compute_mean_gram_matrix(texts, TEXT_STRIDE)
    )[1:, 1:]
    vectors = index.term_vectors[1:] / index.weights[index.columns > 0, None]
    assert np.allclose(vectors.T @ vectors, np.eye(rank), atol=1e-3)
    assert (
        np.trace(vectors.T @ gram @ vectors) / np.linalg.eigvalsh(gram)[-rank:].sum()
        >= least_share
    )


@pytest.mark.parametrize(
    "settings",
    [DecontaminationSettings(), DecontaminationSettings(block_bytes=100_000)],
)
def test_detects_copied_and_perturbed_items_when_item_count_exceeds_rank(
    spark, settings
):
    rng = random.Random(0)
    items = [
        (n, generate_text(1000 + n, rng.choice([12, 20, 40, 60, 150])))
        for n in range(400)
    ]
    copied_rows = [
        (n, embed_passage(n, text.upper().replace(",", " —")))
        for n, text in items[:200]
    ]
    perturbed_rows = [
        (n, embed_passage(n, perturb_text(rng, text))) for n, text in items[200:]
    ]
    clean_rows = [(n, generate_text(5000 + n, 300)) for n in range(400, 1000)]
    leaks_df = find_leaks(
        documents(spark, copied_rows + perturbed_rows + clean_rows),
        frame(spark, BENCHMARK_SCHEMA, items),
        settings,
    )
    matches = collect_sorted_rows(
        leaks_df.select("identity.doc_id", "item_id", "lcs_share")
    )
    assert all(doc_id == item_id for doc_id, item_id, _ in matches)
    assert matches[:200] == [(n, n, 1.0) for n in range(200)]
    assert len(matches[200:]) >= 0.95 * len(perturbed_rows)


def test_answer_is_required_for_fuzzy_match_but_not_for_long_excerpt(spark):
    words = generate_text(1000, 40).split()
    answer = "forty two"
    fuzzy_text = " ".join(
        word if i % 4 else "other" for i, word in enumerate(words[:22])
    )
    rows = [
        (1, embed_passage(1, f"{fuzzy_text} {answer}")),
        (2, embed_passage(2, fuzzy_text)),
        (3, embed_passage(3, answer)),
    ]
    rows += [
        (4, embed_passage(44, " ".join(words[20:34]))),
        *[(n, generate_text(n, 200)) for n in range(5, 60)],
    ]
    benchmark_df = frame(
        spark, f"{BENCHMARK_SCHEMA}, answer string", [(7, " ".join(words), answer)]
    )
    contaminated_df = with_contamination(documents(spark, rows), benchmark_df).filter(
        "contaminated"
    )
    assert collect_sorted_rows(
        contaminated_df, "doc_id", "item_id", "answer_found"
    ) == [(1, 7, True), (4, 7, False)]


@pytest.mark.parametrize("copies", [0, 3000])
def test_detects_13_gram_overlap_regardless_of_duplicate_count(spark, copies):
    items = [(n, generate_text(1000 + n, 150)) for n in range(20)]

    def embed_excerpt(n, length):
        return embed_passage(n, " ".join(items[n % 20][1].split()[n : n + length]))

    rows = [(n, embed_excerpt(n, 13)) for n in range(138)] + [
        (200 + n, embed_excerpt(n, 12)) for n in range(100)
    ]
    rows += [(1000 + n, items[0][1]) for n in range(copies)]
    leaks_df = find_leaks(documents(spark, rows), frame(spark, BENCHMARK_SCHEMA, items))
    expected = [(n, n % 20) for n in range(138)] + [
        (1000 + n, 0) for n in range(copies)
    ]
    assert (
        collect_sorted_rows(leaks_df.select("identity.doc_id", "item_id")) == expected
    )


def test_matches_exhaustive_search_when_rare_words_are_replaced(spark):
    rng = random.Random(0)

    def sample_common_words(count):
        return [f"common{rng.randrange(150)}" for _ in range(count)]

    items, rows = [], []
    for n in range(40):
        words = sample_common_words(rng.choice([6, 15, 40, 64, 100]))
        words = [
            f"rare{n}x{i}" if i % 3 == 1 and len(words) > 6 else word
            for i, word in enumerate(words)
        ]
        answer = sample_common_words(n % 5)
        items.append((n, " ".join(words), " ".join(answer)))
        substituted = [word.replace("rare", "other") for word in words]
        fuzzy_variants = [
            [word if rng.random() < keep_prob else "gap" for word in substituted]
            + answer
            for keep_prob in (0.55, 0.65, 0.75)
        ]
        for variant_index, variant in enumerate([substituted, *fuzzy_variants]):
            rows.append(
                (
                    100 * variant_index + n,
                    " ".join(
                        sample_common_words(n % 3 * 25)
                        + variant
                        + sample_common_words(n % 4 * 15)
                    ),
                )
            )
    docs_df = documents(spark, rows)
    benchmark_df = frame(spark, f"{BENCHMARK_SCHEMA}, answer string", items)

    def collect_leaks(settings):
        leaks_df = find_leaks(docs_df, benchmark_df, settings)
        return collect_sorted_rows(
            leaks_df.select("identity.doc_id", "item_id", "lcs_share", "answer_found")
        )

    matches = collect_leaks(DecontaminationSettings())
    assert [row[:2] for row in matches if row[0] < 100] == [(n, n) for n in range(40)]
    assert any(
        lcs_share < 0.5 and answer_found for *_, lcs_share, answer_found in matches
    )
    assert matches == collect_leaks(DecontaminationSettings(min_cosine=-np.inf))


def test_handles_edge_case_rows_in_documents_and_benchmark(spark):
    item = generate_text(1000, 30)
    null_id_item = generate_text(1001, 6)
    benchmark_df = frame(
        spark,
        BENCHMARK_SCHEMA,
        [(1, item), (1, item), (2, None), (3, ""), (4, "ba ko"), (None, null_id_item)],
    )
    contaminated_rows = [
        (7, item),
        (None, embed_passage(5, null_id_item)),
        (40, f"{generate_text(40, 200_000)} {item}"),
    ] * 2
    contaminated_rows.append((41, f"{'spam ' * 50}{null_id_item}{' spam' * 50}"))
    docs_df = documents(spark, EDGE_CASE_ROWS + contaminated_rows, "identity summary")
    assert_same_rows(
        drop_contaminated(docs_df, benchmark_df),
        [(*row, "own", "own") for row in EDGE_CASE_ROWS],
    )
    expected = [
        (*row, row in contaminated_rows, int(row in contaminated_rows))
        for row in EDGE_CASE_ROWS + contaminated_rows
    ]
    assert_same_rows(
        with_contamination(docs_df, benchmark_df).select(
            "doc_id", "text", "contaminated", "n_items"
        ),
        expected,
    )


def test_handles_empty_tables(spark):
    assert (
        drop_contaminated(
            documents(spark, []),
            frame(spark, BENCHMARK_SCHEMA, [(1, generate_text(1, 20))]),
        ).collect()
        == []
    )
    assert (
        drop_contaminated(
            documents(spark, [(1, None), (2, "text")]),
            frame(spark, BENCHMARK_SCHEMA, []),
        ).count()
        == 2
    )


def test_query_matches_brute_force_on_sample_data(spark, data_root):
    def normalize_text(text):
        return " ".join(["", *re.findall(r"[^_\W]+", (text or "").lower()), ""])

    items = [
        normalize_text(row["text"]) for row in read_sample_rows(data_root, "benchmark")
    ]
    expected = [
        (row["doc_id"], any(map(normalize_text(row["text"]).__contains__, items)))
        for row in read_sample_rows(data_root)
    ]
    result_df = queries.benchmark_contamination(spark, str(data_root / "sf0.01"))
    assert_same_rows(result_df.select("doc_id", "contaminated"), expected)
    assert any(is_contaminated for _, is_contaminated in expected)
