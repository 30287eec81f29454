"""Language identification tests. The synthetic languages in a family share an alphabet and differ in a few syllables."""

import random
import zlib

import pytest

from spreadscan.llm import queries
from spreadscan.llm.language import fit_language_model, identify_language
from tests.llm.support import EDGE_CASE_ROWS, documents, read_sample_rows
from tests.support import frame, collect_sorted_rows

NORTH = "ka ti ru mo ne sa li po"
SOUTH = "да ни ко ле му со"
SYLLABLES_BY_LANGUAGE = {
    "n1": f"{NORTH} vy",
    "n2": f"{NORTH} wé",
    "n3": f"{NORTH} zho",
    "s1": f"{SOUTH} ыр",
    "s2": f"{SOUTH} їв",
    "lone": "中 文 字 语",
}
LANGUAGE_FAMILIES = {"north": ("n1", "n2", "n3"), "south": ("s1", "s2")}


def corpus(spark, seed, docs_per_language):
    rng = random.Random(seed)

    def generate_document(syllables):
        return " ".join("".join(rng.choices(syllables.split(), k=3)) for _ in range(40))

    rows = [
        (generate_document(syllables), lang)
        for lang, syllables in SYLLABLES_BY_LANGUAGE.items()
        for _ in range(docs_per_language)
    ]
    return frame(spark, "text string, lang string", rows)


@pytest.fixture(scope="module")
def model(spark):
    invalid_df = frame(
        spark,
        "text string, lang string",
        [(None, "n1"), ("123", "digits"), ("kati", None)],
    )
    return fit_language_model(
        corpus(spark, 0, 60).union(invalid_df), LANGUAGE_FAMILIES, sample_docs=50
    )


def test_distinguishes_related_languages_on_unseen_texts(spark, model):
    assert model.families == {
        "lone": ["lone"],
        **{family: list(languages) for family, languages in LANGUAGE_FAMILIES.items()},
    }
    assert len(model.weights) == 3 + 3 + 1
    predictions = collect_sorted_rows(
        identify_language(corpus(spark, 1, 40), model),
        "lang",
        "lang_pred",
        "family",
        "score",
    )
    assert all(
        label in model.families[family] and 0 < score <= 1
        for label, _, family, score in predictions
    )
    assert sum(
        label == predicted for label, predicted, *_ in predictions
    ) >= 0.98 * len(predictions)


def test_handles_edge_case_rows_and_texts_without_letters(spark, model):
    rows = [*EDGE_CASE_ROWS, (20, "12 + 3 🙂"), (21, "я")]
    predictions = collect_sorted_rows(
        identify_language(documents(spark, rows, "score family"), model),
        "text",
        "lang_pred",
        "score",
    )
    assert len(predictions) == len(rows)
    for text, predicted, score in predictions:
        has_letter = any(map(str.isalpha, text or ""))
        assert (
            predicted in SYLLABLES_BY_LANGUAGE and 0 < score <= 1
            if has_letter
            else (predicted, score) == ("und", 0)
        )
    assert identify_language(documents(spark, []), model).collect() == []


@pytest.mark.parametrize(
    "condition, expected", [("false", "und"), ("lang = 's1'", "s1")]
)
def test_handles_empty_or_single_language_training_set(spark, condition, expected):
    docs_df = corpus(spark, 0, 2)
    predictions_df = identify_language(
        docs_df, fit_language_model(docs_df.filter(condition))
    )
    assert set(collect_sorted_rows(predictions_df, "lang_pred")) == {(expected,)}


def test_query_accuracy_on_held_out_split(spark, data_root):
    labels_by_id = {row["doc_id"]: row["lang"] for row in read_sample_rows(data_root)}
    predictions = collect_sorted_rows(
        queries.predicted_languages(spark, str(data_root / "sf0.01")),
        "doc_id",
        "held_out",
        "lang_pred",
    )
    assert [row[:2] for row in predictions] == [
        (doc_id, zlib.crc32(str(doc_id).encode()) % 4 == 2)
        for doc_id in sorted(labels_by_id)
    ]
    is_correct = [
        labels_by_id[doc_id] == predicted
        for doc_id, held_out, predicted in predictions
        if held_out
    ]
    assert sum(is_correct) >= 0.97 * len(is_correct)
