"""Two-stage language identification: one-vs-rest for the family, then one-vs-one within the family.

Both stages use linear SVMs over hashed byte n-grams. Each one-vs-one classifier is trained only on its two
languages, so its weights can focus on the few n-grams that distinguish closely related languages.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from spreadscan.llm.batches import (
    SLICE_BYTES,
    SLICE_ROWS,
    iter_slice_bounds,
    ship_package,
    sanitize_text,
    with_computed_columns,
)
from spreadscan.llm.ragged import Ragged
from spreadscan.llm.sampling import stratified_sample
from spreadscan.workspace import materialize

UNDETERMINED = "und"

# ISO 639-1 codes grouped by branch. Any unlisted language is treated as its own family.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "baltic": ("lt", "lv"),
    "finnic": ("et", "fi"),
    "turkic": ("az", "kk", "tr", "uz"),
    "indic": ("bn", "hi", "mr", "ne"),
    "malayic": ("id", "ms"),
}

SAMPLE_DOCS = 1000
SAMPLE_BYTES = 8 << 20

_FEATURE_BITS = 13
_NUM_FEATURES = 1 << _FEATURE_BITS
_BATCH_BYTES = 2 * SLICE_BYTES
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_LETTER_TRANSLATION_TABLE = bytes(
    byte if byte >= 0x80 or chr(byte).isalpha() else 0x20 for byte in range(256)
)

_SVM_COST = 4.0
_MAX_EPOCHS = 50
_TOLERANCE = 0.05


@dataclass(frozen=True)
class LanguageModel:
    """Trained language classifier.

    ``weights`` has a one-vs-rest row per family, followed by a one-vs-one row per language pair within a family.
    """

    families: Mapping[str, Sequence[str]]
    weights: np.ndarray

    def predict(self, texts: pa.Array) -> dict[str, np.ndarray]:
        family, language = (np.full(len(texts), UNDETERMINED, object) for _ in range(2))
        score = np.zeros(len(texts))
        if self.families:
            has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
                zero_copy_only=False
            )
            family_margins, pair_margins = np.hsplit(
                _extract_features(texts) @ self.weights.T, [len(self.families)]
            )
            pair_margin_iter = iter(pair_margins.T)
            for family_idx, (name, members) in enumerate(self.families.items()):
                in_family = has_letter & (family_margins.argmax(1) == family_idx)
                winner, margin = _vote_one_vs_one(
                    len(members),
                    [
                        next(pair_margin_iter)[in_family]
                        for _ in combinations(members, 2)
                    ],
                )
                family[in_family], language[in_family] = (
                    name,
                    np.array(members, object)[winner],
                )
                score[in_family] = _margin_to_confidence(
                    family_margins[in_family, family_idx]
                ) * _margin_to_confidence(margin)
        return {"family": family, "lang_pred": language, "score": score}


def fit_language_model(
    docs: DataFrame,
    families: Mapping[str, Sequence[str]] = FAMILIES,
    sample_docs: int = SAMPLE_DOCS,
    sample_bytes: int = SAMPLE_BYTES,
) -> LanguageModel:
    """Train on distinct texts that have a ``lang`` label and at least one letter, using one task per SVM.

    Each language contributes at most ``sample_docs`` untruncated texts and ``sample_bytes`` bytes. Each class of
    a binary SVM draws ``sample_docs`` of those texts, split evenly across its languages.
    """
    spark = docs.sparkSession
    ship_package(spark)
    sample_df = stratified_sample(
        docs.select("lang", "text"), "lang", "text", sample_docs, sample_bytes
    )
    sample_df = materialize(
        sample_df.withColumn("text", sanitize_text()).filter(
            col("text").rlike(r"\p{L}")
        ),
        "sample",
    )

    family_by_language = {
        language: name for name, members in families.items() for language in members
    }
    languages_by_family = defaultdict(list)
    for language in sorted(
        row.lang for row in sample_df.select("lang").distinct().collect()
    ):
        languages_by_family[family_by_language.get(language, language)].append(language)
    languages = [
        language for members in languages_by_family.values() for language in members
    ]
    binary_problems = [
        (members, [other for other in languages if other not in members])
        for members in languages_by_family.values()
    ]
    binary_problems += [
        ([positive], [negative])
        for members in languages_by_family.values()
        for positive, negative in combinations(members, 2)
    ]
    quota_rows = [
        (svm_id, language, label, -(-sample_docs // len(class_languages)))
        for svm_id, problem in enumerate(binary_problems)
        for label, class_languages in zip((1, -1), problem)
        for language in class_languages
    ]
    quotas_df = broadcast(
        spark.createDataFrame(
            quota_rows, "machine int, lang string, sign int, quota int"
        )
    )
    examples = (
        sample_df.join(quotas_df, "lang")
        .filter("rank <= quota")
        .repartitionById(max(len(binary_problems), 1), "machine")
    )
    trained_svms = (
        examples.groupBy("machine")
        .applyInArrow(_train_svm, "machine int, weights array<float>")
        .toArrow()
    )
    weights = np.zeros((len(binary_problems), _NUM_FEATURES + 1), np.float32)
    for svm_id, svm_weights in zip(
        trained_svms["machine"].to_pylist(), trained_svms["weights"]
    ):
        weights[svm_id] = svm_weights.values.to_numpy()
    return LanguageModel(dict(languages_by_family), weights)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``family``, ``lang_pred`` and a ``score`` between 0 and 1, predicted from the text in a single scan.

    Null texts and texts without letters get ``und`` and a score of 0, as do all texts if the model is empty.
    Long texts are never truncated, and ties go to the first language alphabetically. Duplicate rows are
    preserved, existing columns with the same names are overwritten, and empty input gives empty output.
    """
    model_broadcast = docs.sparkSession.sparkContext.broadcast(model)
    schema = "family string, lang_pred string, score double"
    return with_computed_columns(
        docs,
        sanitize_text(),
        lambda texts: model_broadcast.value.predict(texts),
        schema,
    )


def _extract_features(texts: pa.Array) -> np.ndarray:
    """Return square-rooted relative frequencies of hashed byte bigrams and trigrams (a unit vector), plus a bias term."""
    padded_texts = Ragged.from_arrow(
        pc.binary_join_element_wise(
            "", pc.utf8_lower(texts.cast(pa.string())), "", "  "
        )
    )
    letters = np.frombuffer(
        padded_texts.values.tobytes().translate(_LETTER_TRANSLATION_TABLE) + b"  ",
        np.uint8,
    )
    counts = np.zeros((len(texts), _NUM_FEATURES + 1), np.float32)
    for start in range(0, len(padded_texts.values), _BATCH_BYTES):
        block = letters[start : start + _BATCH_BYTES + 2].astype(np.uint32)
        bigrams = Ragged(
            block[:-2] << 8 | block[1:-1],
            np.clip(padded_texts.offsets - start, 0, len(block) - 2),
        )
        row_starts = bigrams.owners * (_NUM_FEATURES + 1)
        blank_positions = np.flatnonzero(bigrams.values == 0x2020)
        for ngrams in (bigrams.values, bigrams.values << 8 | block[2:]):
            feature_indices = ngrams * _HASH_MULTIPLIER >> (32 - _FEATURE_BITS)
            feature_indices[blank_positions] = _NUM_FEATURES
            counts += np.bincount(
                row_starts + feature_indices, minlength=counts.size
            ).reshape(counts.shape)
    counts[:, -1] = np.maximum(counts[:, :-1].sum(1), 1)
    return np.sqrt(counts / counts[:, -1:])


def _train_svm(examples: pa.Table) -> pa.Table:
    """Train a linear SVM with squared hinge loss using dual coordinate descent (Hsieh et al., 2008)."""
    examples = examples.sort_by([("rank", "ascending"), ("lang", "ascending")])
    texts = examples["text"].combine_chunks()
    signed_features = np.empty((len(texts), _NUM_FEATURES + 1), np.float32)
    for start, stop in iter_slice_bounds(
        pc.binary_length(texts).to_numpy(), SLICE_BYTES, SLICE_ROWS
    ):
        signed_features[start:stop] = (
            _extract_features(texts[start:stop])
            * examples["sign"][start:stop].to_numpy()[:, None]
        )

    weights = np.zeros(_NUM_FEATURES + 1, np.float32)
    alphas = [0.0] * len(signed_features)
    regularization = 0.5 / _SVM_COST
    hessian_diag = (
        np.einsum("ij,ij->i", signed_features, signed_features) + regularization
    ).tolist()
    rng = np.random.default_rng(0)
    for _ in range(_MAX_EPOCHS):
        max_step = 0.0
        for index in rng.permutation(len(signed_features)).tolist():
            gradient = (
                float(signed_features[index] @ weights)
                - 1
                + regularization * alphas[index]
            )
            if step := max(-gradient / hessian_diag[index], -alphas[index]):
                alphas[index] += step
                weights += step * signed_features[index]
                max_step = max(max_step, abs(step))
        if max_step < _TOLERANCE:
            break
    return pa.table({"machine": examples["machine"][:1], "weights": [weights]})


def _vote_one_vs_one(
    num_languages: int, margins: Sequence[np.ndarray]
) -> tuple[np.ndarray | int, np.ndarray | float]:
    """Return the index of the language with the most votes and its minimum margin. Ties go to the larger margin."""
    if num_languages == 1:
        return 0, np.inf
    margin_matrix = np.full((len(margins[0]), num_languages, num_languages), np.inf)
    for (i, j), margin in zip(combinations(range(num_languages), 2), margins):
        margin_matrix[:, i, j], margin_matrix[:, j, i] = margin, -margin
    min_margins = margin_matrix.min(2)
    winner = (
        (margin_matrix > 0).sum(2) + _margin_to_confidence(min_margins) / 2
    ).argmax(1)
    return winner, min_margins[np.arange(len(winner)), winner]


def _margin_to_confidence(margin: np.ndarray | float) -> np.ndarray:
    """Map a margin to a confidence: 0.5 at the decision boundary and about 0.95 at the target margin of 1."""
    return (1 + np.tanh(1.5 * margin)) / 2
