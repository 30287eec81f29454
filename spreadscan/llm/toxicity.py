"""Score texts for toxicity with a convolutional classifier whose threshold is calibrated per language.

The model is trained on a bounded sample of labeled texts and scores the corpus in a single scan. Thresholds
are calibrated on all labeled texts outside that sample. Texts are deduplicated for both steps.
Language is detected from function words, so a score depends only on the text.
"""

import math
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    create_map,
    exp,
    greatest,
    least,
    lit,
    pmod,
    xxhash64,
)

from spreadscan.llm.batches import iter_slices, sanitize_text, with_computed_columns
from spreadscan.llm.language import UNDETERMINED
from spreadscan.llm.ragged import Ragged, prefix_sums
from spreadscan.llm.sampling import stratified_sample
from spreadscan.llm.text_cnn import TextCnn, embedding_indices
from spreadscan.llm.words import Words
from spreadscan.workspace import materialize

DEFAULT_THRESHOLD = 0.3
SAMPLE_DOCS = 2500
SAMPLE_BYTES = 10 << 20

# Common function words for each language that has its own threshold.
FUNCTION_WORDS = {
    "en": "the and of to is that with",
    "de": "der die und das mit nicht ist",
    "fr": "le les et est une dans pour",
    "es": "el los las y por con",
    "it": "il di che della sono gli",
    "pt": "não uma com em são",
    "nl": "het een van niet zijn",
}

_CALIBRATION_STRIDE = 5
_BINS_PER_LOGIT = 8
_MAX_LOGIT = 30
# Regularization strength: moving a threshold one logit from its prior costs this many misclassifications.
_PRIOR_WEIGHT = 0.25


def score_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    cutoff: float = DEFAULT_THRESHOLD,
    sample_docs: int = SAMPLE_DOCS,
    sample_bytes: int = SAMPLE_BYTES,
) -> DataFrame:
    """Return each row's ``doc_id``, ``language``, ``score`` in [0, 1] and ``predicted`` (1 if ``score >= cutoff``).

    ``labels`` has ``doc_id`` and ``toxic``; rows with nulls are ignored, and an id is toxic if any of its rows
    is. Scores are shifted so that each language's threshold maps to ``cutoff``. Null and empty texts are
    scored as having no words, and long texts are not truncated. Duplicate rows and null ids are preserved,
    other columns are ignored, and empty input gives empty output. Without labels, every text gets a low score.
    """
    doc_labels = (
        labels.dropna(subset=["doc_id", "toxic"])
        .groupBy("doc_id")
        .agg(F.max(col("toxic") != 0).alias("toxic"))
    )
    # Hold out some ids from training so that even a small corpus has calibration data.
    is_calibration_doc = pmod(F.hash("doc_id"), lit(_CALIBRATION_STRIDE)) == 0
    training_sample = sample_training_data(
        docs, doc_labels.filter(~is_calibration_doc), sample_docs, sample_bytes
    )
    text_hash = xxhash64(sanitize_text()).alias("hash")
    logits = with_logit(docs, train_text_cnn(training_sample)).select(
        "doc_id", text_hash, "language", "logit"
    )
    scored_docs = materialize(logits, "logits")
    out_of_sample_docs = scored_docs.join(
        broadcast(training_sample.select(text_hash)), "hash", "left_anti"
    )
    calibration_groups = out_of_sample_docs.join(doc_labels, "doc_id").groupBy(
        "hash", "language", "toxic"
    )
    thresholds = calibrate(
        calibration_groups.agg(F.max("logit").alias("logit")), cutoff
    )
    score = calibrated_score(thresholds, cutoff)
    return scored_docs.select(
        "doc_id",
        "language",
        score.alias("score"),
        (score >= cutoff).cast("int").alias("predicted"),
    )


def sample_training_data(
    docs: DataFrame,
    doc_labels: DataFrame,
    sample_docs: int = SAMPLE_DOCS,
    sample_bytes: int = SAMPLE_BYTES,
) -> DataFrame:
    """Sample at most ``sample_docs`` distinct, untruncated texts and ``sample_bytes`` bytes per class.

    Texts are sampled by hash, so duplicates count once and only the sampled texts are shuffled.
    """
    hashed_docs = docs.select(
        "doc_id", sanitize_text().alias("text"), xxhash64("text").alias("hash")
    )
    labeled_hashes = materialize(
        hashed_docs.join(doc_labels, "doc_id").select("toxic", "hash"), "labelled"
    )
    sampled_hashes = broadcast(
        stratified_sample(labeled_hashes, "toxic", "hash", sample_docs)
    )
    texts = materialize(
        hashed_docs.join(sampled_hashes, "hash").select("toxic", "text").distinct(),
        "texts",
    )
    return materialize(
        stratified_sample(texts, "toxic", "text", sample_docs, sample_bytes), "sample"
    )


def train_text_cnn(training_sample: DataFrame) -> TextCnn:
    """Train a ``TextCnn`` on the output of ``sample_training_data``."""
    table = training_sample.toArrow().sort_by(
        [("toxic", "ascending"), ("rank", "ascending")]
    )
    encoded_batches = [
        embedding_indices(Words.of(batch))
        for batch in chain([pa.array([], "string")], iter_slices(table["text"].chunks))
    ]
    lengths = np.concatenate([batch.lengths for batch in encoded_batches])
    examples = Ragged(
        np.concatenate([batch.values for batch in encoded_batches]),
        prefix_sums(lengths),
    )
    return TextCnn.fit(examples, table["toxic"].to_numpy().astype(int))


def with_logit(docs: DataFrame, model: TextCnn) -> DataFrame:
    """Add the model's ``logit`` for each full text, and the ``language`` with the most function word matches."""
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def score_batch(texts: pa.Array) -> dict:
        words = Words.of(texts)
        return {
            "language": _detect_languages(words),
            "logit": broadcast_model.value.logits(embedding_indices(words)).astype(
                float
            ),
        }

    return with_computed_columns(
        docs, sanitize_text(), score_batch, "language string, logit double"
    )


def calibrate(
    labeled_logits: DataFrame, cutoff: float = DEFAULT_THRESHOLD
) -> dict[str, float]:
    """Return each language's minimum-cost logit threshold, given rows with ``language``, ``logit`` and ``toxic``.

    A false positive costs ``cutoff`` and a false negative ``1 - cutoff``, as implied by thresholding a
    probability at ``cutoff``. Languages with few rows are shrunk toward the global threshold.
    """
    logit_bin = F.round(
        greatest(least("logit", lit(_MAX_LOGIT)), lit(-_MAX_LOGIT)) * _BINS_PER_LOGIT
    )
    histogram = (
        labeled_logits.groupBy(
            "language", "toxic", (logit_bin / _BINS_PER_LOGIT).alias("logit")
        )
        .count()
        .collect()
    )
    candidates = np.linspace(
        -_MAX_LOGIT, _MAX_LOGIT, 2 * _MAX_LOGIT * _BINS_PER_LOGIT + 1
    )
    costs = {
        language: np.zeros(len(candidates))
        for language in (*FUNCTION_WORDS, UNDETERMINED)
    }
    for language, toxic, logit, count in sorted(histogram):
        # Smooth the step function so that the threshold keeps a margin from the rows on both sides.
        flagged = (1 + np.tanh(2 * (logit - candidates))) / 2
        costs[language] += count * (
            (1 - cutoff) * (1 - flagged) if toxic else cutoff * flagged
        )

    def select_threshold(cost: np.ndarray, prior: float) -> float:
        return float(
            candidates[np.argmin(cost + _PRIOR_WEIGHT * (candidates - prior) ** 2)]
        )

    global_threshold = select_threshold(sum(costs.values()), _log_odds(cutoff))
    return {
        language: select_threshold(cost, global_threshold)
        for language, cost in costs.items()
    }


def calibrated_score(
    thresholds: dict[str, float], cutoff: float = DEFAULT_THRESHOLD
) -> Column:
    """Return the sigmoid of ``logit``, shifted to equal ``cutoff`` at the threshold for the row's ``language``."""
    threshold = create_map(*map(lit, chain.from_iterable(thresholds.items())))[
        col("language")
    ]
    return 1 / (1 + exp(threshold - col("logit") - _log_odds(cutoff)))


def _log_odds(probability: float) -> float:
    return math.log(probability / (1 - probability))


@cache
def _tokenize_function_words() -> Ragged:
    return Words.of(pa.array(FUNCTION_WORDS.values())).by_text


def _detect_languages(words: Words) -> np.ndarray:
    lexicon = _tokenize_function_words()
    lexicon_indices = (
        pc.index_in(pa.array(words.hashes), pa.array(lexicon.values))
        .fill_null(-1)
        .to_numpy()
    )
    matches = np.flatnonzero(lexicon_indices >= 0)
    match_counts = np.zeros((words.by_text.size, 1 + lexicon.size), np.int64)
    np.add.at(
        match_counts.ravel(),
        words.by_text.owners[matches] * match_counts.shape[1]
        + 1
        + lexicon.owners[lexicon_indices[matches]],
        1,
    )
    return np.array([UNDETERMINED, *FUNCTION_WORDS])[match_counts.argmax(1)]
