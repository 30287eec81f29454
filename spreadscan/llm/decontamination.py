"""Detect verbatim or paraphrased benchmark items in a corpus.

Latent semantic retrieval finds candidate passages similar to an item, and an exact search adds those with
enough word overlap despite a low cosine similarity. Each candidate is then verified at the word level, using
its longest common subsequence (LCS) with the item and whether the item's answer appears nearby.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    floor,
    lit,
    octet_length,
    shiftright,
    struct,
    xxhash64,
)

from spreadscan.llm.batches import (
    SLICE_BYTES,
    SLICE_ROWS,
    map_batches,
    iter_slice_bounds,
    unique_column_name,
    sanitize_text,
)
from spreadscan.llm.latent_index import (
    BENCHMARK_STRIDE,
    TEXT_STRIDE,
    LatentIndex,
    compute_idf,
)
from spreadscan.llm.overlap_index import AnswerIndex, OrderIndex, RunIndex, Subsequences
from spreadscan.llm.ragged import Ragged, concat_ranges, prefix_sums
from spreadscan.llm.tables import identity
from spreadscan.llm.words import Words
from spreadscan.operators.ordered import total, with_running_aggregates
from spreadscan.operators.sizing import with_join_hint
from spreadscan.session import empty_dataframe
from spreadscan.workspace import materialize

_LEAK_SCHEMA = "identity struct<doc_id long, text_hash long>, item_id long, lcs_share double, answer_found boolean, cosine double"
_SUFFIX_WORDS = 3
_HASH_RANGE_BITS = 8


@dataclass(frozen=True)
class DecontaminationSettings:
    """Search parameters and leak thresholds.

    The latent space has ``rank`` dimensions and is fitted on all benchmark and corpus passages.
    The benchmark is processed in blocks of ``block_bytes``.

    The latent search retrieves passages with a cosine similarity of at least ``min_cosine``, and the exact
    search retrieves all other potential leaks. Regardless of similarity, a passage is a leak if it contains
    ``copied_words`` consecutive words of the item, or if the LCS covers ``min_share`` of the item's passage
    (``min_share_with_answer`` when the answer is present). The LCS must have at least ``min_words`` words, or
    cover all of a shorter item. Items with fewer than ``min_item_words`` words are ignored.
    """

    rank: int = 192
    block_bytes: int = 512 << 10
    min_cosine: float = 0.25
    copied_words: int = 13
    min_share: float = 0.5
    min_share_with_answer: float = 0.35
    min_words: int = 8
    min_item_words: int = 5


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: DecontaminationSettings = DecontaminationSettings(),
) -> DataFrame:
    """Return a row per document ``identity`` and leaked ``item_id``, with evidence from the best-matching passage.

    ``benchmark`` has ``item_id``, ``text`` and optionally ``answer``; a missing answer defaults to the item's last
    three words. Matching ignores case and punctuation. Null and empty texts on either side never match.
    Term frequencies, the latent space and the search cover every passage of ``docs`` without shuffling its text.
    """
    items_df = _assign_blocks(benchmark, settings.block_bytes)
    idf_weights = compute_idf(docs)
    leak_dfs = [empty_dataframe(docs.sparkSession, _LEAK_SCHEMA)]
    for (block_id,) in sorted(items_df.select("block").distinct().collect()):
        block_df = items_df.filter(col("block") == block_id)
        table = block_df.toArrow().sort_by("place").combine_chunks()
        words, answers = (
            Words.of(table[name].chunk(0)).by_text for name in ("text", "answer")
        )
        if len(words.values):
            index = LatentIndex.fit(block_df, words, docs, idf_weights, settings.rank)
            leak_dfs.append(
                _search_block(
                    docs,
                    _BenchmarkBlock(
                        index, table["item_id"].to_pylist(), words, answers, settings
                    ),
                )
            )
    return reduce(DataFrame.union, leak_dfs)


def with_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: DecontaminationSettings = DecontaminationSettings(),
) -> DataFrame:
    """Add ``contaminated``, ``n_items`` and the evidence columns for the best match (null if there is none).

    Ties go to the highest item id. Texts are never truncated, and null or empty texts are not contaminated.
    Duplicate rows are preserved, rows with null ids are distinguished by their text, and existing columns with
    the same names are overwritten. Empty input gives empty output, and an empty benchmark flags no rows.
    """
    join_key = unique_column_name(docs, "identity")
    summary_col = unique_column_name(docs, "summary")
    best_match = F.max(struct("lcs_share", "answer_found", "cosine", "item_id")).alias(
        "best"
    )
    leaks_by_doc = find_leaks(docs, benchmark, settings).groupBy(
        col("identity").alias(join_key)
    )
    summary_df = leaks_by_doc.agg(
        struct(count_distinct(struct("item_id")).alias("n_items"), best_match).alias(
            summary_col
        )
    )
    joined_df = docs.withColumn(join_key, identity()).join(
        with_join_hint(materialize(summary_df, "leaks")), join_key, "left"
    )
    summary = col(summary_col)
    status_cols = {
        "contaminated": summary.isNotNull(),
        "n_items": coalesce(summary.n_items, lit(0)),
    }
    evidence_cols = {
        name: summary.best[name]
        for name in ("item_id", "cosine", "lcs_share", "answer_found")
    }
    return joined_df.withColumns(status_cols | evidence_cols).drop(
        join_key, summary_col
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: DecontaminationSettings = DecontaminationSettings(),
) -> DataFrame:
    """Drop rows that contain a benchmark item and return the rest unchanged."""
    join_key = unique_column_name(docs, "identity")
    leaked_df = materialize(
        find_leaks(docs, benchmark, settings).select(col("identity").alias(join_key)),
        "leaked",
    )
    return (
        docs.withColumn(join_key, identity())
        .join(with_join_hint(leaked_df), join_key, "left_anti")
        .drop(join_key)
    )


def lcs_length(first: Sequence[int], second: Sequence[int]) -> int:
    """Return the length of the longest common subsequence using a bit-parallel algorithm (Hyyrö, 2004)."""
    match_masks = {}
    for position, word in enumerate(first):
        match_masks[word] = match_masks.get(word, 0) | 1 << position
    row = full_mask = (1 << len(first)) - 1
    for word in second:
        matched = row & match_masks.get(word, 0)
        row = (row + matched | row - matched) & full_mask
    return len(first) - row.bit_count()


@dataclass(frozen=True)
class _BenchmarkBlock:
    index: LatentIndex
    item_ids: list
    words: Ragged
    answers: Ragged
    settings: DecontaminationSettings

    def leaks(
        self, texts: pa.Array
    ) -> dict[tuple[int, int], tuple[float, bool, float]]:
        """Return the best ``(lcs_share, answer_found, cosine)`` for each leaked (text index, item index) pair."""
        words, best_evidence = Words.of(texts).by_text, {}
        for text_idx, offset, target_idx, cosine in self.index.search(
            words, self.settings.min_cosine, self._overlaps(words)
        ):
            item_idx = int(self.index.target_texts[target_idx])
            if evidence := self._check(
                words.at(text_idx),
                offset,
                item_idx,
                self.index.target_places[target_idx],
            ):
                best_evidence[text_idx, item_idx] = max(
                    best_evidence.get((text_idx, item_idx), ()),
                    (*evidence, round(min(cosine, 1.0), 3)),
                )
        return best_evidence

    @cached_property
    def _passages(self) -> list[np.ndarray]:
        locations = zip(self.index.target_texts, self.index.target_places)
        return [
            self.words.at(item_idx)[offset : offset + 2 * BENCHMARK_STRIDE]
            for item_idx, offset in locations
        ]

    @cached_property
    def _exact_indexes(self) -> list[RunIndex | OrderIndex | AnswerIndex]:
        """Indexes for each criterion in ``_check``: a verbatim n-gram, an LCS match, or a shorter LCS with the answer."""
        settings, passages = self.settings, self._passages
        ngrams = [
            (i, ngram)
            for i, passage in enumerate(passages)
            for ngram in _ngrams(passage.tolist(), settings.copied_words)
        ]
        subsequences = Subsequences.of(passages)

        def get_min_lcs_lengths(min_share: float) -> np.ndarray:
            min_lengths = np.maximum(
                np.ceil(min_share * subsequences.lengths),
                np.clip(settings.min_words, 1, subsequences.lengths),
            )
            return np.where(
                subsequences.lengths < settings.min_item_words,
                subsequences.lengths + 1,
                min_lengths,
            ).astype(np.int64)

        rarest_first = [self.index.rarest_first(passage) for passage in passages]
        order_index = OrderIndex.of(
            subsequences,
            rarest_first,
            get_min_lcs_lengths(settings.min_share),
            _window_length(subsequences.lengths),
        )
        indexes = [RunIndex.of(ngrams, settings.copied_words), order_index]
        answer_prefixes = [
            self._answer(item_idx)[:_SUFFIX_WORDS]
            for item_idx in self.index.target_texts
        ]
        max_distances = 2 * (TEXT_STRIDE + subsequences.lengths)
        for length in sorted(set(map(len, answer_prefixes))):
            prefix_index = RunIndex.of(
                [
                    (i, prefix)
                    for i, prefix in enumerate(answer_prefixes)
                    if len(prefix) == length
                ],
                length,
            )
            indexes.append(
                AnswerIndex(
                    subsequences,
                    prefix_index,
                    get_min_lcs_lengths(settings.min_share_with_answer),
                    max_distances,
                )
            )
        return indexes

    def _answer(self, item_idx: int) -> tuple[int, ...]:
        return tuple(
            self.answers.at(item_idx).tolist()
            or self.words.at(item_idx)[-_SUFFIX_WORDS:].tolist()
        )

    def _overlaps(self, words: Ragged) -> np.ndarray:
        """Return the candidates whose ``_check`` context contains an exact-search hit.

        Each column of the result is a (text index, word offset, benchmark passage index) triple.
        """
        passage_lengths = np.array([len(passage) for passage in self._passages])
        candidates = [np.zeros((3, 0), np.int64)]
        last_windows = np.maximum(-(-words.lengths // TEXT_STRIDE) - 2, 0)
        for index in self._exact_indexes:
            for hits, targets in index.find(words.values):
                text_indices = np.searchsorted(words.offsets, hits, "right") - 1
                hit_offsets = hits - words.offsets[text_indices]
                first_windows = np.maximum(
                    (hit_offsets - passage_lengths[targets]) // TEXT_STRIDE - 1, 0
                )
                window_counts = (
                    np.minimum(
                        (hit_offsets + passage_lengths[targets]) // TEXT_STRIDE,
                        last_windows[text_indices],
                    )
                    - first_windows
                    + 1
                )
                starts = (
                    np.repeat(words.offsets[text_indices], window_counts)
                    + concat_ranges(first_windows, window_counts) * TEXT_STRIDE
                )
                starts, targets = np.divmod(
                    np.unique(
                        starts * len(passage_lengths)
                        + np.repeat(targets, window_counts)
                    ),
                    len(passage_lengths),
                )
                text_indices = np.searchsorted(words.offsets, starts, "right") - 1
                candidates.append(
                    np.stack(
                        [text_indices, starts - words.offsets[text_indices], targets]
                    )
                )
        return np.hstack(candidates)

    def _check(
        self, text_words: np.ndarray, text_offset: int, item_idx: int, item_offset: int
    ) -> tuple[float, bool] | None:
        settings = self.settings
        passage = self.words.at(item_idx)[
            item_offset : item_offset + 2 * BENCHMARK_STRIDE
        ]
        if len(passage) < settings.min_item_words:
            return None
        context = text_words[
            max(text_offset - len(passage), 0) : text_offset
            + 2 * TEXT_STRIDE
            + len(passage)
        ]
        # A subsequence can skip words, so limit the LCS to the window (1.5x the passage length) with the most matches.
        window_size = min(_window_length(len(passage)), len(context))
        cumulative_matches = prefix_sums((context[:, None] == passage).any(1))
        start = int(
            np.argmax(
                cumulative_matches[window_size:] - cumulative_matches[:-window_size]
            )
        )
        passage = passage.tolist()
        context = context.tolist()
        is_exact_match = tuple(passage) in _ngrams(context, len(passage))
        lcs_words = (
            len(passage)
            if is_exact_match
            else lcs_length(passage, context[start : start + window_size])
        )

        answer = self._answer(item_idx)
        answer_found = answer in _ngrams(context, len(answer))
        min_share = (
            settings.min_share_with_answer if answer_found else settings.min_share
        )
        is_paraphrase = lcs_words >= max(
            min_share * len(passage), min(settings.min_words, len(passage))
        )
        shared_ngrams = _ngrams(passage, settings.copied_words) & _ngrams(
            context, settings.copied_words
        )
        return (
            (lcs_words / len(passage), answer_found)
            if is_paraphrase or shared_ngrams
            else None
        )


def _window_length(length: int | np.ndarray) -> int | np.ndarray:
    return 3 * length // 2


def _ngrams(words: list[int], length: int) -> set[tuple[int, ...]]:
    return set(zip(*(words[shift:] for shift in range(length))))


def _assign_blocks(benchmark: DataFrame, block_bytes: int) -> DataFrame:
    """Deduplicate items and assign each a ``block`` number. A block exceeds ``block_bytes`` by at most one item."""
    answer = sanitize_text("answer") if "answer" in benchmark.columns else lit("")
    items_df = benchmark.select(
        col("item_id").cast("long"),
        sanitize_text().alias("text"),
        answer.alias("answer"),
    )
    items_df = items_df.distinct().withColumn("hash", xxhash64(*items_df.columns))
    aggregates = {"place": total(octet_length("text") + octet_length("answer") + 1)}
    sort_key = struct("hash", "item_id", "text", "answer")
    offsets_df = with_running_aggregates(
        items_df,
        [],
        sort_key,
        aggregates,
        ranges=shiftright("hash", 64 - _HASH_RANGE_BITS),
    )
    return materialize(
        offsets_df.withColumn("block", floor(col("place") / block_bytes)).repartition(
            "block"
        ),
        "items",
    )


def _search_block(docs: DataFrame, block: _BenchmarkBlock) -> DataFrame:
    block_broadcast = docs.sparkSession.sparkContext.broadcast(block)

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for start, stop in iter_slice_bounds(
                pc.binary_length(batch["text"]).to_numpy(), SLICE_BYTES, SLICE_ROWS
            ):
                if leaks := block_broadcast.value.leaks(batch["text"][start:stop]):
                    yield {
                        "identity": batch["identity"].take(
                            [start + text_idx for text_idx, _ in leaks]
                        ),
                        "item_id": [
                            block_broadcast.value.item_ids[item_idx]
                            for _, item_idx in leaks
                        ],
                        **dict(
                            zip(
                                ("lcs_share", "answer_found", "cosine"),
                                zip(*leaks.values()),
                            )
                        ),
                    }

    return map_batches(
        docs.select(identity().alias("identity"), sanitize_text().alias("text")),
        search_batches,
        _LEAK_SCHEMA,
    )
