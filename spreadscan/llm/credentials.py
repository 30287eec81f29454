"""Detect and redact secrets, including multi-part credentials.

A strong match, such as a password assignment, is always reported. A weak match, such as a username, a
database address or a random-looking string, is reported only if a complementary match occurs in the
same scope: an identifier or endpoint requires a secret, and a secret requires an identifier or endpoint.
"""

import re
from bisect import bisect_right
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bool_or,
    coalesce,
    col,
    collect_list,
    explode,
    floor,
    forall,
    lit,
    monotonically_increasing_id,
    sequence,
    sort_array,
    struct,
    transform,
    when,
)

from spreadscan.llm.batches import (
    unique_column_name,
    sanitize_text,
    with_computed_columns,
)
from spreadscan.workspace import materialize

SECRET = "secret"
IDENTIFIER = "identifier"
ENDPOINT = "endpoint"
PLACEHOLDER = "[SECRET]"


@dataclass(frozen=True)
class Detector:
    """Regex rule that detects one credential component.

    The value of each leftmost match of ``pattern`` is its capture group, or the full match if there is none.
    It must have at least ``min_length`` characters and match every regex in ``needs``.
    """

    kind: str
    role: str
    pattern: str
    strong: bool = False
    min_length: int = 1
    needs: tuple[str, ...] = ()

    def spans(self, text: str) -> Iterator[tuple[int, int, int]]:
        """Yield the start and end offsets of each value, and the start offset of its full match."""
        for match in re.finditer(self.pattern, text, re.ASCII):
            value = match[match.re.groups]
            if len(value) >= self.min_length and all(
                re.search(required_pattern, value) for required_pattern in self.needs
            ):
                yield *match.span(match.re.groups), match.start()


_ASSIGNMENT_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""
_VALUE_PATTERN = r"([A-Za-z0-9+/_.=-]+)"
_HOST_PATTERN = r"[\w-]+(?:\.[\w-]+)*(?::\d+)?"
_USERINFO_PATTERN = r"[\w.%+~!$*-]+"
_SCHEME_PATTERN = (
    "postgres|postgresql|mysql|mariadb|mongodb|redis|amqps?|ldaps?|smtps?|s?ftp|ssh|s3"
)

# This order breaks ties between spans with the same start offset.
DETECTORS = (
    Detector(
        "assign",
        SECRET,
        f"(?i:password|passwd|secret|token|api_?key){_ASSIGNMENT_PATTERN}{_VALUE_PATTERN}",
        strong=True,
        min_length=6,
    ),
    Detector("access", IDENTIFIER, "AKIA[A-Z0-9]{16,}", strong=True),
    Detector("hex", SECRET, "[0-9a-f]{24,}", strong=True),
    Detector(
        "passcode",
        SECRET,
        rf"\b(?i:password|passwd|pass|pwd|pin){_ASSIGNMENT_PATTERN}{_VALUE_PATTERN}",
        min_length=4,
    ),
    Detector("passcode", SECRET, f"://{_USERINFO_PATTERN}:({_USERINFO_PATTERN})@"),
    Detector(
        "opaque", SECRET, "[A-Za-z0-9+/]{32,}={0,2}", needs=("[A-Z]", "[a-z]", "[0-9]")
    ),
    Detector(
        "account",
        IDENTIFIER,
        rf"(?i:user(?:_?name)?|login|(?:client|app|key)_?id){_ASSIGNMENT_PATTERN}([\w@-]+(?:\.[\w@-]+)*)",
    ),
    Detector("account", IDENTIFIER, f"://({_USERINFO_PATTERN}):{_USERINFO_PATTERN}@"),
    Detector(
        "endpoint",
        ENDPOINT,
        rf"\b(?:{_SCHEME_PATTERN})://(?:{_USERINFO_PATTERN}(?::{_USERINFO_PATTERN})?@)?({_HOST_PATTERN})",
    ),
    Detector("endpoint", ENDPOINT, rf"https?://((?:api|auth|s3)[.-]{_HOST_PATTERN})"),
    Detector(
        "endpoint",
        ENDPOINT,
        rf"(?i:host|server|endpoint){_ASSIGNMENT_PATTERN}(?:\w+://)?({_HOST_PATTERN})",
    ),
    Detector("account", IDENTIFIER, r"\b[\w.+-]{1,64}@[\w-]+(?:\.[\w-]+)+"),
    Detector("endpoint", ENDPOINT, r"\b\d{1,3}(?:\.\d{1,3}){3}(?::\d+)?\b"),
)
KINDS = tuple(dict.fromkeys(detector.kind for detector in DETECTORS))
STRONG_KINDS = tuple(detector.kind for detector in DETECTORS if detector.strong)

# A scope ends at a blank line, a ``[section]`` line or a ``---`` line.
_SCOPE_DELIMITER = re.compile(r"\n[ \t]*(?:(?:\[[\w .-]+\]|---)[ \t]*)?\r?(?=\n)")
_CANDIDATE_SCHEMA = "struct<start int, kind_order int, end int, role string, scope int, strong boolean, match_start int>"


def find_secrets(
    docs: DataFrame,
    reach: int | None = None,
    output: str = "spans",
    whole_matches: bool = False,
) -> DataFrame:
    """Add an array column ``output`` of ``(kind, start, end)`` spans, sorted by start and then by ``KINDS`` order.

    A span covers only the value. With ``whole_matches``, a strong span covers the full regex match, so an
    assignment starts at its key.
    Offsets are in code points and ends are exclusive. Complementary matches can be anywhere in the same scope
    unless ``reach`` is set, which limits the distance between them to that many characters.
    Texts are never truncated, and null or empty texts get an empty array. Ids are not used, so they may be null
    or duplicated. An existing column with the same name is overwritten, and empty input gives empty output.

    ``docs`` is scanned twice so that only the few documents with weak matches are materialized and shuffled.
    """
    return DataFrame.union(
        *_find_spans_by_branch(
            docs, reach, output, lambda candidate: candidate.strong, whole_matches
        )
    )


def redact_secrets(
    docs: DataFrame, reach: int | None = None, placeholder: str = PLACEHOLDER
) -> DataFrame:
    """Replace each span reported by ``find_secrets`` with ``placeholder``, merging overlapping spans.

    All rows, null texts and other columns are preserved.
    """

    @arrow_udf("string")
    def redact_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
        pairs = zip(texts.to_pylist(), spans.to_pylist())
        return pa.array(
            [
                placeholder.join(_split_around_spans(text, text_spans))
                for text, text_spans in pairs
            ],
            pa.string(),
        )

    spans_col = unique_column_name(docs, "spans")
    clean_df, flagged_df = _find_spans_by_branch(
        docs, reach, spans_col, is_settled=lambda _: lit(False)
    )
    return clean_df.union(
        flagged_df.withColumn("text", redact_spans(sanitize_text(), spans_col))
    ).drop(spans_col)


def _find_spans_by_branch(
    docs: DataFrame,
    reach: int | None,
    output: str,
    is_settled: Callable[[Column], Column],
    whole_matches: bool = False,
) -> tuple[DataFrame, ...]:
    """Split ``docs`` into two DataFrames and add the spans column to each.

    The first holds the rows whose candidates all satisfy ``is_settled``, taken directly from the scan.
    The second holds the remaining rows, with unconfirmed weak candidates removed.
    """
    candidates_col = unique_column_name(docs, f"{output}_parts")
    row_id_col = unique_column_name(docs, f"{output}_row")
    scanned_df = with_computed_columns(
        docs,
        sanitize_text(),
        lambda texts: {candidates_col: _find_candidates(texts)},
        f"{candidates_col} array<{_CANDIDATE_SCHEMA}>",
    )
    settled_df = scanned_df.filter(forall(candidates_col, is_settled))
    pending_df = scanned_df.filter(~forall(candidates_col, is_settled))
    materialized_df = materialize(
        pending_df.withColumn(row_id_col, monotonically_increasing_id()), "doubtful"
    )

    candidates_df = materialized_df.select(
        col(row_id_col).alias("row"), explode(candidates_col).alias("part")
    )
    confirmed_df = (
        _confirm_by_scope(candidates_df)
        if reach is None
        else _confirm_by_proximity(candidates_df, reach)
    )
    per_row_df = confirmed_df.groupBy(col("row").alias(row_id_col)).agg(
        collect_list("part").alias(candidates_col)
    )
    resolved_df = (
        materialized_df.drop(candidates_col)
        .join(per_row_df, row_id_col, "left")
        .drop(row_id_col)
    )

    def to_sort_key(candidate: Column) -> Column:
        start = (
            when(candidate.strong, candidate.match_start).otherwise(candidate.start)
            if whole_matches
            else candidate.start
        )
        return struct(start.alias("start"), candidate.kind_order, candidate.end)

    def to_span(candidate: Column) -> Column:
        return struct(
            lit(list(KINDS))[candidate.kind_order].alias("kind"),
            candidate.start,
            candidate.end,
        )

    spans = transform(
        sort_array(transform(coalesce(candidates_col, array()), to_sort_key)), to_span
    )
    return tuple(
        df.withColumn(output, spans).drop(candidates_col)
        for df in (settled_df, resolved_df)
    )


def _confirm_by_scope(candidates_df: DataFrame) -> DataFrame:
    """Keep strong candidates, and weak ones whose scope has both a secret and an identifier or endpoint."""
    candidate = col("part")
    scope_window = Window.partitionBy("row", "scope")
    is_complete = bool_or(candidate.role == SECRET).over(scope_window) & bool_or(
        candidate.role != SECRET
    ).over(scope_window)
    annotated_df = candidates_df.withColumn("scope", candidate.scope).withColumn(
        "complete", is_complete
    )
    return annotated_df.filter(candidate.strong | col("complete")).select("row", "part")


def _confirm_by_proximity(candidates_df: DataFrame, reach: int) -> DataFrame:
    """Keep strong candidates, and weak ones within ``reach`` characters of a complementary candidate.

    The range join is binned by text offset. Each bin holds a bounded number of candidates, so the cost stays
    linear even for a file that contains only credentials.
    """
    candidate, bin_width = col("part"), reach + 1

    def explode_bins(df: DataFrame, margin: int) -> DataFrame:
        bins = sequence(
            floor((candidate.start - margin) / bin_width),
            floor((candidate.end + margin) / bin_width),
        )
        return df.select("row", "part.scope", explode(bins).alias("cell"), "part")

    other = col("other")
    is_complementary = (candidate.role == SECRET) != (other.role == SECRET)
    is_nearby = (other.start <= candidate.end + reach) & (
        candidate.start <= other.end + reach
    )
    pairs_df = explode_bins(candidates_df.filter(~candidate.strong), reach).join(
        explode_bins(candidates_df, 0).withColumnRenamed("part", "other").hint("merge"),
        ["row", "scope", "cell"],
    )
    return (
        pairs_df.filter(is_complementary & is_nearby)
        .select("row", "part")
        .distinct()
        .unionByName(candidates_df.filter(candidate.strong))
    )


def _find_candidates(texts: pa.Array) -> list[list[tuple]]:
    """Return each text's candidates, prefiltering with Arrow's regex engine so only matching texts reach Python."""
    matched_indices = pc.indices_nonzero(
        pc.match_substring_regex(
            texts, "|".join(detector.pattern for detector in DETECTORS)
        )
    )
    matched_texts = texts.take(matched_indices)
    hits_by_text = zip(
        *(
            pc.match_substring_regex(matched_texts, detector.pattern).to_pylist()
            for detector in DETECTORS
        )
    )
    candidates = [[]] * len(texts)
    for index, text, hits in zip(
        matched_indices.to_pylist(), matched_texts.to_pylist(), hits_by_text
    ):
        candidates[index] = list(
            _iter_candidates(
                text, [detector for detector, hit in zip(DETECTORS, hits) if hit]
            )
        )
    return candidates


def _iter_candidates(text: str, detectors: list[Detector]) -> Iterator[tuple]:
    """Yield the candidates in ``text``, skipping weak matches that start inside an earlier detector's match."""
    scope_boundaries = [match.end() for match in _SCOPE_DELIMITER.finditer(text)]
    covered = bytearray(len(text))
    for detector in detectors:
        for start, end, match_start in detector.spans(text):
            if detector.strong or not covered[start]:
                covered[start:end] = b"\1" * (end - start)
                scope = bisect_right(scope_boundaries, start)
                yield start, KINDS.index(
                    detector.kind
                ), end, detector.role, scope, detector.strong, match_start


def _split_around_spans(text: str, spans: list[dict]) -> Iterator[str]:
    """Yield the segments of ``text`` outside ``spans``, merging overlaps. ``spans`` must be sorted by start."""
    prev_end = None
    for span in spans:
        if prev_end is None or span["start"] > prev_end:
            yield text[prev_end : span["start"]]
        prev_end = max(prev_end or 0, span["end"])
    yield text[prev_end:]
