"""Tests for secret detection and redaction. All keys, passwords and hosts are fake."""

import hashlib
import random
import re

import pyarrow.parquet as pq

from spreadscan.llm import queries
from spreadscan.llm.credentials import STRONG_KINDS, find_secrets, redact_secrets
from tests.llm.support import EDGE_CASE_ROWS, documents, read_sample_rows
from tests.support import arrow_table, assert_same_rows, collect_sorted_rows

FAKE_ACCESS_KEY = "AKIA" + "MADEUP0123456789"
FAKE_SECRET = "made/Up+0" * 4 + "zzzz"
FAKE_HEX_TOKEN = "0123456789abcdef" * 2

EXPECTED_FINDINGS = {
    f"{FAKE_SECRET} alone": [],
    f"{FAKE_SECRET} {FAKE_SECRET}": [],
    "user=ann host=db.example.test": [],
    "see https://www.example.test/page, pin: 1234": [],
    f"{FAKE_ACCESS_KEY} {FAKE_SECRET}": [
        ("access", FAKE_ACCESS_KEY),
        ("opaque", FAKE_SECRET),
    ],
    f"{FAKE_SECRET}{' ' * 200}{FAKE_ACCESS_KEY}": [
        ("opaque", FAKE_SECRET),
        ("access", FAKE_ACCESS_KEY),
    ],
    f"{FAKE_SECRET}{' ' * 201}{FAKE_ACCESS_KEY}": [
        ("opaque", FAKE_SECRET),
        ("access", FAKE_ACCESS_KEY),
    ],
    f"{FAKE_ACCESS_KEY}\n\n{FAKE_SECRET}": [("access", FAKE_ACCESS_KEY)],
    "[one]\nuser=ann\n[two]\npwd=1234\n": [],
    "🙂 user=ann\r\npwd=1234": [("account", "ann"), ("passcode", "1234")],
    "postgres://ann:hunter@db.example.test:5432/x": [
        ("account", "ann"),
        ("passcode", "hunter"),
        ("endpoint", "db.example.test:5432"),
    ],
    f'https://api.example.test Token = "{FAKE_HEX_TOKEN}"': [
        ("endpoint", "api.example.test"),
        ("assign", FAKE_HEX_TOKEN),
        ("hex", FAKE_HEX_TOKEN),
    ],
    "write to ann@example.test or ping 192.0.2.7": [],
    "ann@example.test pwd=1234 at 192.0.2.7:22": [
        ("account", "ann@example.test"),
        ("passcode", "1234"),
        ("endpoint", "192.0.2.7:22"),
    ],
    "login: ann password=longenough": [("account", "ann"), ("assign", "longenough")],
}


def find_strong_spans(text, whole_matches=False):
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        (f"(?ai){assignment_pattern}", 2, 6),
        ("AKIA[A-Z0-9]+", 0, 20),
        ("[0-9a-f]+", 0, 24),
    ]
    spans = [
        (match.start(0 if whole_matches else group), rule_index, match.end(group))
        for rule_index, (pattern, group, min_length) in enumerate(rules)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [
        (STRONG_KINDS[rule_index], start, end)
        for start, rule_index, end in sorted(spans)
    ]


def spans_by_text(docs, **options):
    rows = find_secrets(docs, **options).select("text", "spans").collect()
    assert len(rows) == docs.count()
    return {text: list(map(tuple, spans)) for text, spans in rows}


def test_weak_matches_require_complementary_match_in_same_scope(spark):
    actual = spans_by_text(
        documents(spark, [(None, text) for text in EXPECTED_FINDINGS] * 2)
    )
    assert {
        text: [(kind, text[start:end]) for kind, start, end in spans]
        for text, spans in actual.items()
    } == EXPECTED_FINDINGS


def test_redacts_weak_secret_regardless_of_section_length(spark):
    filler = "retries=3\n" * 500
    text = f"[one]\n{FAKE_ACCESS_KEY}\n{filler}{FAKE_SECRET}\n{filler}pwd=wxyz\n[two]\npwd=5678\n"
    expected = (
        f"[one]\n[SECRET]\n{filler}[SECRET]\n{filler}pwd=[SECRET]\n[two]\npwd=5678\n"
    )
    assert collect_sorted_rows(redact_secrets(documents(spark, [(1, text)]))) == [
        (1, expected)
    ]


def test_max_distance_boundary_is_inclusive(spark):
    at_limit, over_limit = (
        f"{FAKE_SECRET}{' ' * gap}{FAKE_ACCESS_KEY}" for gap in (200, 201)
    )
    actual = spans_by_text(
        documents(spark, [(1, at_limit), (2, over_limit)]), reach=200
    )
    assert [[kind for kind, *_ in actual[text]] for text in (at_limit, over_limit)] == [
        ["opaque", "access"],
        ["access"],
    ]


def test_strong_spans_match_reference_regexes(spark):
    rng = random.Random(0)
    fragments = [
        "token",
        "PassWd",
        "apiKey",
        "ſecret",
        "=",
        ": ",
        '"',
        " ",
        "é",
        "abc",
        "AKIA",
        "A1" * 4,
        FAKE_HEX_TOKEN[:12],
    ]
    rows = [
        *EDGE_CASE_ROWS,
        *[(n, "".join(rng.choices(fragments, k=n % 40))) for n in range(1500)],
    ]
    actual = spans_by_text(documents(spark, rows, "spans spans_parts spans_row"))
    assert {
        text: [span for span in spans if span[0] in STRONG_KINDS]
        for text, spans in actual.items()
    } == {text: find_strong_spans(text) for _, text in rows}


def test_interval_join_matches_brute_force_comparison(spark):
    rng = random.Random(1)
    text = ""
    candidates = []
    scope = 0
    for _ in range(1500):
        kind, prefix = rng.choice(
            [("account", "user="), ("endpoint", "host="), ("passcode", "pin=")]
        )
        text += prefix
        candidates.append((kind, len(text), len(text) + 4, scope))
        separator = "\n\n" if rng.random() < 0.1 else " " * rng.randint(1, 50)
        text = f"{text}wxyz{separator}"
        scope = scope + (separator == "\n\n")

    def is_linked(left, right):
        distance = max(left[1] - right[2], right[1] - left[2])
        return (
            left[3] == right[3]
            and distance <= 30
            and (left[0] == "passcode") != (right[0] == "passcode")
        )

    expected = [
        candidate[:3]
        for candidate in candidates
        if any(is_linked(candidate, other) for other in candidates)
    ]
    assert spans_by_text(documents(spark, [(1, text)]), reach=30) == {text: expected}
    assert 0 < len(expected) < len(candidates)


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark):
    rows = [
        (20, f'é token="{FAKE_HEX_TOKEN}" ok'),
        (21, f"{FAKE_ACCESS_KEY} and {FAKE_SECRET}"),
        (22, "user=ann"),
    ]
    expected = [
        (20, 'é token="[SECRET]" ok'),
        (21, "[SECRET] and [SECRET]"),
        (22, "user=ann"),
    ]
    redacted = redact_secrets(documents(spark, [*EDGE_CASE_ROWS, *rows], "spans"))
    assert_same_rows(redacted, [(*row, "own") for row in (*EDGE_CASE_ROWS, *expected)])
    assert redact_secrets(documents(spark, [])).collect() == []


def test_secret_spans_query_counts_and_hashes_strong_spans(spark, data_root):
    def build_expected_row(row):
        spans = find_strong_spans(row["text"], whole_matches=True)
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        counts = [sum(span[0] == kind for span in spans) for kind in STRONG_KINDS]
        return (
            row["doc_id"],
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
        )

    result = queries.secret_spans(spark, str(data_root / "sf0.01")).toArrow()
    assert_same_rows(
        result.drop_columns("spans"),
        map(build_expected_row, read_sample_rows(data_root)),
    )
    assert any(spans for (spans,) in collect_sorted_rows(result, "spans"))


def test_secret_spans_query_starts_assignment_span_at_key_name(spark, tmp_path):
    cases = [
        ('🙂 Token = "madeup"', 1, 0, 0, "assign:2:17", ""),
        (f"api_key={FAKE_ACCESS_KEY}", 1, 1, 0, "assign:0:28,access:8:28", ""),
        (
            f"{FAKE_HEX_TOKEN}apikey:{FAKE_HEX_TOKEN}",
            1,
            0,
            2,
            "hex:0:33,assign:32:71,hex:39:71",
            "",
        ),
        ("my_password=madeup user=ann", 1, 0, 0, "assign:3:18", ",account:24:27"),
        ("secret=short", 0, 0, 0, "", ""),
        ("token=token :madeup", 0, 0, 0, "", ""),
        (None, 0, 0, 0, "", ""),
    ]
    rows = [(doc_id, text) for doc_id, (text, *_) in enumerate(cases)]
    pq.write_table(
        arrow_table("doc_id long, text string", rows), tmp_path / "documents.parquet"
    )
    expected = [
        (
            doc_id,
            *counts,
            hashlib.sha256(strong_spans.encode()).hexdigest(),
            strong_spans + weak_spans,
        )
        for doc_id, (_, *counts, strong_spans, weak_spans) in enumerate(cases)
    ]
    assert collect_sorted_rows(queries.secret_spans(spark, str(tmp_path))) == expected
