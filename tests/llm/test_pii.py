"""Tests for PII detection and redaction. All addresses, numbers and keys in this file are synthetic."""

import random
import re
import time
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from dipstick.llm.pii import default_detector, find_personal_data, redact_personal_data
from dipstick.llm.pii_examples import generate_synthetic_examples
from tests.llm.corpora import (
    collect_row_counts,
    make_edge_case_rows,
    generate_text,
    create_documents_df,
)


def passes_luhn_check(digits: list[int]) -> bool:
    doubled = [
        digit * 2 if pos % 2 else digit for pos, digit in enumerate(reversed(digits))
    ]
    return sum(value - 9 if value > 9 else value for value in doubled) % 10 == 0


REFERENCE_RULES = {
    "email": (
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        lambda value, digits: True,
    ),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value, _: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda _, digits: 13 <= len(digits) <= 19 and passes_luhn_check(digits),
    ),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda _, digits: 9 <= len(digits) <= 15),
}
FRAGMENTS = [
    *"a_@@..-+ (0é🙂٣",
    *"b.c x@y.z 1.2. 255 256 0007 0000000".split(),
    "+1 ",
    "4111 1111 1111 1111",
]


def find(text: str) -> list[tuple[str, str]]:
    return [
        (kind, text[start:end])
        for kind, start, end in default_detector().find(pa.array([text]))[0]
    ]


@settings(deadline=None, database=None, max_examples=400)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_rule_based_spans_match_reference_rules(text):
    expected = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0], [int(digit) for digit in re.findall("[0-9]", match[0])])
    ]
    assert [
        span
        for span in default_detector().find(pa.array([text]))[0]
        if span.kind in REFERENCE_RULES
    ] == expected


def test_precision_and_recall_on_unseen_examples():
    texts, ground_truth = zip(*generate_synthetic_examples(1000, seed=99))
    recall_hits, precision_hits = [], []
    for true_spans, detected_spans in zip(
        ground_truth, default_detector().find(pa.array(texts))
    ):
        recall_hits += [
            any(
                span.start <= true_span.start and true_span.end <= span.end
                for span in detected_spans
            )
            for true_span in true_spans
        ]
        additional_spans = [
            span for span in detected_spans if span.kind not in REFERENCE_RULES
        ]
        precision_hits += [
            any(
                span.start < true_span.end and true_span.start < span.end
                for true_span in true_spans
            )
            for span in additional_spans
        ]
    assert sum(recall_hits) >= 0.95 * len(recall_hits)
    assert sum(precision_hits) >= 0.97 * len(precision_hits)


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("She was born on 14/03/1985 in Lyon.", [("birthdate", "14/03/1985")]),
        ("The bridge was opened on 14/03/1985 in Lyon.", []),
        (
            'then token = "9f86d081884c7d659a2feaa0c55ad015" is set',
            [("secret", "9f86d081884c7d659a2feaa0c55ad015")],
        ),
        ("fixed in commit 9f86d081884c7d659a2feaa0c55ad015 today", []),
        ("Ring (212) 555-0142 after six.", [("telephone", "(212) 555-0142")]),
        (
            "Reach jo.doe [at] example [dot] org soon",
            [("mailbox", "jo.doe [at] example [dot] org")],
        ),
        (
            "+1 (314) 555-0132 4111111111111111",
            [("pan", "4111111111111111"), ("telephone", "+1 (314) 555-0132")],
        ),
        (
            "From 1998-2004 the total rose to 12 345 678, or 3.14159265 each. Version 2.0.",
            [],
        ),
    ],
)
def test_detection_uses_context_and_format(text, expected):
    assert find(text) == expected


def test_detection_takes_linear_time_on_repetitive_input():
    default_detector()
    start_time = time.process_time()
    for unit in ("a", "1", "a-", "a=", "1.", "+1", "a@"):
        assert ("email", "x@y.z") in find(unit * 20_000 + " 1.2.3.4 x@y.z")
    assert time.process_time() - start_time < 20


def test_redaction_changes_only_detected_spans(spark):
    pii_text = f"🙂 ann@10.0.0.1 {generate_text(random.Random(1), 30_000)} password=hunter2024 +44 20 7946 0958"
    redacted_text = pii_text.replace("ann@10.0.0.1", "[EMAIL]").replace(
        "hunter2024 +44 20 7946 0958", "[SECRET] [PHONE]"
    )
    docs = create_documents_df(spark, [*make_edge_case_rows(), (50, pii_text)])
    redacted_df = redact_personal_data(docs)
    assert redacted_df.columns == docs.columns
    assert collect_row_counts(redacted_df, "doc_id", "text", "spans") == Counter(
        (*row, "theirs") for row in [*make_edge_case_rows(), (50, redacted_text)]
    )
    actual = find_personal_data(docs).collect()
    assert len(actual) == len(make_edge_case_rows()) + 1
    assert [row.spans[:2] for row in actual if row.spans] == [
        [("email", 2, 14), ("ip", 6, 14)]
    ]


def test_empty_table(spark):
    assert (
        find_personal_data(create_documents_df(spark, [])).count()
        == redact_personal_data(create_documents_df(spark, [])).count()
        == 0
    )
