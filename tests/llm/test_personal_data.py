"""Tests for PII detection and redaction. All addresses, numbers and credentials are synthetic."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from jobatlas.llm.personal_data import (
    BASE_RECOGNIZERS,
    redact,
    find_spans,
    with_personal_data,
)
from tests.helpers import frame, rows
from tests.llm import plain
from tests.llm.corpus import DOCUMENT_SCHEMA, documents, with_conflicting_columns

TEXT_FRAGMENTS = [
    *"019.+- ()@_aé\n🟠",
    "255",
    "256",
    "1.2.3",
    "a@b.c",
    "4111111111111111",
    "0000 0000",
    "+48 601 234 567",
]


@settings(max_examples=3000, deadline=None, database=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=14).map("".join))
def test_base_spans_match_reference(text):
    assert [
        span[:3] for span in find_spans(text, BASE_RECOGNIZERS)
    ] == plain.find_base_spans(text)


@pytest.mark.parametrize(
    "text, found",
    [
        ("4111 1111 1111 1111", [("card", "4111 1111 1111 1111")]),
        ("4111 1111 1111 1112", []),
        ("GB82 WEST 1234 5698 7654 32", [("iban", "GB82 WEST 1234 5698 7654 32")]),
        ("GB82WEST12345698765433", []),
        ("BE68 5390 0754 7034 ONLY", [("iban", "BE68 5390 0754 7034")]),
        ("SSN 123-45-6789", [("ssn", "123-45-6789")]),
        ("part 123-45-6789", []),
        ("SSN 666-45-6789", []),
        ("PESEL 44051401359", [("pesel", "44051401359")]),
        ("PESEL 44051401358", []),
        ("call (202) 555-0143", [("local_phone", "(202) 555-0143")]),
        ("call +1 (202) 555-0143", [("phone", "+1 (202) 555-0143")]),
        ("at 2001:db8::1 by 12:30:45", [("ipv6", "2001:db8::1")]),
        ("AKIA" + "X7" * 8, [("access_key", "AKIA" + "X7" * 8)]),
        ('token = "abc123def456", password: required', [("secret", "abc123def456")]),
    ],
)
def test_validates_matches_by_checksum_and_context(text, found):
    assert [
        (kind, text[start:end]) for kind, start, end, _ in find_spans(text)
    ] == found


def test_context_adjusts_score_without_removing_base_spans():
    texts = "version 1.2.3.4", "1.2.3.4", "1.2.3.4 is the server"
    assert [score for text in texts for *_, score in find_spans(text)] == [
        0.3,
        0.6,
        0.9,
    ]


@pytest.mark.parametrize("filler", ["a", "1", "1 ", "0.", "a.", "+1", "ABCD:"])
def test_detects_span_after_long_repetitive_prefix(filler):
    text = filler * 200_000 + " @ x@y.zz"
    assert find_spans(text)[-1][:3] == ("email", len(text) - 6, len(text))


def test_preserves_edge_case_rows(spark):
    docs = frame(
        spark, DOCUMENT_SCHEMA, [(None, "🟠 a@b.cc"), (1, None), (2, ""), (2, "")]
    )
    assert rows(
        with_personal_data(with_conflicting_columns(docs)), "doc_id", "spans", "row"
    ) == [
        (None, [("email", 2, 8, 0.8)], "extra"),
        *[(doc_id, [], "extra") for doc_id in (1, 2, 2)],
    ]
    assert with_personal_data(docs.limit(0)).collect() == []


def test_redaction_merges_overlapping_spans(spark):
    docs = documents(spark, ["to root@10.0.0.1.example.org or 10.0.0.2!", None])
    assert rows(redact(docs)) == [(0, "to <email> or <ip>!"), (1, "")]
