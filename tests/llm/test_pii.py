"""Tests for PII detection against reference regexes. All addresses and numbers are synthetic."""

import hashlib
import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from listinglake.llm.pii import BASE_KINDS, PiiScanner, find_pii_spans, redact_pii
from listinglake.llm.queries import personal_data_report
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_rows,
    generate_random_text,
)
from tests.support.frames import collect_dicts, stored

SCANNER = PiiScanner()
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}

# Card and phone formats used in the sample corpus, matched when adjacent to another number.
ADJOINING_PATTERNS = {
    "adjoining_card": r"(?<=[0-9] )[0-9]{16}(?![0-9])|(?<![0-9])[0-9]{16}(?= [0-9])",
    "adjoining_phone": r"\+1 \([0-9]{3}\) [0-9]{3}-[0-9]{4}(?= ([ .]?[0-9]){5})",
}


def is_valid(kind, value):
    digits = [int(digit) for digit in re.findall("[0-9]", value)]
    luhn_sum = sum(
        d if n % 2 == 0 else 2 * d - 9 * (d > 4) for n, d in enumerate(reversed(digits))
    )
    if kind == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    if kind.endswith("card"):
        return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def find_regex_spans(text, patterns=PATTERNS):
    spans = [
        (kind, *match.span())
        for kind, pattern in patterns.items()
        for match in re.finditer(pattern, text)
        if is_valid(kind, match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


FRAGMENTS = [
    *"01259.@+- ()a_é🙂\n٣",
    *"255 256 007 4242 1.2. a.b x@y 555".split(),
    "+1 ",
]


@settings(max_examples=3000, deadline=None, database=None, derandomize=True)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join))
def test_scanner_spans_match_reference_regexes(text):
    assert [
        span for span in SCANNER.spans(text) if span[0] in BASE_KINDS
    ] == find_regex_spans(text)


@pytest.mark.parametrize(
    ("text", "redacted"),
    [
        ("🙂 a.b@mail.example.org, x@y.zz@w.vv", "🙂 <EMAIL>, <EMAIL>@w.vv"),
        ("10.0.0.255.7 and 999.1.2.3.4", "<IP>.7 and 999.1.2.3.4"),
        ("4242 4242-4242 4242, 4242424242424241", "<CARD>, 4242424242424241"),
        ("+1 (202) 555-0143.", "<PHONE>."),
        ("Tel: 555-0143 at the hotel: 5550143", "Tel: <TEL> at the hotel: 5550143"),
        ("see https://kim:pw@git.example.org/x", "see <LOGIN_URL>/x"),
        ("IBAN: GB82 WEST 1234 5698 7654 32 now", "IBAN: <IBAN> now"),
        (
            "Account number: AB-123456, SSN 000-12-3456",
            "Account number: <ACCOUNT>, SSN <ACCOUNT>",
        ),
        ("Address: 12 Invented Oak Street or so", "Address: <ADDRESS> or so"),
        ("+4242424242424242@example.org", "<EMAIL>"),
        ("+1 (202) 555-0143 192.0.2.17", "<ADJOINING_PHONE> <IP>"),
        ("192.0.2.17 4242424242424242", "<IP> <ADJOINING_CARD>"),
        ("4242 4242 4242 4242 12/31", "<ADJOINING_CARD> 12/31"),
        ("+1 202 555 0143 4242424242424242", "<ADJOINING_PHONE> <ADJOINING_CARD>"),
    ],
)
def test_redaction(text, redacted):
    assert SCANNER.redact(text) == redacted


def test_does_not_redact_pii_lookalikes():
    text = """Version 1.2.3 of 2026-01-02 at https://example.org/a costs 1,299.00 @ the shop;
        IBAN GB00 WEST 1234 5698 7654 32; take into account 12 things; address the street.
        Built in 1990 1991 1992 1993 1994 1995 1996 1997 1998 1999 2000 2001 2002 2003 2004."""
    assert SCANNER.redact(text) == text


@pytest.mark.parametrize(
    "unit", ["1", "1.", "4242 ", "a@", "+1", "account-", "account:a-", "iban ", "tel:("]
)
def test_scans_adversarial_input_in_linear_time(unit):
    start = time.process_time()
    SCANNER.spans(unit * 100_000)
    assert time.process_time() - start < 10


def test_detects_and_redacts_pii_in_edge_case_rows(spark):
    rows = [
        *make_edge_case_rows(),
        (99, generate_random_text(1, 150_000) + " last@example.org"),
    ]
    docs_df = make_documents_df(spark, rows).withColumns(
        {"found": find_pii_spans("text"), "clean": redact_pii("text")}
    )
    actual = collect_dicts(docs_df)
    assert len(actual) == len(rows)
    for row in actual:
        assert len(row["found"]) == (row["doc_id"] == 99)
        assert row["clean"] == (
            row["text"] and row["text"].replace("last@example.org", "<EMAIL>")
        )


def test_empty_input(spark):
    assert (
        collect_dicts(make_documents_df(spark, []).select(find_pii_spans("text"))) == []
    )


def test_sample_corpus_report_matches_reference_regexes(spark, data_dir):
    report_by_doc = {
        row["doc_id"]: row
        for row in collect_dicts(personal_data_report(spark, data_dir))
    }
    for document in stored(data_dir, "documents"):
        row = report_by_doc.pop(document["doc_id"])
        base_spans, all_spans = (
            ",".join(
                ":".join(map(str, span))
                for span in find_regex_spans(document["text"], patterns)
            )
            for patterns in (PATTERNS, PATTERNS | ADJOINING_PATTERNS)
        )
        assert row["spans"] == all_spans
        assert row["base_sha256"] == hashlib.sha256(base_spans.encode()).hexdigest()
        assert all(row[f"n_{kind}"] == base_spans.count(kind) for kind in PATTERNS)
    assert not report_by_doc
