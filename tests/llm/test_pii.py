"""All addresses, numbers and accounts in these tests are synthetic or published examples."""

from __future__ import annotations

import hashlib
import re
from random import Random

from clerkwork.llm.pii import BASE_RECOGNIZERS, find_pii, redact_pii
from clerkwork.llm.queries import personal_data
from tests.llm.corpus import (
    assert_clashing_columns_preserved,
    assert_no_python_udfs,
    documents,
    with_clashing_columns,
)
from tests.support.compare import assert_rows
from tests.support.tables import read_rows


def digits(text: str) -> list[int]:
    return [int(char) for char in text if char in "0123456789"]


def is_luhn_valid(values: list[int]) -> bool:
    return (
        sum(
            sum(divmod(value * (1 + index % 2), 10))
            for index, value in enumerate(reversed(values))
        )
        % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda match: True),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda match: 14 <= len(digits(match)) <= 19 and is_luhn_valid(digits(match)),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda match: 10 <= len(digits(match)) <= 15),
}


def plain_spans(text: str | None) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def collect_pii_spans(spark, texts: list, **options) -> list[list]:
    return [
        row.pii
        for row in find_pii(documents(spark, texts), **options)
        .orderBy("doc_id")
        .collect()
    ]


def test_base_recognizers_match_reference_on_fuzzed_text(spark):
    rng = Random(6)
    parts = [
        *"01259..  --+@@()a_%é😀\n",
        "255",
        "256",
        "007",
        "10.0.",
        "1.2.3.4",
        "x.org",
    ]
    parts += ["4111", "1111 1111", "+49 30"]
    texts = [
        None,
        "",
        "a@b.c_d@e.f",
        *("".join(rng.choices(parts, k=60)) for _ in range(3000)),
    ]
    expected = list(map(plain_spans, texts))
    assert {span[0] for spans in expected for span in spans} == set(REFERENCE_RULES)
    assert [
        [span[:3] for span in spans]
        for spans in collect_pii_spans(spark, texts, recognizers=BASE_RECOGNIZERS)
    ] == expected


def test_matches_are_validated_and_scored_by_context(spark):
    cases = {
        "pay GB82 WEST 1234 5698 7654 32 now": [("iban", 80)],
        "IBAN: DE89370400440532013000.": [("iban", 100)],
        "pay GB83 WEST 1234 5698 7654 32 now": [],
        "Visa 4111 1111 1111 1111": [("card", 95)],
        "4111-1111-1111-1111 is the order": [("card", 55)],
        "4111 1111 1111 1112": [],
        "version 1.2.3.4": [("ip", 50)],
        "at 2001:db8::8a2e:370:7334, 2024:10:30": [("ipv6", 55)],
        "078-05-1120": [("ssn", 55)],
        "invoice 078-05-1120 or 000-05-1120": [],
        "Téléphone (202) 555-0143": [("local_phone", 60)],
        "hotel 202-555-0143": [],
        "call +1 (202) 555-0143": [("phone", 90)],
    }
    assert [
        [(span.kind, span.score) for span in spans]
        for spans in collect_pii_spans(spark, list(cases))
    ] == [*cases.values()]


def test_adjacent_tokens_do_not_prevent_iban_or_card_detection(spark):
    cases = {
        "ES91 2100 0418 4502 0005 1332 BIC CAIXESBB": "[IBAN] BIC CAIXESBB",
        "BE68539007547034 250 EUR": "[IBAN] 250 EUR",
        "AT61 1904 3002 3457 3201 NO93 8601 1117 947": "[IBAN] [IBAN]",
        "4111 1111 1111 1111 12/29 123 thanks": "[DATED_CARD] thanks",
        "3782 822463 10005 01/2030.": "[DATED_CARD].",
        "card 7 4111111111111111 or so": "card 7 [LISTED_CARD] or so",
        "4111 1111 1111 1112 12/29": "4111 1111 1111 1112 12/29",
        "sizes 7 4111 1111 1111 1111": "sizes 7 4111 1111 1111 1111",
        "credit 2019 2020 2021 2022 2023": "credit 2019 2020 2021 2022 2023",
    }
    assert [
        row.text
        for row in redact_pii(documents(spark, cases)).orderBy("doc_id").collect()
    ] == [*cases.values()]


def test_redacts_all_pii_spans_and_preserves_other_text(spark):
    filler = "é😀\n" * 700
    cases = {
        None: None,
        "": "",
        "nothing in 2024": "nothing in 2024",
        "a@example.org": "[EMAIL]",
        "x 10.0.0.1@example.org 10.0.0.2": "x [EMAIL] [IP]",
        "+1 202 555 0143@example.org!": "[PHONE]!",
        f"{filler}10.0.0.1{filler}": f"{filler}[IP]{filler}",
        "😀 a@example.org " * 30_000: "😀 [EMAIL] " * 30_000,
        "7" * 300_000
        + " @ "
        + "a" * 300_000
        + " a@b"
        + ".c" * 100_000: "7" * 300_000
        + f" @ {'a' * 300_000} [EMAIL]",
    }
    docs = with_clashing_columns(documents(spark, [*cases, *cases]), "pii")
    redacted = redact_pii(docs)
    assert redacted.columns == docs.columns
    assert [row.text for row in redacted.orderBy("doc_id").collect()] == [
        *cases.values()
    ] * 2


def test_preserves_extra_columns_and_handles_empty_input(spark):
    assert_clashing_columns_preserved(
        find_pii(with_clashing_columns(documents(spark, ["a"]), "pii"))
    )
    assert_rows(redact_pii(documents(spark, [])), [])


def test_sample_corpus_matches_reference_without_python_udfs(spark, sample_dir):
    def build_expected_row(row: dict) -> tuple:
        spans = plain_spans(row["text"])
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES]
        return (
            row["doc_id"],
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
        )

    result = personal_data(spark, sample_dir)
    assert_no_python_udfs(result)
    assert_rows(result, map(build_expected_row, read_rows(sample_dir, "documents")))
