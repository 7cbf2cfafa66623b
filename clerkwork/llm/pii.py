"""Detect and mask PII using only native Spark expressions.

A regex finds candidate spans, a check such as Luhn or mod-97 validates them, and context words raise or lower
their score. All work is row-local and takes near-linear time in the text length, regardless of the number of spans.
"""

from __future__ import annotations

import operator
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    concat,
    concat_ws,
    conv,
    forall,
    get,
    greatest,
    left,
    lit,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    right,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    upper,
    when,
)

from clerkwork.llm.expressions import let, prefix_scan
from clerkwork.llm.texts import whole_text
from clerkwork.operators.frames import column_named

MIN_SCORE = 50
CONTEXT_POINTS = 20
CONTEXT_BEFORE, CONTEXT_AFTER = 40, 20
_PAGE_CHARS = 1024
_SPAN_FIELDS = ("kind", "start", "end", "score")

# Country codes by IBAN length (ISO 13616).
IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI FO GL NL",
    19: "MK SI",
    20: "AT BA EE KZ LT LU XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "PT",
    26: "IS TR",
    27: "FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HU LB PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU",
    31: "MT SC",
}
# Known countries match a fixed length. The fallback for other countries may consume a trailing word such as EUR.
_IBAN_PATTERNS = (
    *(
        rf"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?:\x20?[A-Z0-9]){{{length - 4}}}"
        for length, countries in IBAN_COUNTRIES.items()
    ),
    r"[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?",
)
# Prefixes and digit groupings of the major card networks, used to distinguish a card from adjacent numbers.
_ISSUED_CARD_PATTERN = (
    r"(?:(?:2[2-7]|35|4[0-9]|5[1-5]|6[0-9])[0-9]{2}(?:[\x20-]?[0-9]{4}){3}"
    r"|3[47][0-9]{2}[\x20-]?[0-9]{6}[\x20-]?[0-9]{5})"
)


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one kind of PII. Scores range from 0 to 100.

    Matches of ``pattern`` are leftmost and non-overlapping; a match that fails ``confirm`` is dropped and not
    retried. The ``clue`` regex is a prefilter: texts that do not match it are skipped.
    """

    kind: str
    pattern: str
    clue: str
    confirm: Callable[[Column], Column]
    score: int
    words_for: Sequence[str] = ()
    words_against: Sequence[str] = ()


def passes_luhn(digits: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        value = digit.cast("int") * (1 + index % 2)
        return when(value > 9, value - 9).otherwise(value)

    terms = transform(split(reverse(digits), ""), weight_digit)
    return aggregate(terms, lit(0), lambda total, term: total + term) % 10 == 0


def passes_mod97(account: Column) -> Column:
    """Check ISO 7064 mod-97: move the first four characters to the end, map letters to 10-35, expect remainder 1."""

    def update_remainder(remainder: Column, char: Column) -> Column:
        value = conv(char, 36, 10).cast("int")
        return (remainder * when(value > 9, 100).otherwise(10) + value) % 97

    rotated = concat(substr(account, lit(5)), left(account, lit(4)))
    return aggregate(split(rotated, ""), lit(0), update_remainder) == 1


def _extract_digits(match: Column) -> Column:
    return regexp_replace(match, "[^0-9]", "")


def _is_card(match: Column) -> Column:
    return when(
        F.length(_extract_digits(match)).between(14, 19),
        passes_luhn(_extract_digits(match)),
    ).otherwise(False)


def _has_card_prefix(match: Column) -> Column:
    return _is_card(regexp_extract(match, _ISSUED_CARD_PATTERN, 0))


def _is_iban(match: Column) -> Column:
    account = replace(match, lit(" "))
    return (F.length(account) >= 15) & passes_mod97(account)


def _is_ipv4(match: Column) -> Column:
    return forall(
        split(match, r"\."),
        lambda octet: octet.rlike("^0*+(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])?$"),
    )


def _is_ipv6(match: Column) -> Column:
    groups = regexp_count(match, lit("[^:]+"))
    double_colons = regexp_count(match, lit("::"))
    return ((double_colons == 0) & (groups == 8)) | (
        (double_colons == 1) & (groups < 8)
    )


def _is_phone(match: Column) -> Column:
    return F.length(_extract_digits(match)).between(10, 15)


def _is_ssn(match: Column) -> Column:
    return ~match.rlike("^(000|666|9)|-00-|-0000$")


def _always_valid(match: Column) -> Column:
    return lit(True)


_CARD_CONTEXT_WORDS = (
    "card",
    "credit",
    "debit",
    "visa",
    "mastercard",
    "karte",
    "carte",
    "tarjeta",
)
_PHONE_CONTEXT_WORDS = (
    "phone",
    "tel",
    "telephone",
    "mobile",
    "call",
    "fax",
    "telefon",
    "téléphone",
    "teléfono",
)
_NEGATIVE_CONTEXT_WORDS = ("order", "invoice", "serial", "tracking", "isbn", "sku")

# These recognizers reach MIN_SCORE in any context. Possessive quantifiers and anchored starts find the same
# matches as the plain patterns, without rescanning long character runs or overflowing the stack on them.
BASE_RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        clue="@",
        confirm=_always_valid,
        score=80,
        words_for=("email", "mail", "contact", "correo", "courriel"),
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        clue="[0-9]",
        confirm=_is_ipv4,
        score=70,
        words_for=("ip", "address", "host", "client", "server"),
        words_against=("version", "release", "build", "section"),
    ),
    Recognizer(
        "card",
        r"[0-9](?:[\x20-]?[0-9]){13,}+",
        clue="[0-9]",
        confirm=_is_card,
        score=75,
        words_for=_CARD_CONTEXT_WORDS,
        words_against=_NEGATIVE_CONTEXT_WORDS,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        clue="[0-9]",
        confirm=_is_phone,
        score=70,
        words_for=_PHONE_CONTEXT_WORDS,
        words_against=_NEGATIVE_CONTEXT_WORDS,
    ),
)

RECOGNIZERS = (
    *BASE_RECOGNIZERS,
    Recognizer(
        "dated_card",
        rf"(?<![0-9]){_ISSUED_CARD_PATTERN}[\x20-](?:0[1-9]|1[0-2])/(?:20)?[0-9]{{2}}(?:\x20[0-9]{{3,4}})?(?![0-9])",
        clue="[0-9]",
        confirm=_has_card_prefix,
        score=80,
        words_for=_CARD_CONTEXT_WORDS,
    ),
    Recognizer(
        "listed_card",
        rf"(?=[0-9])(?:(?<=[0-9][\x20-]){_ISSUED_CARD_PATTERN}(?![0-9])|(?<![0-9]){_ISSUED_CARD_PATTERN}(?=[\x20-][0-9]))",
        clue="[0-9]",
        confirm=_is_card,
        score=40,
        words_for=_CARD_CONTEXT_WORDS,
        words_against=_NEGATIVE_CONTEXT_WORDS,
    ),
    Recognizer(
        "iban",
        rf"(?=[A-Z]{{2}}[0-9])\b(?:{'|'.join(_IBAN_PATTERNS)})\b",
        clue="[0-9]",
        confirm=_is_iban,
        score=80,
        words_for=("iban", "account", "bank", "konto", "compte", "cuenta"),
    ),
    Recognizer(
        "ipv6",
        r"(?<![\w:])[23][0-9A-Fa-f]{3}(?:::?[0-9A-Fa-f]{1,4}){1,7}(?!:?\w)",
        clue="[0-9]",
        confirm=_is_ipv6,
        score=55,
        words_for=("ip", "ipv6", "address", "host", "client", "server"),
    ),
    Recognizer(
        "ssn",
        r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        clue="[0-9]",
        confirm=_is_ssn,
        score=55,
        words_for=("ssn", "social security", "taxpayer"),
        words_against=_NEGATIVE_CONTEXT_WORDS,
    ),
    Recognizer(
        "local_phone",
        r"(?<![\w+])(?<![0-9][\x20.-])(?:\([0-9]{3}\)\x20?|[0-9]{3}[\x20.-])[0-9]{3}[\x20.-][0-9]{4}(?![\w-])",
        clue="[0-9]",
        confirm=_always_valid,
        score=40,
        words_for=_PHONE_CONTEXT_WORDS,
        words_against=_NEGATIVE_CONTEXT_WORDS,
    ),
)


def pii_spans(
    text: Column,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: int = MIN_SCORE,
) -> Column:
    """Return an array of ``(kind, start, end, score)`` spans, sorted by start and then by ``recognizers`` order.

    Offsets are zero-based code point indices with an exclusive end. Spans of different kinds may overlap.
    """

    def find_spans(full_text: Column) -> Column:
        ranked = sorted(enumerate(recognizers), key=lambda entry: entry[1].clue)
        candidates = [
            when(
                full_text.rlike(prefilter),
                concat(*(_find_recognizer_spans(full_text, *entry) for entry in group)),
            ).otherwise(array())
            for prefilter, group in groupby(ranked, key=lambda entry: entry[1].clue)
        ]
        valid_spans = sort_array(
            F.filter(concat(*candidates), lambda span: span.score >= min_score)
        )
        return transform(
            valid_spans,
            lambda span: struct(*(span[name].alias(name) for name in _SPAN_FIELDS)),
        )

    return let(text, find_spans)


def _find_recognizer_spans(text: Column, rank: int, recognizer: Recognizer) -> Column:
    """Return a span per match, with a null score if invalid. Offsets and context come from the gaps between matches."""

    def build_spans(matches: Column, gaps: Column) -> Column:
        def build_span(end: Column, index: Column) -> Column:
            match = matches[index]
            context = [
                right(gaps[index], lit(CONTEXT_BEFORE)),
                left(gaps[index + 1], lit(CONTEXT_AFTER)),
            ]
            return struct(
                (end - F.length(match)).alias("start"),
                lit(rank).alias("rank"),
                end.alias("end"),
                lit(recognizer.kind).alias("kind"),
                when(
                    recognizer.confirm(match),
                    _score_match(recognizer, concat_ws(" ", *context)),
                ).alias("score"),
            )

        segment_lengths = transform(
            matches, lambda match, index: F.length(gaps[index]) + F.length(match)
        )
        return transform(prefix_scan(segment_lengths, operator.add), build_span)

    def locate_matches(matches: Column) -> Column:
        spans = let(
            split(text, recognizer.pattern), lambda gaps: build_spans(matches, gaps)
        )
        return when(size(matches) > 0, spans).otherwise(array())

    return let(regexp_extract_all(text, lit(recognizer.pattern), 0), locate_matches)


def _score_match(recognizer: Recognizer, context: Column) -> Column:
    score = lit(recognizer.score)
    for words, points in (
        (recognizer.words_for, CONTEXT_POINTS),
        (recognizer.words_against, -CONTEXT_POINTS),
    ):
        if words:
            score += when(
                context.rlike(rf"(?iU)\b(?:{'|'.join(map(re.escape, words))})\b"),
                points,
            ).otherwise(0)
    return score


def mask_spans(text: Column, spans: Column) -> Column:
    """Replace each of the ``pii_spans`` in ``text`` with ``[KIND]``. Overlapping spans share the first span's mask."""

    def build_masked_text(pages: Column, max_ends: Column) -> Column:
        def get_gap_before(index: Column, end: Column) -> Column:
            return _paged_substring(
                pages, coalesce(get(max_ends, index - 1), lit(0)), end
            )

        def mask_span(span: Column, index: Column) -> Column:
            overlaps = get(max_ends, index - 1) > span.start
            mask = concat(lit("["), upper(span.kind), lit("]"))
            return when(overlaps, "").otherwise(
                concat(get_gap_before(index, span.start), mask)
            )

        return concat(
            array_join(transform(spans, mask_span), ""),
            get_gap_before(size(spans), F.length(text)),
        )

    paged_text = regexp_extract_all(text, lit(f"(?s).{{1,{_PAGE_CHARS}}}+"), 0)
    return let(
        paged_text,
        lambda pages: let(
            prefix_scan(spans["end"], greatest),
            lambda max_ends: build_masked_text(pages, max_ends),
        ),
    )


def _paged_substring(pages: Column, start: Column, end: Column) -> Column:
    """Extract a substring from fixed-length pages, so Spark does not rescan the text from its start on every call."""
    first, last = ((offset / _PAGE_CHARS).cast("int") for offset in (start, end))
    return array_join(F.slice(pages, first + 1, last - first + 1), "").substr(
        start % _PAGE_CHARS + 1, end - start
    )


def find_pii(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: int = MIN_SCORE,
    text: str = "text",
) -> DataFrame:
    """Add ``pii``, the ``pii_spans`` of each full text, computed per row. Null or empty texts have no spans."""
    return docs.withColumn("pii", pii_spans(whole_text(text), recognizers, min_score))


def redact_pii(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: int = MIN_SCORE,
    text: str = "text",
) -> DataFrame:
    """Mask the spans that ``find_pii`` detects in column ``text``. Texts without PII, including nulls, are unchanged."""

    def redact(spans: Column) -> Column:
        return when(size(spans) > 0, mask_spans(whole_text(text), spans)).otherwise(
            column_named(text)
        )

    return docs.withColumn(
        text, let(pii_spans(whole_text(text), recognizers, min_score), redact)
    )
