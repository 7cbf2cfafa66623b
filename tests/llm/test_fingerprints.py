from __future__ import annotations

from os.path import commonprefix
from random import Random

from pyspark.sql.functions import lit, sequence

from clerkwork.llm.fingerprints import (
    HASH_PARAMS,
    longest_common_extension,
    fingerprint_documents,
    span_fingerprints,
)
from tests.llm.corpus import (
    assert_clashing_columns_preserved,
    documents,
    create_df,
    prose,
    with_clashing_columns,
)
from tests.support.compare import assert_rows


def reference_fingerprint(text: str) -> str:
    def polynomial_hash(modulus: int, base: int) -> int:
        value = 0
        for char in reversed(text):
            value = (value * base + ord(char) + 1) % modulus
        return value

    return "".join(
        f"{value:08x}"
        for value in (len(text), *(polynomial_hash(*params) for params in HASH_PARAMS))
    )


def reference_comparison(a: str, b: str) -> tuple:
    prefix_len = len(commonprefix([a, b]))
    suffix_len = len(commonprefix([a[::-1], b[::-1]]))
    similarity = (
        1.0
        if a == b
        else min(prefix_len + suffix_len, len(a), len(b)) / max(len(a), len(b))
    )
    return (
        reference_fingerprint(a),
        reference_fingerprint(b),
        prefix_len,
        suffix_len,
        similarity,
    )


def test_fingerprints_and_common_prefix_suffix_match_reference(spark):
    rng = Random(11)
    long_text = prose(rng, 100_000)
    max_chars = "\U0010ffff" * 2048

    def make_short_text() -> str:
        return "".join(rng.choices("ab\0😀", k=rng.randint(0, 6)))

    pairs = [(make_short_text(), make_short_text()) for _ in range(300)]
    pairs += [
        (None, None),
        (None, ""),
        ("a", None),
        ("aa", "aaa"),
        (max_chars, max_chars),
        (max_chars, max_chars[1:]),
    ] * 2
    pairs += [
        (long_text, long_text[:-1] + "?"),
        (long_text, long_text[:70_000] + "?" + long_text[70_000:]),
    ]
    docs = with_clashing_columns(
        create_df(spark, "text STRING, old STRING", pairs), "fingerprint", "change"
    )
    result = fingerprint_documents(docs, compare={"change": "old"})
    assert_rows(
        result.select("fingerprint", "change.*"),
        [reference_comparison(a or "", b or "") for a, b in pairs],
    )
    assert_clashing_columns_preserved(result)


def test_longest_common_extension_at_arbitrary_offsets(spark):
    rng = Random(12)
    a, b = ("".join(rng.choices("a😀", [9, 1], k=1500)) for _ in range(2))
    offsets = [(rng.randint(0, 1500), rng.randint(0, 1500)) for _ in range(200)]
    expected = [(i, j, len(commonprefix([a[i:], b[j:]]))) for i, j in offsets] + [
        (None, 0, 0),
        (-1, 0, 0),
        (0, 9999, 0),
    ]
    df = create_df(
        spark,
        "a STRING, i INT, b STRING, j INT",
        [(a, i, b, j) for i, j, _ in expected],
    )
    assert_rows(
        df.select("i", "j", longest_common_extension("a", df.i, "b", df.j)), expected
    )


def test_span_fingerprints_are_equal_iff_spans_are_equal(spark):
    rng = Random(13)
    texts = [None, "ab", *("".join(rng.choices("aé", k=1100)) for _ in range(2))]
    hashed = documents(spark, texts).select(
        "text", span_fingerprints("text", sequence(lit(0), lit(1100)), 8)
    )
    pairs = {
        ((text or "")[i : i + 8], value)
        for text, values in hashed.collect()
        for i, value in enumerate(values)
    }
    assert all((value is None) == (len(span) < 8) for span, value in pairs)
    valid_pairs = [pair for pair in pairs if pair[1] is not None]
    assert (
        len(valid_pairs)
        == len({span for span, _ in valid_pairs})
        == len({value for _, value in valid_pairs})
        > 200
    )


def test_handles_invalid_utf8_and_empty_input(spark):
    invalid_df = spark.sql("SELECT CAST(X'61FF' AS STRING) AS text")
    assert_rows(
        fingerprint_documents(invalid_df).select("fingerprint"),
        [(reference_fingerprint("a\ufffd"),)],
    )
    assert_rows(fingerprint_documents(documents(spark, [])), [])
