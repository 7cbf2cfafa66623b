from __future__ import annotations

import hashlib
import os
import string
import sys
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from clerkwork.llm.bpe import BytePairCodec, decode_documents, encode_documents
from clerkwork.llm.queries import TOKENIZER_FILE, load_default_codec, token_digests
from clerkwork.llm.texts import lengths_to_offsets
from tests.llm.corpus import (
    assert_clashing_columns_preserved,
    documents,
    create_df,
    prose,
    with_clashing_columns,
)
from tests.support.compare import assert_rows
from tests.support.tables import read_rows


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


@pytest.fixture(scope="module")
def codec() -> BytePairCodec:
    return load_default_codec()


def encode_with_reference(reference: Tokenizer, text: str | None) -> list[int]:
    return reference.encode(text or "", add_special_tokens=False).ids


def assert_encoding_matches_reference(
    codec: BytePairCodec, reference: Tokenizer, texts: list[str]
) -> None:
    ids, offsets = codec.encode(pa.array(texts))
    actual = zip(texts, np.split(ids, offsets[1:-1]))
    assert [
        text[:50]
        for text, token_ids in actual
        if token_ids.tolist() != encode_with_reference(reference, text)
    ] == []
    assert codec.decode(ids, offsets).to_pylist() == texts


def test_whitespace_contractions_and_special_tokens_match_reference(codec, library):
    rng = Random(7)
    parts = [
        *"    ''''stmdSa7½!.\n\t\r\0\x1c\x85\xa0\u3000é語😀\u0301",
        "re",
        "ve",
        "ll",
    ]
    parts += ["<|endoftext|>", "<|end", "oftext|>"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 12))) for _ in range(20_000)]
    assert_encoding_matches_reference(codec, library, texts)


def test_unicode_character_classes_match_reference(codec, library):
    code_points = [
        *range(0xD800),
        *range(0xE000, 0x20000),
        *range(0x20000, sys.maxunicode + 1, 97),
    ]
    texts = [
        "".join(f"{chr(point)}'s" for point in code_points[i : i + 500])
        for i in range(0, len(code_points), 500)
    ]
    assert_encoding_matches_reference(codec, library, texts)


@pytest.mark.parametrize(
    "texts", [[""], ["", ""], ["a"], ["'"], [" "], ["<|endoftext|>"]]
)
def test_empty_and_single_token_texts_match_reference(codec, library, texts):
    assert_encoding_matches_reference(codec, library, texts)


def test_long_words_and_repeated_characters_match_reference(codec, library):
    rng = Random(8)
    char_runs = [char * count for char in "a0 -=\n" for count in (2, 3, 7, 64, 100_001)]
    long_words = [
        "".join(rng.choices(string.ascii_lowercase, k=200_000)),
        prose(rng, 20_000).replace(" ", ""),
    ]
    assert_encoding_matches_reference(codec, library, char_runs + long_words)


def test_decoding_random_ids_matches_reference(codec, library):
    rng = np.random.default_rng(9)
    rows = [
        rng.integers(upper_bound, size=8)
        for upper_bound in (256, 60_000)
        for _ in range(500)
    ]
    decoded = codec.decode(
        np.concatenate(rows), lengths_to_offsets(np.full(len(rows), 8))
    )
    assert decoded.to_pylist() == [
        library.decode(row.tolist(), skip_special_tokens=False) for row in rows
    ]


def test_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError, match="end_of_word_suffix"):
        BytePairCodec.load(
            os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )


@pytest.mark.parametrize("packed", [False, True])
def test_documents_round_trip(spark, codec, library, packed):
    texts = [
        None,
        "",
        "twice",
        "twice",
        "é😀<|endoftext|>",
        prose(Random(10), 300_000),
        "after",
    ]
    docs = with_clashing_columns(documents(spark, texts), "token_ids", "decoded")
    decoded = decode_documents(encode_documents(docs, codec, packed), codec)
    expected = [
        (doc_id, len(encode_with_reference(library, text)), text or "")
        for doc_id, text in enumerate(texts)
    ]
    assert_rows(decoded.select("doc_id", "n_tokens", "decoded"), expected)
    assert_clashing_columns_preserved(decoded)
    assert_rows(encode_documents(documents(spark, []), codec, packed), [])


def test_null_and_unknown_ids_are_skipped(spark, codec):
    ids = create_df(
        spark, "token_ids ARRAY<INT>", [(None,), ([],), ([64, None, -1, 99_999, 65],)]
    )
    assert_rows(decode_documents(ids, codec).select("decoded"), [("",), ("",), ("ab",)])


def test_sample_corpus_digests_match_reference(spark, sample_dir, library):
    def build_expected_row(row: dict) -> tuple:
        ids = encode_with_reference(library, row["text"])
        contents = (
            np.array(ids, "<u4").tobytes(),
            library.decode(ids, skip_special_tokens=False).encode(),
        )
        return (
            row["doc_id"],
            len(ids),
            *(hashlib.sha256(content).hexdigest() for content in contents),
        )

    assert_rows(
        token_digests(spark, sample_dir),
        map(build_expected_row, read_rows(sample_dir, "documents")),
    )
