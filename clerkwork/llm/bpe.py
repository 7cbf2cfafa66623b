"""Vectorized byte-level byte pair encoding (BPE).

The distinct words in a few megabytes of text are stored in one flat symbol array. Each round merges the
lowest-ranked pair in every word. Ranks are looked up by binary search over the sorted pair keys.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from clerkwork.llm.expressions import with_struct_fields
from clerkwork.llm.texts import (
    binary_array,
    code_points,
    flatten_bytes,
    lengths_to_offsets,
    pieces,
    text_udf,
    whole_text,
)
from clerkwork.llm.word_splitting import WordSplitter
from clerkwork.operators.frames import column_named
from clerkwork.runtime.tasks import batch_udf

_NO_MERGE = np.iinfo(np.int32).max
_BATCH_BYTES = 2 << 20


@dataclass(frozen=True, eq=False)
class BytePairCodec:
    """A BPE vocabulary and its merge rules.

    ``merged_ids`` is indexed by rank, and ``pair_ranks`` is aligned with the sorted ``pair_keys``.
    """

    token_bytes: pa.Array
    byte_ids: np.ndarray
    pair_keys: np.ndarray
    pair_ranks: np.ndarray
    merged_ids: np.ndarray
    added_ids: dict[str, int]

    @classmethod
    def load(cls, path: str | Path) -> BytePairCodec:
        """Load a byte-level BPE file in the ``tokenizers`` library format. The file is only needed on the driver."""
        config = json.loads(Path(path).read_bytes())
        _validate_byte_level_config(config)
        vocabulary = config["model"]["vocab"]
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        ]
        keys = np.array(
            [vocabulary[left] << 32 | vocabulary[right] for left, right in merges],
            np.int64,
        )
        added_ids = {token["content"]: token["id"] for token in config["added_tokens"]}
        alphabet = _byte_alphabet()
        char_to_byte = {ord(char): byte for byte, char in enumerate(alphabet)}
        id_to_bytes = {
            token_id: (
                token.encode()
                if token in added_ids
                else token.translate(char_to_byte).encode("latin-1")
            )
            for token, token_id in (vocabulary | added_ids).items()
        }
        return cls(
            token_bytes=pa.array(
                [
                    id_to_bytes.get(token_id, b"")
                    for token_id in range(max(id_to_bytes) + 1)
                ],
                pa.binary(),
            ),
            byte_ids=np.array([vocabulary[char] for char in alphabet], np.int32),
            pair_keys=np.sort(keys),
            pair_ranks=np.argsort(keys).astype(np.int32),
            merged_ids=np.array(
                [vocabulary[left + right] for left, right in merges], np.int32
            ),
            added_ids=added_ids,
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode ``texts`` into a flat array of token IDs and per-text offsets. Texts must not be null."""
        data, text_offsets = flatten_bytes(texts)
        word_offsets = np.append(self._word_starts(texts, data), len(data))
        words = binary_array(data, word_offsets).dictionary_encode()
        ids, id_offsets = self._encode_words(words.dictionary)
        ids_per_word = pa.LargeListArray.from_arrays(id_offsets, ids).take(
            words.indices
        )
        return (
            ids_per_word.values.to_numpy(),
            ids_per_word.offsets.to_numpy()[word_offsets.searchsorted(text_offsets)],
        )

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode the output of ``encode`` back to text. Unknown IDs are skipped, and invalid UTF-8 becomes U+FFFD."""
        in_vocab = (ids >= 0) & (ids < len(self.token_bytes))
        data, token_offsets = flatten_bytes(
            self.token_bytes.take(pa.array(ids, mask=~in_vocab))
        )
        texts = binary_array(data, token_offsets[offsets])
        return pa.array(
            [text.decode(errors="replace") for text in texts.to_pylist()], pa.string()
        )

    @cached_property
    def _splitter(self) -> WordSplitter:
        return WordSplitter()

    @cached_property
    def _joinable(self) -> np.ndarray:
        """Lookup table of the byte pairs that are adjacent in at least one token.

        A long word can be split between any other pair without changing its tokenization.
        """
        data, offsets = flatten_bytes(self.token_bytes)
        interior_idx = np.delete(np.arange(len(data) + 1), offsets)
        joinable = np.zeros((256, 256), bool)
        joinable[data[interior_idx - 1], data[interior_idx]] = True
        return joinable

    def _word_starts(self, texts: pa.Array, data: np.ndarray) -> np.ndarray:
        """Return the start offset of each word in ``data``. An added token counts as a single word."""
        codepoints, offsets = code_points(texts)
        added_spans = self._find_added_tokens(str(data, "utf-8"), offsets)
        is_start = self._splitter.word_starts(
            codepoints, np.append(offsets, added_spans.ravel())
        )
        for start, end in added_spans:
            is_start[start + 1 : end] = False
        return np.flatnonzero(data & 0xC0 != 0x80)[np.flatnonzero(is_start)]

    def _find_added_tokens(self, joined_text: str, offsets: np.ndarray) -> np.ndarray:
        candidates = sorted(
            (token for token in self.added_ids if token in joined_text),
            key=len,
            reverse=True,
        )
        pattern = re.compile("|".join(map(re.escape, candidates)))
        text_bounds = pairwise(offsets.tolist()) if candidates else ()
        spans = [
            match.span()
            for start, end in text_bounds
            for match in pattern.finditer(joined_text, start, end)
        ]
        return np.array(spans, np.int64).reshape(-1, 2)

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = flatten_bytes(words)
        is_start = np.ones(len(data), bool)
        is_start[1:] = ~self._joinable[data[:-1], data[1:]]
        is_start[offsets[:-1]] = True
        id_at_byte = self._merge(self.byte_ids[data], is_start)
        word_indices = pc.index_in(
            pa.array([token.encode() for token in self.added_ids], pa.binary()), words
        )
        for word_idx, added_id in zip(
            word_indices.to_pylist(), self.added_ids.values()
        ):
            if word_idx is not None:
                id_at_byte[offsets[word_idx] : offsets[word_idx + 1]] = -1
                id_at_byte[offsets[word_idx]] = added_id
        token_starts = np.flatnonzero(id_at_byte >= 0)
        return id_at_byte[token_starts], token_starts.searchsorted(offsets)

    def _merge(self, symbols: np.ndarray, is_start: np.ndarray) -> np.ndarray:
        """Apply BPE merges within each word, where ``is_start`` marks the first symbol of a word.

        Return an array with each token's ID at the position of its first byte and -1 elsewhere.
        """
        result = np.full(len(symbols), -1, np.int32)
        byte_idx = np.arange(len(symbols), dtype=np.int32)
        ranks, changed = np.empty_like(symbols), np.ones(len(symbols), bool)
        while len(symbols):
            ranks[changed] = _NO_MERGE
            stale_idx = np.flatnonzero((changed[:-1] | changed[1:]) & ~is_start[1:])
            ranks[stale_idx] = self._ranks(symbols[stale_idx], symbols[stale_idx + 1])

            starts = np.flatnonzero(is_start)
            min_ranks = np.repeat(
                np.minimum.reduceat(ranks, starts), np.diff(starts, append=len(symbols))
            )
            is_active = min_ranks != _NO_MERGE
            finished_idx = np.flatnonzero(~is_active)
            result[byte_idx[finished_idx]] = symbols[finished_idx]

            merge_idx = np.flatnonzero((ranks == min_ranks) & is_active)
            # When occurrences of a pair overlap, as in "aaaa", merge every other one, starting from the left.
            run_starts = np.maximum.accumulate(
                np.where(np.diff(merge_idx, prepend=-2) > 1, merge_idx, 0)
            )
            merge_idx = merge_idx[(merge_idx - run_starts) & 1 == 0]
            symbols[merge_idx] = self.merged_ids[ranks[merge_idx]]
            changed = np.zeros(len(symbols), bool)
            changed[merge_idx], is_active[merge_idx + 1] = True, False
            active_idx = np.flatnonzero(is_active)
            symbols, byte_idx, ranks, is_start, changed = (
                a.take(active_idx)
                for a in (symbols, byte_idx, ranks, is_start, changed)
            )
        return result

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Look up the merge rank of each pair, or ``_NO_MERGE`` if it has none. Each distinct pair is searched once."""
        pairs = pa.array(left.astype(np.int64) << 32 | right).dictionary_encode()
        keys = pairs.dictionary.to_numpy()
        key_idx = self.pair_keys.searchsorted(keys)
        found = self.pair_keys.take(key_idx, mode="clip") == keys
        return np.where(
            found, self.pair_ranks.take(key_idx, mode="clip"), _NO_MERGE
        ).take(pairs.indices)


def _byte_alphabet() -> list[str]:
    """Return the byte-to-Unicode mapping used by tokenizer files.

    Visible Latin-1 characters map to themselves, and all other bytes map to code points starting at U+0100.
    """
    remapped_bytes = [
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    ]
    return [
        chr(256 + remapped_bytes.index(byte) if byte in remapped_bytes else byte)
        for byte in range(256)
    ]


def _validate_byte_level_config(config: dict) -> None:
    """Reject unsupported tokenizer options. Truncation and padding are ignored, as texts are always encoded in full."""
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    unsupported = {
        "no merges": not model.get("merges"),
        "a normalizer": config.get("normalizer"),
        "another pre-tokenizer": pre_tokenizer.get("type") != "ByteLevel"
        or not pre_tokenizer.get("use_regex", True),
        "add_prefix_space": pre_tokenizer.get("add_prefix_space"),
        **{option: model.get(option) for option in model_options},
        **{
            option: any(token.get(option) for token in config["added_tokens"])
            for option in token_options
        },
    }
    if violations := [name for name, used in unsupported.items() if used]:
        raise ValueError(
            f"Not a plain byte-level BPE tokenizer: it has {', '.join(violations)}"
        )


def encode_documents(
    docs: DataFrame,
    codec: BytePairCodec,
    packed: bool = False,
    decode: bool = False,
    text: str = "text",
) -> DataFrame:
    """Tokenize each text in full and add ``token_ids`` and ``n_tokens``, matching the ``tokenizers`` library.

    The IDs are an array or, if ``packed``, a binary value of little-endian unsigned 32-bit integers. With ``decode``,
    the same pass adds the round-tripped text as ``decoded``. No special tokens are inserted, but a special token's
    string within a text is encoded as that token. Null or empty text yields no tokens. Rows are encoded independently.
    """

    def encode_batch(texts: pa.Array) -> pa.Array:
        ids, offsets = codec.encode(texts)
        fields = {
            "token_ids": (
                binary_array(ids.astype("<u4"), offsets)
                if packed
                else pa.ListArray.from_arrays(offsets, ids)
            ),
            "n_tokens": np.diff(offsets),
        }
        if decode:
            fields["decoded"] = codec.decode(ids, offsets)
        return pa.record_batch(fields).to_struct_array()

    schema = f"token_ids {'binary' if packed else 'array<int>'}, n_tokens long{', decoded string' if decode else ''}"
    return with_struct_fields(
        docs, text_udf(encode_batch, schema, whole_text(text), piece_bytes=_BATCH_BYTES)
    )


def decode_documents(
    docs: DataFrame, codec: BytePairCodec, token_ids: str = "token_ids"
) -> DataFrame:
    """Decode array or packed IDs from ``encode_documents`` into a ``decoded`` column, keeping special tokens.

    Null input yields an empty string. Null and unknown IDs are skipped, as are trailing bytes after packed IDs.
    """

    def decode_batch(values: pa.Array) -> Iterator[pa.Array]:
        ids, offsets = _unpack_token_ids(values)
        for rows in pieces(np.diff(offsets), _BATCH_BYTES // 4):
            bounds = offsets[rows.start : rows.stop + 1]
            yield codec.decode(ids[bounds[0] : bounds[-1]], bounds - bounds[0])

    return docs.withColumn(
        "decoded", batch_udf(decode_batch, "string", column_named(token_ids))
    )


def _unpack_token_ids(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    if pa.types.is_list(values.type):
        lengths = pc.list_value_length(values).fill_null(0).to_numpy()
        return values.flatten().fill_null(-1).to_numpy(), lengths_to_offsets(lengths)
    rows = [
        np.frombuffer(packed, "<u4", len(packed) // 4)
        for packed in values.fill_null(b"").to_pylist()
    ]
    return np.concatenate(rows), lengths_to_offsets(
        np.array([len(row) for row in rows])
    )
