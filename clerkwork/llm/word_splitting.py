r"""Vectorized pre-tokenization for byte-level BPE.

Word boundaries are found by comparing the classes of adjacent characters, and match those of the standard regex:

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+
"""

from __future__ import annotations

import sys

import numpy as np
from tokenizers import pre_tokenizers

CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
_UNKNOWN, _LETTER, _NUMBER, _SPACE, _OTHER = range(5)


class WordSplitter:
    """Finds word boundaries, caching the character class of each code point it encounters."""

    def __init__(self):
        self._classes = np.full(sys.maxunicode + 1, _UNKNOWN, np.uint8)

    def word_starts(
        self, codepoints: np.ndarray, text_starts: np.ndarray
    ) -> np.ndarray:
        """Return a boolean mask of the code points that start a word. Words never cross an offset in ``text_starts``."""
        classes = self._classify(codepoints)
        is_text_boundary = np.zeros(len(codepoints) + 1, bool)
        is_text_boundary[text_starts] = is_text_boundary[-1] = True

        is_word_start = is_text_boundary.copy()
        is_word_start[1:-1] |= (classes[1:] != classes[:-1]) & (
            codepoints[:-1] != ord(" ")
        )
        # Split off the last whitespace character before a word; if it is a space, it becomes that word's prefix.
        is_word_start[:-2] |= (
            (classes[:-1] == _SPACE) & (classes[1:] != _SPACE) & ~is_text_boundary[1:-1]
        )

        apostrophes = np.flatnonzero((codepoints == ord("'")) & is_word_start[:-1])
        for suffix in CONTRACTIONS:
            matches = apostrophes
            for offset, letter in enumerate(suffix, start=1):
                matches = matches[~is_text_boundary[matches + offset]]
                matches = matches[codepoints[matches + offset] == ord(letter)]
            is_word_start[matches + 1], is_word_start[matches + 1 + len(suffix)] = (
                False,
                True,
            )
        return is_word_start[:-1]

    def _classify(self, codepoints: np.ndarray) -> np.ndarray:
        classes = self._classes.take(codepoints)
        is_uncached = classes == _UNKNOWN
        for codepoint in np.flatnonzero(np.bincount(codepoints[is_uncached])):
            self._classes[codepoint] = _classify_char(chr(codepoint))
        classes[is_uncached] = self._classes[codepoints[is_uncached]]
        return classes


def _classify_char(char: str) -> int:
    """Classify a character using the tokenizers library, since character classes depend on the Unicode version."""
    pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    for char_class, example in ((_LETTER, "a"), (_NUMBER, "1"), (_SPACE, "\t")):
        if len(pre_tokenizer.pre_tokenize_str(example + char)) == 1:
            return char_class
    return _OTHER
