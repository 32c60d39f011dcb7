"""Vectorized tokenization and feature extraction for the secret tagger."""

from collections.abc import Iterator, Sequence

import numpy as np

from starsift.llm.texts import counts_to_offsets, hash_prefixes

# Number of values per feature template. 0 is reserved for positions outside the text.
TEMPLATE_SIZE = 1 << 16

_SHAPE_OFFSETS = (-2, -1, 0, 1, 2)
_WORD_OFFSETS = (-4, -3, -2, -1, 0, 1)
NUM_TEMPLATES = len(_SHAPE_OFFSETS) + len(_WORD_OFFSETS) + 3

_PUNCTUATION_CLASS = 64
_CHARACTER_CLASSES = {
    b" \t\n\v\f\r": 0,
    b"0123456789": 1,
    b"abcdef": 2,
    b"ghijklmnopqrstuvwxyz": 2 | 8,
    b"ABCDEF": 4,
    b"GHIJKLMNOPQRSTUVWXYZ": 4 | 8,
    bytes(range(128, 256)): 2 | 8 | 16,
}
_BYTE_TO_CLASS = bytes(
    next(
        (bits for chars, bits in _CHARACTER_CLASSES.items() if byte in chars),
        _PUNCTUATION_CLASS,
    )
    for byte in range(256)
)
_DIGIT, _CAPITAL, _DIGIT_OR_CASE = 1, 4, 7
# Maps each count up to 64 to a roughly logarithmic bucket from 0 to 11.
_LENGTH_BUCKETS = np.searchsorted(
    [0, 1, 2, 3, 5, 7, 11, 15, 19, 27, 39], np.arange(65)
).astype(np.uint16)


class Tokens:
    """A batch of UTF-8 texts tokenized into alphanumeric runs and single punctuation characters.

    ``starts`` and ``stops`` are byte offsets into the concatenated texts. Text ``n`` begins at byte
    ``text_starts[n]``, and its token indices are ``firsts[n]`` to ``firsts[n + 1]`` (exclusive).
    """

    def __init__(self, texts: Sequence[bytes]):
        self._joined = b"\n%b%b" % (b"\n".join(texts), b"\n" * 8)
        self._classes = classes = np.frombuffer(
            self._joined.translate(_BYTE_TO_CLASS), np.uint8
        )
        in_word = (classes != 0) & (classes != _PUNCTUATION_CLASS)
        is_boundary = ~(in_word[1:] & in_word[:-1])
        self.starts = np.flatnonzero(is_boundary & (classes[1:] != 0)) + 1
        self.stops = np.flatnonzero(is_boundary & (classes[:-1] != 0)) + 1
        self.text_starts = counts_to_offsets([len(text) + 1 for text in texts]) + 1
        self.firsts = np.searchsorted(self.starts, self.text_starts)
        self._kinds = np.bitwise_or.reduceat(classes, self.starts).astype(np.uint16)
        self._is_switch = ~is_boundary & (
            (classes[1:] ^ classes[:-1]) & _DIGIT_OR_CASE != 0
        )

    def __len__(self) -> int:
        return len(self.starts)

    def has_digit(self) -> np.ndarray:
        """Return a boolean mask of the tokens that contain a digit."""
        return self._kinds & _DIGIT != 0

    def features(self) -> Iterator[np.ndarray]:
        """Yield an array of per-token values for each of the ``NUM_TEMPLATES`` templates."""
        lengths = self.stops - self.starts
        length_buckets = _LENGTH_BUCKETS.take(lengths, mode="clip")
        first_bytes = np.frombuffer(self._joined, np.uint8).take(self.starts)
        is_attached = self._classes.take(self.starts - 1) != 0
        # A word's shape is its character classes and length bucket; punctuation is its own shape.
        word_shapes = 128 + (self._kinds << 4) + length_buckets
        shapes = np.where(self._kinds == _PUNCTUATION_CLASS, first_bytes, word_shapes)
        yield from self._around(1 + 2 * shapes + is_attached, _SHAPE_OFFSETS)
        yield from self._around(self._words(lengths), _WORD_OFFSETS)

        # Random strings have frequent transitions between digits, uppercase and lowercase.
        transition_tokens = (
            np.searchsorted(self.starts, np.flatnonzero(self._is_switch), "right") - 1
        )
        transition_counts = np.bincount(transition_tokens, minlength=len(self))
        yield 1 + (
            _LENGTH_BUCKETS.take(transition_counts, mode="clip") << 4
        ) + length_buckets

        # Many keys are a group of tokens with no whitespace, e.g. a prefix and a random suffix.
        group_starts = np.flatnonzero(~is_attached)
        group_transitions = _LENGTH_BUCKETS.take(
            np.add.reduceat(transition_counts, group_starts), mode="clip"
        )
        group_shapes = (
            1
            + (np.bitwise_or.reduceat(self._kinds, group_starts) << 4)
            + group_transitions
        )
        yield np.repeat(group_shapes, np.diff(group_starts, append=len(self)))
        yield 1 + np.repeat(
            self._file_kinds(first_bytes) << 7, np.diff(self.firsts)
        ) + self._kinds

    def _words(self, lengths: np.ndarray) -> np.ndarray:
        """Hash the first eight bytes of each lowercased token."""
        hashes = hash_prefixes(self._joined.lower(), self.starts, lengths) >> 48
        return np.maximum(hashes.astype(np.uint16), 1)

    def _file_kinds(self, first_bytes: np.ndarray) -> np.ndarray:
        """Encode each text's assignment, digit and uppercase token rates as low, medium or high."""
        is_assignment = (first_bytes == ord("=")) | (first_bytes == ord(":"))
        categories = np.zeros(len(self.firsts) - 1, np.int64)
        for token_mask in (
            is_assignment,
            self.has_digit(),
            self._kinds & _CAPITAL != 0,
        ):
            counts = np.diff(np.searchsorted(np.flatnonzero(token_mask), self.firsts))
            categories = 3 * categories + np.digitize(
                counts / (np.diff(self.firsts) + 1), (0.02, 0.2)
            )
        return categories.astype(np.uint16)

    def _around(
        self, values: np.ndarray, offsets: Sequence[int]
    ) -> Iterator[np.ndarray]:
        """Yield the context token values at each offset, zero-padded at text boundaries."""
        for offset in offsets:
            shifted = np.roll(values, -offset)
            pad_indices = self.firsts[:, None] + np.arange(
                min(0, -offset), max(0, -offset)
            )
            shifted[pad_indices[(pad_indices >= 0) & (pad_indices < len(self))]] = 0
            yield shifted
