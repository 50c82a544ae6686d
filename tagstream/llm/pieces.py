"""Cuts texts where no token can cross, so that a tokenizer sees each distinct piece once.

Words repeat, and the tokens of a piece depend on the piece alone. Each task therefore finds
its pieces by hash, tokenizes those it hasn't met, and looks up the rest.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from tagstream.llm import words

#: A worker forgets its pieces when it holds more than so many; this changes speed, not results.
REMEMBERED = 1_500_000

_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def piece_hashes(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes from each start to the next."""
    values = _VALUES[data]
    values *= words._power(words._BASE, len(data))
    return words.mix(np.add.reduceat(values, starts) * words._power(words._INVERSE, len(data))[starts])


class Remembered:
    """What ``tokenize`` makes of pieces: arrays of token ids, one after the other, and their lengths."""

    def __init__(self, tokenize: Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]]) -> None:
        self.tokenize = tokenize
        self._forget()

    def _forget(self) -> None:
        self.hashes = np.zeros(0, np.uint64)
        self.begins = self.lengths = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.int32)

    def find(self, data: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """The place of each piece in ``begins`` and ``lengths``; valid until the next call."""
        if len(self.hashes) > REMEMBERED:
            self._forget()
        distinct, first, inverse = np.unique(piece_hashes(data, starts), return_index=True, return_inverse=True)
        at = np.searchsorted(self.hashes, distinct)
        known = at < len(self.hashes)
        known[known] = self.hashes[at[known]] == distinct[known]
        new = np.flatnonzero(~known)
        if len(new):
            raw, ends = data.tobytes(), np.r_[starts[1:], len(data)]
            pieces = [raw[a:b] for a, b in zip(starts[first[new]].tolist(), ends[first[new]].tolist(), strict=True)]
            ids, lengths = self.tokenize(pieces)
            self.begins = np.insert(self.begins, at[new], len(self.ids) + np.cumsum(lengths) - lengths)
            self.lengths = np.insert(self.lengths, at[new], lengths)
            self.hashes = np.insert(self.hashes, at[new], distinct[new])
            self.ids = np.concatenate([self.ids, ids.astype(np.int32)])
            at = np.searchsorted(self.hashes, distinct)
        return at[inverse]
