"""Splits texts in Latin script into pieces with numpy, and numbers the pieces.

The pieces are those of ``byte_bpe.SPLIT_PATTERN``. Texts are joined and split as bytes, and a
piece of up to 16 bytes is looked up as two integers, so no string is made for a known piece.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import numpy as np

#: Texts without these characters are plain: what they hold beyond ASCII are letters.
NOT_PLAIN = re.compile("[\x00\x1c-\x1f\x80-\xa9\xab-\xb4\xb6-\xb9\xbb-\xbf\xd7\xf7ɐ-\U0010ffff]")

END, LETTER, NUMBER, SPACE, OTHER = range(5)
BYTE_KIND = np.full(256, OTHER, np.uint8)
BYTE_KIND[0] = END
BYTE_KIND[[b for b in range(256) if b > 127 or chr(b).isalpha()]] = LETTER
BYTE_KIND[list(b"0123456789")] = NUMBER
BYTE_KIND[list(b" \t\n\v\f\r")] = SPACE

LONGEST = 16    # bytes of a piece that the table holds


def piece_starts(data: np.ndarray) -> np.ndarray:
    """Where pieces start in the bytes of plain texts; each text ends with a zero, which is a piece of its own."""
    kind = BYTE_KIND[data]
    before, here = kind[:-1], kind[1:]
    is_start = np.ones(len(data) + 3, bool)
    inner = is_start[1 : len(data)]
    np.copyto(inner, (here != before) | (here == END))
    inner &= (data[:-1] != 32) | (here == SPACE) | (here == END)              # a space belongs to what follows it
    inner[:-1] |= (here[:-1] == SPACE) & (here[1:] != SPACE) & (here[1:] != END)   # the last of several white spaces
    quotes = np.flatnonzero((data == 39) & is_start[: len(data)])
    first, second = data[quotes + 1], data[np.minimum(quotes + 2, len(data) - 1)]
    one = np.isin(first, list(b"stmd"))
    two = ((first == ord("r")) | (first == ord("v"))) & (second == ord("e")) | (first == ord("l")) & (second == ord("l"))
    is_start[quotes[one | two] + 1] = False
    is_start[quotes[two] + 2] = False
    is_start[quotes[one] + 2] = True
    is_start[quotes[two] + 3] = True
    return np.flatnonzero(is_start[: len(data)])


class PieceTable:
    """Hash table from pieces, as two integers of 8 bytes, to their numbers."""

    def __init__(self, bits: int = 16):
        self._clear(bits)

    def _clear(self, bits: int) -> None:
        self.bits, self.used = bits, 0
        self.heads, self.tails = np.zeros(1 << bits, np.uint64), np.zeros(1 << bits, np.uint64)
        self.numbers = np.zeros(1 << bits, np.int64)

    def _slots(self, heads: np.ndarray, tails: np.ndarray) -> np.ndarray:
        mixed = (heads ^ tails * np.uint64(0xC2B2AE3D27D4EB4F)) * np.uint64(0x9E3779B97F4A7C15)
        return (mixed >> np.uint64(64 - self.bits)).astype(np.int64)

    def find(self, heads: np.ndarray, tails: np.ndarray) -> np.ndarray:
        """Numbers of pieces; -1 for those that the table lacks."""
        slots = self._slots(heads, tails)
        found = self.heads[slots]
        hit = (found == heads) & (self.tails[slots] == tails)
        numbers = np.where(hit, self.numbers[slots], -1)
        left = np.flatnonzero(~hit & (found != 0))
        while len(left):
            slots[left] = at = (slots[left] + 1) & (len(self.heads) - 1)
            found = self.heads[at]
            hit = (found == heads[left]) & (self.tails[at] == tails[left])
            numbers[left[hit]] = self.numbers[at[hit]]
            left = left[~hit & (found != 0)]
        return numbers

    def add(self, heads: np.ndarray, tails: np.ndarray, numbers: np.ndarray) -> None:
        """Add distinct pieces that the table lacks."""
        if 2 * (self.used + len(heads)) > len(self.heads):
            old = self.heads != 0
            heads, tails, numbers = (np.concatenate([a[old], b]) for a, b in
                                     ((self.heads, heads), (self.tails, tails), (self.numbers, numbers)))
            self._clear((2 * len(heads)).bit_length())
        self.used += len(heads)
        slots = self._slots(heads, tails)
        while len(heads):
            free = np.flatnonzero(self.heads[slots] == 0)
            _, first = np.unique(slots[free], return_index=True)      # of several claims to a slot one is met
            placed = free[first]
            at = slots[placed]
            self.heads[at], self.tails[at], self.numbers[at] = heads[placed], tails[placed], numbers[placed]
            rest = np.ones(len(heads), bool)
            rest[placed] = False
            heads, tails, numbers, slots = heads[rest], tails[rest], numbers[rest], (slots[rest] + 1) & (len(self.heads) - 1)


class PlainPieces:
    """Numbers the pieces of plain texts; ``number_of`` gives the number of a piece that is met for the first time."""

    def __init__(self, number_of: Callable[[str], int]):
        self.number_of, self.table = number_of, PieceTable()

    def numbers(self, texts: list[str]) -> list[np.ndarray]:
        """The numbers of every text's pieces, in order."""
        joined = "\0".join([*texts, ""]).encode()
        data = np.frombuffer(joined + bytes(LONGEST), np.uint8)
        starts = piece_starts(data[: len(joined)])
        sizes = np.diff(starts, append=len(joined))
        is_end = data[starts] == 0
        ends = np.flatnonzero(is_end) - np.arange(len(texts))         # in pieces, without the zeros
        starts, sizes = starts[~is_end], sizes[~is_end]
        eights = np.ndarray(len(joined) + LONGEST - 7, "<u8", data, strides=(1,))
        masks = np.array([(1 << 8 * min(8, n)) - 1 for n in range(LONGEST + 1)], np.uint64)
        heads = eights[starts] & masks[np.minimum(sizes, 8)]
        tails = eights[starts + 8 * (sizes > 8)] & masks[np.clip(sizes - 8, 0, 8)]
        numbers = self.table.find(heads, tails)
        numbers[sizes > LONGEST] = -1
        new = np.flatnonzero(numbers < 0)
        numbers[new] = [self.number_of(joined[a:b].decode()) for a, b in zip(starts[new].tolist(), (starts + sizes)[new].tolist(), strict=True)]
        new = new[sizes[new] <= LONGEST]
        new = new[np.unique(numbers[new], return_index=True)[1]]
        self.table.add(heads[new], tails[new], numbers[new])
        return np.split(numbers, ends[:-1])
