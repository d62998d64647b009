"""Pieces of plain texts, split as bytes, are those of the split pattern."""

import random

import numpy as np
import regex

from meteolake.llm.byte_bpe import SPLIT_PATTERN
from meteolake.llm.plain_pieces import NOT_PLAIN, PlainPieces, PieceTable


def pieces_of(texts):
    known: dict[str, int] = {}
    plain = PlainPieces(lambda piece: known.setdefault(piece, len(known)))
    for _ in range(2):      # new pieces, then known ones
        numbers = plain.numbers(texts)
    names = list(known)
    return [[names[i] for i in n] for n in numbers]


def test_pieces_follow_the_split_pattern():
    pick = random.Random(4)
    parts = [*"  \n\t'!-_7aéµſstmdrevl", " ", "'s", "'re", "'ll", "'ve", "don't", "abcdefgh", "abcdefghijklmnop", "x" * 17, "\r\n", "   "]
    texts = ["", " ", "'", "'r", "'re", "'s", "a ", "''s", " 's", *("".join(pick.choices(parts, k=pick.randrange(12))) for _ in range(20_000))]
    assert not any(NOT_PLAIN.search(text) for text in texts)
    assert pieces_of(texts) == [regex.findall(SPLIT_PATTERN, text) for text in texts]


def test_characters_of_plain_texts_have_the_kind_of_their_bytes():
    for character in map(chr, range(1, 0x3000)):
        if not NOT_PLAIN.search(character):
            text = f"a{character}b {character}1{character}!{character}"
            assert pieces_of([text]) == [regex.findall(SPLIT_PATTERN, text)], repr(character)


def test_a_growing_table_finds_every_piece():
    heads = np.random.default_rng(5).permutation(np.arange(1, 200_001)).astype(np.uint64)
    tails, table = heads % 7, PieceTable(4)
    for at in range(0, len(heads), 30_000):
        table.add(heads[at : at + 30_000], tails[at : at + 30_000], np.arange(at, min(at + 30_000, len(heads))))
    assert (table.find(heads, tails) == np.arange(len(heads))).all()
    assert (table.find(heads, tails + np.uint64(9)) == -1).all()
