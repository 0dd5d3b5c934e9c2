"""Splitting texts into the pieces that tokenizers encode on their own, for many texts at once."""

from __future__ import annotations

import unicodedata

import numpy as np

OTHER, LETTER, NUMBER, SPACE = range(4)
SPACES = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
_kinds: list[np.ndarray] = []


def char_kinds() -> np.ndarray:
    """The kind of every code point, by its Unicode category."""
    if not _kinds:
        kinds = np.array([{"L": LETTER, "N": NUMBER}.get(unicodedata.category(chr(c))[0], OTHER) for c in range(0x110000)], np.uint8)
        kinds[SPACES] = SPACE
        _kinds.append(kinds)
    return _kinds[0]


def byte_kinds(data: np.ndarray) -> np.ndarray:
    """The kind of the character each UTF-8 byte belongs to."""
    table = char_kinds()
    kinds = table[data]
    lead = np.flatnonzero(data >= 0xC0)
    if len(lead):
        first = data[lead].astype(np.int64)
        size = 2 + (first >= 0xE0) + (first >= 0xF0)
        code = first & (0x7F >> size)
        for k in range(1, 4):
            more = size > k
            code[more] = (code[more] << 6) | (data[lead[more] + k] & 0x3F)
        for k in range(4):
            more = size > k
            kinds[lead[more] + k] = table[code[more]]
    return kinds


def _endings(data: np.ndarray, at: np.ndarray, quotes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which quotes begin 's 't 'm 'd 're 've 'll within their text, and where those end."""
    padded = np.concatenate((data, np.zeros(3, np.uint8)))
    one, two = padded[quotes + 1], padded[quotes + 2]
    short = np.isin(one, list(b"stmd"))
    long = ((one == ord("r")) | (one == ord("v"))) & (two == ord("e")) | (one == ord("l")) & (two == ord("l"))
    end = quotes + np.where(short, 2, 3)
    good = (short | long) & (end <= at[np.searchsorted(at, quotes, "right")])
    return quotes[good], end[good]


def _run_starts(kinds: np.ndarray, data: np.ndarray, at: np.ndarray) -> np.ndarray:
    new = np.ones(len(data), bool)
    new[1:] = kinds[1:] != kinds[:-1]
    new[at[:-1][at[:-1] < len(data)]] = True
    return new


def pieces_with_spaces(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of pieces that keep white space: a single space belongs to the word after it.

    The same as matching ``'s|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+``.
    """
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    kinds = byte_kinds(data)
    starts = _run_starts(kinds, data, at)
    own = np.zeros(len(data), bool)
    own[at[:-1][at[:-1] < len(data)]] = True  # first bytes of texts
    runs = np.flatnonzero(starts)
    after = runs[(kinds[runs] != SPACE) & ~own[runs]]
    after = after[kinds[after - 1] == SPACE]  # words after white space in the same text
    last = after - 1
    while (inner := (data[last] & 0xC0) == 0x80).any():
        last = last - inner
    starts[last] = True
    starts[after[data[after - 1] == 0x20]] = False
    quotes = np.flatnonzero(starts & (data == ord("'")))
    quotes, end = _endings(data, at, quotes)
    starts[quotes + 1] = False
    end = end[end < len(data)]
    starts[end[kinds[end] == LETTER]] = True
    found = np.flatnonzero(starts)
    return found, np.append(found[1:], len(data))


def pieces_without_spaces(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of pieces that drop white space; each digit is a piece.

    The same as matching ``'s|'t|'re|'ve|'m|'ll|'d|\\p{L}+|\\p{N}|[^\\s\\p{L}\\p{N}]+`` in lower-cased text.
    """
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    kinds = byte_kinds(data)
    starts = _run_starts(kinds, data, at) | ((kinds == NUMBER) & ((data & 0xC0) != 0x80))
    quotes, end = _endings(data, at, np.flatnonzero(starts & (data == ord("'"))))
    starts[quotes + 1] = False
    end = end[end < len(data)]
    starts[end[kinds[end] == LETTER]] = True
    found = np.flatnonzero(starts)
    ends = np.append(found[1:], len(data))
    word = kinds[found] != SPACE
    return found[word], ends[word]
