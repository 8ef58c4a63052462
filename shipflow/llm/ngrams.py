"""Hashes of all runs of one to three words, computed for many texts at once.

Words are lower-cased (A-Z) runs of the digits, the letters a-z and all
characters outside ASCII, and a run of words is joined by single spaces.  CRC-32
is linear, so the checksum of a run follows from those of its words: no run is
ever put together as text.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Longest run of words.
WORDS = 3
#: Bytes of text that are taken apart at a time.
STEP = 1 << 21
#: Words up to this length are hashed side by side, longer ones by themselves.
SHORT = 64

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IN_WORD = np.zeros(256, bool)
_IN_WORD[48:58] = _IN_WORD[97:123] = _IN_WORD[128:] = True


def _byte_table() -> np.ndarray:
    """CRC-32 of every byte, by the polynomial of zlib, in reversed bit order."""
    crc = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        crc = np.where(crc & 1, (crc >> 1) ^ np.uint32(0xEDB88320), crc >> 1)
    return crc


_TABLE = _byte_table()


def _through(tables: np.ndarray, crc: np.ndarray) -> np.ndarray:
    """Apply a linear map, given by its values for each of the four bytes."""
    out = tables[0][crc & 255]
    for i in (1, 2, 3):
        out = out ^ tables[i][(crc >> np.uint32(8 * i)) & 255]
    return out


_SAME = np.array([np.arange(256) << (8 * i) for i in range(4)], np.uint32)
_ONE = _TABLE[_SAME & 255] ^ (_SAME >> np.uint32(8))
#: What a checksum becomes when 0, 1, 2... bytes are appended, and when 1, 2, 4... are.
_APPENDED = [_SAME]
for _ in range(SHORT + 1):
    _APPENDED.append(_through(_ONE, _APPENDED[-1]))
_APPENDED = np.array(_APPENDED)
_DOUBLED = [_ONE]
for _ in range(31):
    _DOUBLED.append(_through(_DOUBLED[-1], _DOUBLED[-1]))


def _followed(crc: np.ndarray, count: np.ndarray) -> np.ndarray:
    """What to combine with the checksum of the ``count`` bytes that follow the text of each ``crc``."""
    n = np.minimum(count, SHORT + 1)
    out = _APPENDED[n, 0, crc & 255]
    for i in (1, 2, 3):
        out ^= _APPENDED[n, i, (crc >> np.uint32(8 * i)) & 255]
    for i in np.flatnonzero(count > SHORT + 1):
        one = crc[i:i + 1]
        for k in range(int(count[i]).bit_length()):
            if int(count[i]) >> k & 1:
                one = _through(_DOUBLED[k], one)
        out[i] = one[0]
    return out


def _word_hashes(data: np.ndarray, starts: np.ndarray, length: np.ndarray) -> np.ndarray:
    """CRC-32 of each word."""
    order = np.argsort(-np.minimum(length, SHORT + 1), kind="stable")
    at, least = starts[order], -np.minimum(length, SHORT + 1)[order]
    crc = np.full(len(starts), 0xFFFFFFFF, np.uint32)
    long = int(np.searchsorted(least, -SHORT, side="left"))
    for i in range(-int(least[long]) if long < len(order) else 0):
        n = int(np.searchsorted(least, -i, side="left"))  # words that have a byte i
        part = crc[long:n]
        crc[long:n] = _TABLE[(part ^ data[at[long:n] + i]) & 255] ^ (part >> np.uint32(8))
    crc ^= np.uint32(0xFFFFFFFF)
    for i, word in enumerate(order[:long]):
        crc[i] = zlib.crc32(data[starts[word]:starts[word] + length[word]])
    out = np.empty_like(crc)
    out[order] = crc
    return out


def _pieces(in_word: np.ndarray) -> Iterator[tuple[int, int]]:
    """Cut data into pieces of some STEP bytes that end outside words."""
    start, n = 0, len(in_word)
    while start < n:
        end = min(n, start + STEP)
        while end < n and in_word[end]:
            outside = np.flatnonzero(~in_word[end:end + STEP])
            end = end + int(outside[0]) if len(outside) else min(n, end + STEP)
        yield start, end
        start = end


def runs(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(number of words, row, CRC-32) of all runs of 1 to WORDS words, a piece at a time.

    ``texts`` are strings without nulls.  Rows ascend, and runs never cross
    from one text to the next.
    """
    texts = texts.cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if len(texts) == 0 or offsets[0] == offsets[-1]:
        return
    data = _LOWER[np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]]
    ends = offsets[1:] - offsets[0]
    in_word = _IN_WORD[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[ends] = True
    held = np.zeros((3, 0), np.int64)  # row, hash and length of the last words before a piece
    for first, last in _pieces(in_word):
        inside = in_word[first:last]
        # A word begins where the byte before is outside words or in another text.
        begins = inside.copy()
        begins[1:] &= ~inside[:-1] | edge[first + 1:last]
        stops = inside.copy()
        stops[:-1] &= ~inside[1:] | edge[first + 1:last]
        starts = np.flatnonzero(begins) + first
        length = np.flatnonzero(stops) + first + 1 - starts
        if not len(starts):
            continue
        new = np.array([np.searchsorted(ends, starts, side="right"), _word_hashes(data, starts, length), length])
        old = held.shape[1]
        row, crc, length = np.concatenate([held, new], axis=1)
        crc = crc.astype(np.uint32)
        spaced = crc ^ _followed(np.full(len(crc), zlib.crc32(b" "), np.uint32), length)
        found = crc
        yield 1, row[old:], crc[old:]
        for n in range(2, WORDS + 1):
            found = _followed(found[:-1], length[n - 1:] + 1) ^ spaced[n - 1:]
            fresh = slice(max(0, old - n + 1), None)
            same = (row[:len(row) - n + 1] == row[n - 1:])[fresh]
            yield n, row[n - 1:][fresh][same], found[fresh][same]
        held = np.array([row, crc, length])[:, -(WORDS - 1):]
