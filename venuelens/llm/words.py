"""Words, word hashes and word windows of whole Arrow text columns.

Everything works on the UTF-8 bytes of a column at once: a word is a run of
bytes of one class, and its 64-bit hash comes from prefix sums, so no Python
object is made per word. Texts are walked in pieces of a few megabytes, which
bounds the memory a very long document needs beyond eight bytes per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE_BYTES = 1 << 20
HASH_BASE = 0x9E3779B97F4A7C15
WINDOW_BASE = 0xD6E8FEB86659FD93

U64 = np.uint64


def byte_class(inside) -> np.ndarray:
    """Table over the 256 byte values, true where inside(value) holds."""
    return np.array([bool(inside(b)) for b in range(256)])


#: Everything but ASCII white space belongs to a word.
SPACED_WORDS = byte_class(lambda b: not (b == 0x20 or 0x09 <= b <= 0x0D))
#: Digits, ASCII letters and every non-ASCII character belong to a word.
PLAIN_WORDS = byte_class(lambda b: b >= 0x80 or chr(b).isalnum())

SAME_CASE = np.arange(256, dtype=np.uint8)
LOWER_CASE = SAME_CASE.copy()
LOWER_CASE[65:91] += 32


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    h = (h ^ (h >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> U64(27))) * U64(0x94D049BB133111EB)
    return h ^ (h >> U64(31))


def _powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64."""
    out = np.full(n, base, dtype=U64)
    out[0] = 1
    return np.multiply.accumulate(out)


_BYTE_VALUES = mixed(np.arange(1, 257, dtype=U64) * U64(HASH_BASE))
_tables: dict[str, np.ndarray] = {}


def power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_tables.get("up", ())) < n:
        size = max(n, PIECE_BYTES + 1)
        up, down = _powers(HASH_BASE, size), _powers(pow(HASH_BASE, -1, 1 << 64), size)
        if size > PIECE_BYTES + 1:  # one enormous word: not worth keeping
            return up, down
        _tables.update(up=up, down=down)
    return _tables["up"], _tables["down"]


@dataclass
class Words:
    """Words of consecutive texts: byte range, hash, and the text each is in."""

    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray  # texts + 1 positions: text i has words first[i]:first[i + 1]

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def text(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a text column and the byte offsets of its rows; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = pc.fill_null(column, "")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    body = np.frombuffer(data, np.uint8)[at[0] : at[-1]] if data is not None else np.zeros(0, np.uint8)
    return body, at - at[0]


def _cut(inside: np.ndarray, edges: np.ndarray, begin: int, size: int) -> int:
    """End of the piece that starts at begin: a place where no word is split."""
    end = begin + size
    while end < len(inside):
        gap = np.flatnonzero(~inside[begin:end][-4096:])
        if len(gap):
            return end - min(4096, end - begin) + int(gap[-1]) + 1
        edge = edges[np.searchsorted(edges, end, "right") - 1]
        if edge > begin:
            return int(edge)
        end += size
    return len(inside)


def split_words(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray = SPACED_WORDS, fold: np.ndarray = SAME_CASE) -> Words:
    """All words of the texts data[offsets[i]:offsets[i + 1]], hashed after folding their bytes."""
    member = inside[data]
    starts, ends, hashes = [], [], []
    begin = 0
    while begin < len(data):
        stop = _cut(member, offsets, begin, PIECE_BYTES)
        part = member[begin:stop]
        edges = offsets[np.searchsorted(offsets, begin, "left") : np.searchsorted(offsets, stop, "left")] - begin
        before = np.empty(len(part), bool)
        before[0], before[1:] = False, part[:-1]
        before[edges] = False
        start = np.flatnonzero(part & ~before)
        after = np.empty(len(part), bool)
        after[-1], after[:-1] = False, part[1:]
        after[edges[edges > 0] - 1] = False
        end = np.flatnonzero(part & ~after) + 1
        up, down = power_tables(len(part) + 1)
        total = np.zeros(len(part) + 1, U64)
        np.cumsum(_BYTE_VALUES[fold[data[begin:stop]]] * up[: len(part)], out=total[1:])
        hashes.append(mixed((total[end] - total[start]) * down[start]))
        starts.append(start + begin)
        ends.append(end + begin)
        begin = stop
    start = np.concatenate(starts) if starts else np.zeros(0, np.int64)
    end = np.concatenate(ends) if ends else np.zeros(0, np.int64)
    found = np.concatenate(hashes) if hashes else np.zeros(0, U64)
    return Words(start, end, found, np.searchsorted(start, offsets, "left"))


def windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and order-sensitive hash of every run of size words within one text."""
    n = len(words.hash) - size + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, U64)
    h = np.zeros(n, U64)
    for j in range(size):
        h = h * U64(WINDOW_BASE) + words.hash[j : j + n]
    short = np.minimum(words.counts, size - 1)
    crossing = np.repeat(words.first[1:] - short, short) + (np.arange(short.sum()) - np.repeat(np.cumsum(short) - short, short))
    whole = np.ones(n, bool)
    whole[crossing[crossing < n]] = False
    first = np.flatnonzero(whole)
    return first, mixed(h[first])


def spread(first: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """first[i], first[i] + 1, ... (counts[i] numbers) for every i."""
    return np.arange(counts.sum()) + np.repeat(first - np.cumsum(counts) + counts, counts)


def slices(batch: pa.RecordBatch, column: str, size: int = 4 * PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive parts of a batch with about size bytes of text each, one row at least."""
    at = text_bytes(batch.column(column))[1]
    begin = 0
    while begin < batch.num_rows:
        end = max(begin + 1, int(np.searchsorted(at, at[begin] + size, "right")) - 1)
        yield batch.slice(begin, end - begin)
        begin = end
