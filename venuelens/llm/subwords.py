"""Subword ids of whole texts from a public tokenizer file.

The tokenizers that this module serves drop white space before they look for
subwords, so a text's ids are the ids of its space-separated pieces in a row.
Pieces repeat far more often than texts do: each worker process remembers the
ids of those it has met and only passes new ones to the tokenizer, many at once.
It knows pieces by a 64-bit hash, in tables of fixed size that take much less memory than
the pieces themselves.
Where the tokenizer sets punctuation apart from letters anyway, pieces are cut
there too, which leaves fewer different ones.
"""

from __future__ import annotations

import os
import string
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers

from venuelens.llm.words import U64, byte_class, split_words, spread, text_bytes

#: Places for the pieces that a worker process remembers, each for one piece at a time, and the most ids it keeps of them.
PLACES, MOST_IDS = 1 << 22, 1 << 23
#: Pieces that are passed to the tokenizer in one go; it needs some hundred bytes for each of their ids.
AT_ONCE = 1 << 14
#: Characters of text whose pieces are looked up together.
TOGETHER = 1 << 22
#: Stands between the pieces that are passed to the tokenizer in one go.
BETWEEN = "\x02"
SPACE = 0x20
ANY = byte_class(lambda b: True)
SPACED = np.arange(256, dtype=np.uint8)
SPACED[0x09:0x0E] = SPACE
CAPITAL = byte_class(lambda b: 0x41 <= b <= 0x5A)
LETTER = byte_class(lambda b: b < 0x80 and chr(b).isalpha())
#: À to ÿ take two bytes in UTF-8: this one, and one of the second class.
LATIN = 0xC3
SECOND = byte_class(lambda b: 0x80 <= b <= 0xBF and chr(b + 0x40).isalpha())
_known: dict[str, WordIds] = {}


class WordIds:
    """Ids of space-separated pieces of text, as little-endian unsigned integers."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task on each core
        self.tokenizer = tokenizers.Tokenizer.from_file(path)
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.between = np.frombuffer(self.ids(BETWEEN), self.dtype)
        added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        word = self.ids("über")
        #: Whether a piece may start with a small letter instead of a capital one.
        self.folds = self.ids("Über") == word and not any(token[:1].isalpha() for token in added)
        # An apostrophe belongs to the letters behind it in "it's"; marks of added tokens hold those together.
        marks = set(string.punctuation) - {"'", *"".join(added)}
        apart = {ord(mark) for mark in marks if self.ids(f"über{mark}über") == word + self.ids(mark) + word}
        self.apart = byte_class(apart.__contains__)
        self._forget()

    def _forget(self) -> None:
        self.marks, self.start, self.size = np.zeros(PLACES, U64), np.zeros(PLACES, np.int32), np.zeros(PLACES, np.int32)
        self.kept, self.used = np.empty(MOST_IDS, self.dtype), 0

    def ids(self, piece: str) -> bytes:
        """The tokenizer's own ids of a piece."""
        return np.array(self.tokenizer.encode(piece, add_special_tokens=False).ids, self.dtype).tobytes()

    def look_up(self, pieces: pa.Array, marks: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """All ids of distinct pieces in a row, and how many each piece has.

        marks are the hashes that split_words gives the pieces, where the caller has them; then no piece is empty.
        """
        data, offsets = text_bytes(pieces)
        filled = np.flatnonzero(np.diff(offsets))
        if marks is None:
            marks = split_words(data, offsets, ANY).hash
        place = (marks % U64(PLACES)).astype(np.int64)
        new = np.flatnonzero(self.marks[place] != marks)
        ids, sizes = self._encode(pieces.take(pa.array(filled[new])))
        if self.used + len(ids) > MOST_IDS:
            self._forget()
            if len(new) < len(marks) or len(ids) > MOST_IDS:
                return self._encode(pieces)
        start, size = self.start[place], self.size[place]
        start[new], size[new] = self.used + np.cumsum(sizes) - sizes, sizes
        self.kept[self.used : self.used + len(ids)] = ids
        self.used += len(ids)
        # Of new pieces with the same place, the last one stays in all three tables.
        self.marks[place[new]], self.start[place[new]], self.size[place[new]] = marks[new], start[new], size[new]
        every = np.zeros(len(pieces), np.int64)
        every[filled] = size
        return self.kept[spread(start, size)], every

    def _encode(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The same from the tokenizer."""
        parts = [self._encode_joined(pieces.slice(at, AT_ONCE)) for at in range(0, len(pieces), AT_ONCE)]
        ids, sizes = zip((np.zeros(0, self.dtype), np.zeros(0, np.int64)), *parts)
        return np.concatenate(ids), np.concatenate(sizes)

    def _encode_joined(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The same for a few pieces, as one text: one by one takes longer."""
        odd = pc.match_substring(pieces, BETWEEN)
        together = pa.ListArray.from_arrays([0, len(pieces)], pc.if_else(odd, pa.scalar("", pieces.type), pieces))
        joined = pc.binary_join(together, pa.scalar(f" {BETWEEN} ", pieces.type))[0].as_py()
        ids = np.array(self.tokenizer.encode_batch_fast([joined], add_special_tokens=False)[0].ids, self.dtype)
        ends = np.flatnonzero(ids == self.between[0]) if len(self.between) == 1 else ()
        if len(ends) != len(pieces) - 1:  # the tokenizer has no id for BETWEEN alone
            found = [np.array(one.ids, self.dtype) for one in self.tokenizer.encode_batch_fast(pieces.to_pylist(), add_special_tokens=False)]
            return np.concatenate(found), np.fromiter(map(len, found), np.int64, len(found))
        sizes = np.diff(ends, prepend=-1, append=len(ids)) - 1
        ids = np.delete(ids, ends)
        places = np.flatnonzero(odd.to_numpy(zero_copy_only=False))
        if len(places):
            found = [np.frombuffer(self.ids(piece), self.dtype) for piece in pieces.take(pa.array(places)).to_pylist()]
            lengths = np.fromiter(map(len, found), np.int64, len(found))
            ids = np.insert(ids, np.repeat(np.cumsum(sizes)[places], lengths), np.concatenate(found))
            sizes[places] = lengths
        return ids, sizes

    def encode_all(self, texts: Sequence[str | None]) -> list[bytes]:
        """All ids of each text; null counts as empty."""
        out, begin, size = [], 0, 0
        for end, text in enumerate(texts, 1):
            size += len(text or "")
            if size >= TOGETHER or end == len(texts):
                out += self._encode_together(texts[begin:end])
                begin, size = end, 0
        return out

    def _split(self, texts: Sequence[str | None]) -> pa.ListArray:
        """The pieces of each text."""
        data, offsets = text_bytes(pa.array(texts, pa.large_string()))
        data = SPACED[data]
        if self.apart.any() and len(data) > 1:
            mark, letter = self.apart[data], LETTER[data]
            latin = (data[:-1] == LATIN) & SECOND[data[1:]]
            begins, ends = letter.copy(), letter
            begins[:-1] |= latin
            ends[1:] |= latin
            cuts = np.flatnonzero((ends[:-1] & mark[1:]) | (mark[:-1] & begins[1:])) + 1
            data, offsets = np.insert(data, cuts, SPACE), offsets + np.searchsorted(cuts, offsets)
        if self.folds:  # but no letter with a combining mark behind it
            data[1:-1][CAPITAL[data[1:-1]] & (data[:-2] == SPACE) & (data[2:] < 0x80)] += 0x20
        return pc.split_pattern(pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(offsets), pa.py_buffer(data)), " ")

    def _encode_together(self, texts: Sequence[str | None]) -> list[bytes]:
        """Each distinct piece of all texts is looked up once; Arrow puts the ids in the texts' order."""
        pieces = self._split(texts)
        coded = pieces.flatten().dictionary_encode()
        found, sizes = self.look_up(coded.dictionary)
        offsets = np.concatenate([[0], np.cumsum(sizes)]) * self.dtype.itemsize
        known = pa.Array.from_buffers(pa.large_binary(), len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(found)])
        ids, ends = text_bytes(known.take(coded.indices))
        cuts = ends[pieces.offsets.to_numpy()]
        return [ids[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:])]


def word_ids(path: str) -> WordIds:
    """This process's encoder for the tokenizer file."""
    if path not in _known:
        _known[path] = WordIds(path)
    return _known[path]
