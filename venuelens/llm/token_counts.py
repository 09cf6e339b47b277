"""Token counts of whole texts by finite-state transducers compiled from a byte-level BPE tokenizer file.

Two deterministic transducers do the work of the tokenizer:

1. :class:`PieceSplitter` cuts a text into the pieces (a word with the space
   before it, a number, a run of marks, white space) that subwords never cross.
   A character acts on the splitter's few states as a map from state to state,
   and such maps compose. A text is therefore split side by side: every chunk
   first composes the maps of its own characters, a prefix scan over the chunks
   then gives each one the state it begins in, and every transition says whether
   a piece begins there.
2. :class:`SubwordCounter` reads the bytes of a piece. Each transition carries
   the change in the number of tokens, so a piece's count is the sum along its
   path. States are compiled when a text first needs them.

Counts of pieces seen before are remembered. Null counts as an empty text, which
has no tokens; repeated rows are counted each for itself, and an empty table
gives no rows. Texts of any length are walked in pieces of bounded size. The
tokenizer's special strings count as one token each, as its library has it.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venuelens.llm.words import U64, mixed, power_tables, slices

#: Characters that one turn of the splitter looks at, unless a single piece is longer.
WALK = 1 << 20
#: Characters in a chunk whose maps are composed one after the other; chunks go side by side.
CHUNK = 256
#: Pieces whose counts a worker process remembers, and compiled states after which it starts afresh.
REMEMBERED, MOST_STATES = 1 << 20, 200_000

# Stand-ins, which no text can hold, for the end of a text and for a special token inside it.
TEXT_END, SPECIAL = "\ud800", "\ud801"

# Character classes. Some letters have their own, because 's 't 'm 'd 're 've 'll are pieces.
CUT, LETTER, STMD, RV, L, E, NUMBER, MARK, QUOTE, SPACE, WHITE, UNKNOWN = range(12)
_LETTERS = {LETTER, STMD, RV, L, E}
_OWN_CLASS = {STMD: "stmd", RV: "rv", L: "l", E: "e", QUOTE: "'", SPACE: " ", CUT: TEXT_END + SPECIAL}
_WHITE_SPACE = "\t\n\x0b\x0c\r\x85\xa0                　"

# States of the splitter: what the piece being read holds so far.
NEW, IN_LETTERS, IN_NUMBERS, IN_MARKS, IN_SPACE, IN_WHITE, AFTER_QUOTE, QUOTE_RV, QUOTE_L = range(9)
_FIRST = {**dict.fromkeys(_LETTERS, IN_LETTERS), NUMBER: IN_NUMBERS, MARK: IN_MARKS, QUOTE: AFTER_QUOTE, SPACE: IN_SPACE, WHITE: IN_WHITE, CUT: NEW}
_GOES_ON = {IN_LETTERS: _LETTERS, IN_NUMBERS: {NUMBER}, IN_MARKS: {MARK, QUOTE}}


def _transition(state: int, kind: int) -> tuple[int, bool, bool]:
    """The next state, and whether a piece begins at the character before and at this one."""
    if state in (QUOTE_RV, QUOTE_L):
        if kind == (E if state == QUOTE_RV else L):
            return NEW, False, False
        return _transition(IN_LETTERS, kind)[0], True, _transition(IN_LETTERS, kind)[2]
    if state == AFTER_QUOTE and kind in (STMD, RV, L, MARK, QUOTE):
        return {STMD: NEW, RV: QUOTE_RV, L: QUOTE_L}.get(kind, IN_MARKS), False, False
    if kind in _GOES_ON.get(state, ()):
        return state, False, False
    if state in (IN_SPACE, IN_WHITE) and kind != CUT:
        if kind in (SPACE, WHITE):
            return _FIRST[kind], False, False
        # The last white space before a word leaves its run; a plain space joins the word.
        joins = state == IN_SPACE
        return IN_MARKS if joins and kind == QUOTE else _FIRST[kind], True, not joins
    return _FIRST[kind], False, True


class PieceSplitter:
    """Where the pieces of a text begin."""

    def __init__(self, pre_tokenizer: tokenizers.pre_tokenizers.PreTokenizer):
        self.pre_tokenizer = pre_tokenizer
        self.classes = np.array([self._class_of(c) for c in map(chr, range(0x110000))], np.uint8)
        steps = np.array([[_transition(state, kind) for kind in range(UNKNOWN)] for state in range(QUOTE_L + 1)])
        self.next, self.begins_before, self.begins_here = (np.ascontiguousarray(steps[:, :, i]) for i in range(3))
        # All maps that sequences of characters can have, numbered; number k < UNKNOWN is class k's own map.
        maps = [tuple(self.next[:, kind]) for kind in range(UNKNOWN)]
        number = {m: i for i, m in reversed([*enumerate(maps)])}
        for one in maps:  # grows while it is walked
            for kind in range(UNKNOWN):
                both = tuple(self.next[list(one), kind])
                if both not in number:
                    number[both] = len(maps)
                    maps.append(both)
        self.maps = np.array(maps, np.uint8)
        self.compose = np.array([[number[tuple(self.maps[b][self.maps[a]])] for b in range(len(maps))] for a in range(len(maps))], np.uint16)

    @staticmethod
    def _class_of(char: str) -> int:
        for kind, chars in _OWN_CLASS.items():
            if char in chars:
                return kind
        if char in _WHITE_SPACE:
            return WHITE
        category = unicodedata.category(char)
        return UNKNOWN if category == "Cn" else {"L": LETTER, "N": NUMBER}.get(category[0], MARK)

    def _look_up(self, unknown: np.ndarray) -> None:
        """Ask the tokenizer itself about characters that Python's Unicode tables lack."""
        for point in np.unique(unknown):
            joined = [len(self.pre_tokenizer.pre_tokenize_str(before + chr(point))) == 1 for before in "a1"]
            self.classes[point] = LETTER if joined[0] else NUMBER if joined[1] else MARK

    def starts(self, points: np.ndarray) -> np.ndarray:
        """Positions where pieces begin, in code points that begin with a piece."""
        kinds = self.classes[points]
        if (kinds == UNKNOWN).any():
            self._look_up(points[kinds == UNKNOWN])
            kinds = self.classes[points]
        rows = -(-len(kinds) // CHUNK)
        columns = np.zeros((CHUNK, rows), np.uint8)  # one chunk in each column
        padded = np.zeros(rows * CHUNK, np.uint8)
        padded[: len(kinds)] = kinds
        columns[:] = padded.reshape(rows, CHUNK).T
        so_far = np.empty((CHUNK, rows), np.uint16)
        so_far[0] = columns[0]
        for i in range(1, CHUNK):
            so_far[i] = self.compose[so_far[i - 1], columns[i]]
        # Prefix scan: after each turn a chunk's map covers twice as many chunks up to it.
        scanned, reach = so_far[-1].copy(), 1
        while reach < rows:
            scanned[reach:] = self.compose[scanned[:-reach], scanned[reach:]]
            reach *= 2
        first = np.full(rows, NEW, np.uint8)
        first[1:] = self.maps[scanned[:-1], NEW]
        state = np.empty((CHUNK, rows), np.uint8)
        state[0], state[1:] = first, self.maps[so_far[:-1], first]
        state = state.T.reshape(-1)[: len(kinds)]
        begins = self.begins_here[state, kinds].astype(bool)
        begins[:-1] |= self.begins_before[state[1:], kinds[1:]].astype(bool)
        return np.flatnonzero(begins)


def _byte_letters() -> dict[str, int]:
    """The character that byte-level vocabularies write for each byte."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class SubwordCounter:
    """Numbers of BPE tokens by a transducer over bytes.

    For every prefix of a piece there is exactly one last token that the merges
    leave. It can follow the token before it only if no merge would have joined
    parts of both first. A state holds all that later bytes need of this: the
    places where a token still unfinished may have begun, each with the token
    before it and the tokens counted since.
    """

    def __init__(self, merges: list[tuple[str, str]]):
        byte_of = _byte_letters()
        self.rank: dict[tuple[int, int], int] = {}
        self.token: dict[bytes, int] = {bytes([b]): b for b in range(256)}
        self.beginnings: set[bytes] = set()
        # Per token: its outermost parts on either side, each with the rank of the merge that uses it up.
        never = len(merges)
        self.right = self.left = [((b, never),) for b in range(256)]
        self.right, self.left = [*self.right], [*self.left]
        for rank, pair in enumerate(merges):
            a, b = (self.token[bytes(byte_of[c] for c in part)] for part in pair)
            self.rank[a, b] = rank
            text = bytes(byte_of[c] for c in "".join(pair))
            if text in self.token:
                continue
            self.token[text] = len(self.left)
            self.beginnings.update(text[:i] for i in range(1, len(text)))
            for spine, part in ((self.right, b), (self.left, a)):
                inner = [(part, rank), *spine[part][1:]]
                spine.append(((len(spine), never), *inner))
        self.fitting: dict[tuple[int, int], bool] = {}
        self._forget()

    def _forget(self) -> None:
        self.states: list[tuple] = []
        self.moves: list[dict[int, tuple[int, int]]] = []
        self.numbers: dict[tuple, int] = {}
        self._state(b"", ((None, 0, 0),))

    def _state(self, tail: bytes, open_: tuple) -> int:
        key = tail, open_
        if key not in self.numbers:
            self.numbers[key] = len(self.states)
            self.states.append(key)
            self.moves.append({})
        return self.numbers[key]

    def _fits(self, a: int | None, b: int) -> bool:
        """Whether the merges leave tokens a and b side by side."""
        if a is None:
            return True
        found = self.fitting.get((a, b))
        if found is None:
            ranks = ((self.rank.get((x, y)), end, other_end) for x, end in self.right[a] for y, other_end in self.left[b])
            # Of equal pairs the left one merges first.
            found = self.fitting[a, b] = not any(r is not None and r < end and r <= other_end for r, end, other_end in ranks)
        return found

    def _compile(self, state: int, byte: int) -> tuple[int, int]:
        """The next state and the change in the number of tokens."""
        tail, open_ = self.states[state]
        tail += bytes([byte])
        last, gain, going = None, 0, []
        for before, length, count in open_:
            text = tail[len(tail) - length - 1 :]
            if last is None and text in self.token and self._fits(before, self.token[text]):
                last, gain = self.token[text], count + 1
            if text in self.beginnings:
                going.append((before, length + 1, count))
        going = [(before, length, count - gain) for before, length, count in going] + [(last, 0, 0)]
        move = self.moves[state][byte] = self._state(tail[len(tail) - going[0][1] :], tuple(going)), gain
        return move

    def count(self, piece: bytes) -> int:
        """Tokens of one piece."""
        if len(self.states) > MOST_STATES:
            self._forget()
        state = total = 0
        moves = self.moves
        for byte in piece:
            state, gain = moves[state].get(byte) or self._compile(state, byte)
            total += gain
        return total


class TokenCounter:
    """Token counts by both transducers, for one tokenizer file."""

    def __init__(self, path: str):
        made = json.loads(Path(path).read_text("utf-8"))
        model, split = made["model"], made["pre_tokenizer"] or {}
        plain = not any(model.get(x) for x in ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"))
        if model["type"] != "BPE" or not plain or made["normalizer"] or split.get("type") != "ByteLevel" or split["add_prefix_space"] or not split["use_regex"]:
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        self.special = [t["content"] for t in made["added_tokens"]]
        self.splitter = PieceSplitter(tokenizers.Tokenizer.from_file(path).pre_tokenizer)
        self.subwords = SubwordCounter([tuple(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]])
        # Each hash has one place; a later piece with the same place takes it over.
        self.known, self.tokens = np.zeros(REMEMBERED, U64), np.full(REMEMBERED, -1, np.int64)

    def _count_piece(self, piece: str) -> int:
        return {TEXT_END: 0, SPECIAL: 1}.get(piece) if piece in (TEXT_END, SPECIAL) else self.subwords.count(piece.encode())

    def _piece_counts(self, text: str, points: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        up, down = power_tables(len(points) + 1)
        total = np.zeros(len(points) + 1, U64)
        np.cumsum((points + np.uint32(1)).astype(U64) * up[: len(points)], out=total[1:])
        marks = mixed((total[ends] - total[starts]) * down[starts])
        place = (marks % U64(REMEMBERED)).astype(np.int64)
        counts = np.where(self.known[place] == marks, self.tokens[place], -1)
        new = np.flatnonzero(counts < 0)
        if len(new):
            _, one, which = np.unique(marks[new], return_index=True, return_inverse=True)
            one = new[one]
            found = np.array([self._count_piece(text[a:b]) for a, b in zip(starts[one].tolist(), ends[one].tolist())], np.int64)
            counts[new] = found[which]
            self.known[place[one]], self.tokens[place[one]] = marks[one], found
        return counts

    def count(self, texts: list[str]) -> np.ndarray:
        """Number of tokens of each text."""
        joined = TEXT_END.join([*texts, ""])
        for special in self.special:
            joined = joined.replace(special, SPECIAL)
        all_points = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
        counts = np.zeros(len(texts) + 1, np.int64)
        begin, size, row = 0, WALK, 0
        while begin < len(all_points):
            points = all_points[begin : begin + size]
            starts = self.splitter.starts(points)
            if begin + size < len(all_points):
                # The last piece may go on, and the last character may yet begin one.
                starts = starts[starts < len(points) - 1]
                if len(starts) == 1:
                    size *= 2
                    continue
                stop = starts[-1]
                starts, ends = starts[:-1], starts[1:]
            else:
                stop = len(points)
                ends = np.append(starts[1:], stop)
            own = self._piece_counts(joined[begin : begin + int(stop)], points[:stop], starts, ends)
            closes = points[starts] == ord(TEXT_END)
            rows = row + np.cumsum(closes) - closes
            counts[row : rows[-1] + 1] += np.bincount(rows - row, own).astype(np.int64)
            row = int(rows[-1] + closes[-1])
            begin, size = begin + int(stop), WALK
        return counts[:-1]


_counters: dict[str, TokenCounter] = {}


def token_counter(path: str) -> TokenCounter:
    """This process's counter for the tokenizer file."""
    if path not in _counters:
        _counters[path] = TokenCounter(path)
    return _counters[path]


def count_tokens(docs: DataFrame, tokenizer: str, limit: int) -> DataFrame:
    """doc_id, n_bytes (UTF-8), n_tokens and over_limit (more than ``limit`` tokens) of every whole text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = token_counter(tokenizer)
        for part in (part for batch in batches for part in slices(batch, "text")):
            text = part.column(1).fill_null("")
            counts = counter.count(text.to_pylist())
            yield pa.RecordBatch.from_arrays([part.column(0), pc.binary_length(text).cast(pa.int64()), pa.array(counts)], names=["doc_id", "n_bytes", "n_tokens"])

    rows = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    counted = rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
