"""Score documents with a causal self-attention model over subword ids, learned from the corpus.

All texts are encoded once. A word enters the model as the mean of its
subwords' vectors, which tell what other subwords stand near them in the
training texts. From the words so far the model predicts the class of the next
one: the most frequent words and the end of a text are classes of their own,
all others are grouped by their vectors. How often a word occurs among those of
its class gives the rest of its probability. Words never seen count as one
further word of their class.

Every training text takes part once, several times where there are few. The
executors train copies of the small weight matrices on their own texts, and
after each of ROUNDS rounds the copies' mean goes on. Only weights, one vector
for each subword of the vocabulary and the FREQUENT_WORDS most frequent words
pass through the driver, whatever the size of the corpus; all other word counts
are joined to the documents that need them.

Scoring reads overlapping windows: each window scores its second half, so every
word is scored once, with at least WINDOW / 2 earlier ones in sight where the
text has them. Null and empty texts consist of their end alone. Rows that repeat
a doc_id are scored one by one. An empty table gives an empty result, and
without training texts all words are equally unknown.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from venuelens.llm.subwords import word_ids
from venuelens.llm.words import LOWER_CASE, U64, slices, split_words, spread, text_bytes
from venuelens.plans.storage import run_folder

WINDOW = 32
BATCH = 128  # windows
#: Sizes of word vectors, of what attention compares, and of the state that classes are predicted from.
WIDTH, MATCHED, STATE = 32, 16, 32
PARTS = [MATCHED, MATCHED + STATE, 2 * MATCHED + STATE]  # where Attention.project's later parts begin
#: Classes: the end of a text, groups of words, and single frequent words.
GROUPS, SINGLE = 31, 32
CLASSES = 1 + GROUPS + SINGLE
NEAR = 8  # words that count as neighbours
ROUNDS = 4
LEAST_STEPS = 400
FREQUENT_WORDS = 1 << 18
END = -(1 << 63)  # stands for the end of a text among the word hashes
NOTHING, END_UNIT, FIRST_UNIT = 0, 1, 2  # a word without subwords, the end of a text, the first subword
SLICE = 1 << 20
PAGES = {"compression": "zstd", "parquet.page.row.count.limit": 256}
LARGEST = np.float32(60)  # its exponential, and the sum of many, are still numbers in single precision


def encode(docs: DataFrame, learn: Column, tokenizer: str) -> DataFrame:
    """doc_id, learn, turn, words and units of every text, in mixed order, written and read back.

    The turn is the round of training that a text takes part in. Words are
    64-bit hashes, with END behind the last one. Units are subword ids, shifted to make room for NOTHING and END_UNIT, times
    two; the last one of a word is odd.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = word_ids(tokenizer)
        end, last = np.array([2 * END_UNIT + 1], "<u4").tobytes(), np.array([END], "<i8").tobytes()
        for part in (part for batch in batches for part in slices(batch, "text")):
            data, offsets = text_bytes(part.column(1))
            split = split_words(data, offsets, fold=LOWER_CASE)
            coded = pa.array(split.hash.view("<i8")).dictionary_encode()
            which, marks = coded.indices.to_numpy(), coded.dictionary.to_numpy().view(U64)
            somewhere = np.zeros(len(marks), np.int64)
            somewhere[which] = np.arange(len(which))
            start, lengths = split.start[somewhere], (split.end - split.start)[somewhere]
            letters = LOWER_CASE[data[spread(start, lengths)]]
            words = pa.LargeStringArray.from_buffers(len(marks), pa.py_buffer(np.concatenate([[0], np.cumsum(lengths)])), pa.py_buffer(letters))
            ids, sizes = known.look_up(words, marks)
            lacking = sizes == 0
            units = 2 * np.insert(ids.astype(np.int64) + FIRST_UNIT, np.cumsum(sizes)[lacking], NOTHING)
            sizes[lacking] = 1
            ends = np.cumsum(sizes)
            units[ends - 1] += 1
            units = units[spread((ends - sizes)[which], sizes[which])].astype("<u4")
            cuts = np.concatenate([[0], np.cumsum(sizes[which])])[split.first]
            found = [units[a:b].tobytes() + end for a, b in zip(cuts[:-1], cuts[1:])]
            hashes = [split.hash[a:b].tobytes() + last for a, b in zip(split.first[:-1], split.first[1:])]
            kept = [part.column(name) for name in ("doc_id", "learn", "turn")]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(hashes, pa.binary()), pa.array(found, pa.binary())], names=["doc_id", "learn", "turn", "words", "units"])
        pa.default_memory_pool().release_unused()  # the worker process goes on to other tasks

    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select("doc_id", text.alias("text"), F.coalesce(learn, F.lit(False)).alias("learn"))
    # Texts of one turn stand in a row and in short pages, so that a round of training reads little of the others.
    place = F.xxhash64("text", "doc_id")
    rows = rows.withColumn("turn", F.shiftright(F.shiftrightunsigned(place, 32) * ROUNDS, 32))
    mixed = rows.repartition(F.xxhash64("doc_id", "text")).sortWithinPartitions(place)
    folder = run_folder(docs.sparkSession, "language-model")
    kind = rows.schema["doc_id"].dataType.simpleString()
    mixed.mapInArrow(run, f"doc_id {kind}, learn boolean, turn long, words binary, units binary").write.options(**PAGES).parquet(folder)
    return docs.sparkSession.read.parquet(folder)


def row_sums(table: np.ndarray, rows: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sum of the first sizes[0] of the named rows of a table, of the next sizes[1], and so on."""
    start, order = np.cumsum(sizes) - sizes, np.argsort(-sizes, kind="stable")
    first, falling = start[order], -sizes[order]
    total = np.zeros((len(sizes), table.shape[1]), table.dtype)
    for place in range(min(sizes.max(initial=0), 16)):  # the largest ones come first
        more = np.searchsorted(falling, -place)
        total[:more] += table.take(rows[first[:more] + place], 0)
    for long in range(np.searchsorted(falling, -16)):
        total[long] = np.ones(-falling[long], table.dtype) @ table.take(rows[first[long] : first[long] - falling[long]], 0)
    found = np.empty_like(total)
    found[order] = total
    return found


def grouped(kinds: np.ndarray, n: int) -> np.ndarray:
    """Places in the order of their kinds, which are below n; numbers of few bytes sort faster."""
    return np.argsort(kinds.astype(np.min_scalar_type(n)), kind="stable")


class Tokens:
    """The words and ends of consecutive texts. Each different word is described once, and tokens name theirs by number."""

    def __init__(self, words: pa.Array, units: pa.Array):
        found, offsets = text_bytes(words)
        self.first = offsets // 8  # text i has tokens first[i]:first[i + 1]
        coded = pa.array(found.view("<i8")).dictionary_encode()
        marked = text_bytes(units)[0].view("<u4")
        stop = np.flatnonzero(marked & 1) + 1
        self.word = coded.indices.to_numpy().astype(np.int64)  # of each token, as its place in hash
        self.hash = coded.dictionary.to_numpy()
        somewhere = np.zeros(len(self.hash), np.int64)
        somewhere[self.word] = np.arange(len(stop))
        start = np.concatenate([[0], stop])[somewhere]
        self.sizes = stop[somewhere] - start  # word i has so many units, which stand in a row with those of the others
        self.units = (marked[spread(start, self.sizes)] >> 1).astype(np.int64)

    @property
    def text(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def sums(self, table: np.ndarray) -> np.ndarray:
        """Sum of the units' rows of a table for each different word."""
        return row_sums(table, self.units, self.sizes)


@dataclass
class Vectors:
    """A vector for each unit, and the middle of each group of words."""

    units: np.ndarray
    middle: np.ndarray

    def of(self, tokens: Tokens) -> np.ndarray:
        """Vector of each different word."""
        return tokens.sums(self.units) / tokens.sizes[:, None].astype(np.float32)

    def groups(self, tokens: Tokens, vectors: np.ndarray) -> np.ndarray:
        """Class of each different word, were there no single words: 0 for ends."""
        return np.where(tokens.hash == END, 0, (vectors @ self.middle.T).argmax(1) + 1)


def learn_vectors(encoded: DataFrame, size: int) -> Vectors:
    """Describe each unit by those near it, as random projections of their counts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = np.random.default_rng(5).choice(np.array([-1, 1], np.float32), (size, WIDTH))
        total = np.zeros((size, WIDTH + 1))
        for part in (part for batch in batches for part in slices(batch, "words", SLICE)):
            tokens = Tokens(*part.columns)
            words = len(tokens.hash)
            own, n = tokens.sums(code), np.bincount(tokens.word, minlength=words)
            length = np.diff(tokens.first)
            turns = -(-length // NEAR)
            blocks = np.minimum(NEAR, np.repeat(length, turns) - NEAR * spread(np.zeros(len(turns), np.int64), turns))
            block, of = np.repeat(np.arange(len(blocks)), blocks), np.repeat(np.arange(words), tokens.sizes)
            # Added up by block, then by word, then by unit.
            near = row_sums(own, tokens.word, blocks)
            near = row_sums(near, block[grouped(tokens.word, words)], n) - n[:, None].astype(np.float32) * own
            count = np.bincount(tokens.units, minlength=size)
            met = np.flatnonzero(count)
            total[met, :-1] += row_sums(near, of[grouped(tokens.units, size)], count[met])
            total[:, -1] += np.bincount(tokens.units, n[of], size)
        met = np.flatnonzero(total[:, -1])
        yield pa.RecordBatch.from_arrays([pa.array(met), *(pa.array(column[met].astype(np.int64)) for column in total.T)], names=["unit", *sums])

    sums = [f"near_{i}" for i in range(WIDTH)] + ["n"]
    found = encoded.select("words", "units").mapInArrow(run, ", ".join(f"{name} long" for name in ["unit", *sums])).groupBy("unit").agg(*(F.sum(name).alias(name) for name in sums)).toArrow()
    total = np.zeros((size, WIDTH + 1))
    total[found["unit"].to_numpy()] = np.stack([found[name].to_numpy() for name in sums], 1)
    near, n = total[:, :-1], total[:, -1]
    near = near - n[:, None] * near.sum(0) / max(1, n.sum())
    near = (near / (np.linalg.norm(near, axis=1, keepdims=True) + 1e-6)).astype(np.float32)
    near[END_UNIT] = WIDTH**-0.5
    often = np.argsort(-n, kind="stable")
    middle = near[often[:GROUPS]]
    for _ in range(15):
        group = (near @ middle.T).argmax(1)
        for c in range(GROUPS):
            if n[group == c].any():
                middle[c] = n[group == c] @ near[group == c]
                middle[c] /= np.linalg.norm(middle[c]) + 1e-6
    return Vectors(near, middle)


def count_words(encoded: DataFrame, vectors: Vectors) -> DataFrame:
    """word (hash), its group and n over all texts, with one END for each text."""
    shared = encoded.sparkSession.sparkContext.broadcast(vectors)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in slices(batch, "words", 2 * SLICE)):
            tokens = Tokens(*part.columns)
            groups = shared.value.groups(tokens, shared.value.of(tokens))
            yield pa.RecordBatch.from_pydict({"word": tokens.hash, "group": groups, "n": np.bincount(tokens.word, minlength=len(groups))})

    return encoded.select("words", "units").mapInArrow(run, "word long, group long, n long").groupBy("word").agg(F.min("group").alias("group"), F.sum("n").alias("n"))


def _times(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """x @ weights as one large product instead of one for each window."""
    return (x.reshape(-1, x.shape[-1]) @ weights).reshape(*x.shape[:-1], -1)


def _total(x: np.ndarray) -> np.ndarray:
    """Sums over the last axis, which a product finds faster where it is short."""
    return _times(x, np.ones((x.shape[-1], 1), np.float32))


def _powers(x: np.ndarray) -> np.ndarray:
    """Exponentials, in place; values beyond LARGEST count as that."""
    return np.exp(np.clip(x, -LARGEST, LARGEST, out=x), out=x)


def _tanh(x: np.ndarray) -> np.ndarray:
    """Hyperbolic tangent, in place; numpy's own takes longer."""
    x *= 2
    _powers(x)
    x += 1
    np.divide(-2, x, out=x)
    x += 1
    return x


def _shares(x: np.ndarray, allowed: np.ndarray | None = None) -> np.ndarray:
    """Softmax over the last axis, in place."""
    _powers(x)
    if allowed is not None:
        x *= allowed
    x /= _total(x)
    return x


@dataclass
class Attention:
    """One causal self-attention layer that predicts the class of the next word."""

    vectors: Vectors
    single: np.ndarray  # hashes of the words that are classes of their own, in order
    weights: dict[str, np.ndarray]

    def classes(self, tokens: Tokens, vectors: np.ndarray) -> np.ndarray:
        """Class of each different word."""
        found = self.vectors.groups(tokens, vectors)
        if len(self.single):
            at = np.minimum(np.searchsorted(self.single, tokens.hash), len(self.single) - 1)
            found = np.where(self.single[at] == tokens.hash, 1 + GROUPS + at, found)
        return found

    def project(self, x: np.ndarray) -> np.ndarray:
        """What each input looks for, its own part of the state, what it is found by, and what it adds to the states of others."""
        w = self.weights
        return _times(x, np.concatenate([w["query"] * np.float32(MATCHED**-0.5), w["own"], w["key"], w["value"]], 1))

    def states(self, q: np.ndarray, own: np.ndarray, k: np.ndarray, v: np.ndarray, begins: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """What the last inputs of each window look at, and their states. Where begins holds, the text does so with the first of them."""
        back = np.arange(k.shape[1] - q.shape[1], k.shape[1])[:, None] - np.arange(k.shape[1])
        look = q @ k.transpose(0, 2, 1)
        look += self.weights["back"][np.maximum(back, 0)]
        if begins is not None:
            look[begins, :, : -q.shape[1]] = -LARGEST
        look = _shares(look, (back >= 0).astype(np.float32))
        return look, _tanh(own + look @ v)

    def scores(self, states: np.ndarray) -> np.ndarray:
        """How well each class follows, on a logarithmic scale."""
        found = _times(states, self.weights["out"])
        found += self.weights["bias"]
        return found

    def slope(self, x: np.ndarray, valid: np.ndarray, wanted: np.ndarray) -> dict[str, np.ndarray]:
        """Gradient of the mean log probability of the wanted classes."""
        flat, share = lambda a: a.reshape(-1, a.shape[-1]), -1 / np.float32(valid.sum())
        q, own, k, v = np.split(self.project(x), PARTS, -1)
        shares, state = self.states(q, own, k, v)
        d = _shares(self.scores(state))
        flat(d)[np.arange(wanted.size), wanted.ravel()] -= 1
        d[~valid] = 0
        found = {"out": flat(state).T @ flat(d), "bias": np.ones(wanted.size, np.float32) @ flat(d)}
        d = _times(d, self.weights["out"].T)
        d *= 1 - state**2
        look = d @ v.transpose(0, 2, 1)
        look -= _total(look * shares)
        look *= shares
        back = np.maximum(np.arange(WINDOW)[:, None] - np.arange(WINDOW), 0)
        found["back"] = np.bincount(back.ravel(), look.sum(0).ravel(), WINDOW).astype(np.float32)
        parts = {"own": d, "value": shares.transpose(0, 2, 1) @ d, "query": look @ k * np.float32(MATCHED**-0.5), "key": look.transpose(0, 2, 1) @ q}
        slopes = np.split(flat(x).T @ flat(np.concatenate([*parts.values()], -1)), np.cumsum([part.shape[-1] for part in parts.values()])[:-1], 1)
        return {name: value * share for name, value in (found | dict(zip(parts, slopes))).items()}

    def rows(self, tokens: Tokens, vectors: np.ndarray, size: int, batch: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Inputs, places and validity of all tokens, in rows of so many from each text's start on."""
        sizes = np.diff(tokens.first)
        turns = -(-sizes // size)
        text = np.repeat(np.arange(len(sizes)), turns)
        begin = tokens.first[text] + size * spread(np.zeros(len(turns), np.int64), turns)
        # Each input is the token before the one to predict; the end of a text stands before the next.
        before, vectors = np.concatenate([[0], tokens.word + 1]), np.concatenate([self.vectors.units[[END_UNIT]], vectors])
        for at in range(0, len(begin), batch):
            cut = slice(at, at + batch)
            spot = begin[cut, None] + np.arange(size)
            valid = spot < tokens.first[text[cut] + 1, None]
            spot = np.minimum(spot, len(tokens.word) - 1)
            yield vectors.take(np.where(valid, before[spot], 0), 0), spot, valid


def train(encoded: DataFrame, model: Attention, tokens: int) -> None:
    """Fit the model's weights to all texts, which have so many tokens."""
    steps = tokens // (WINDOW * BATCH) + 1
    again = -(-LEAST_STEPS // steps) if steps < LEAST_STEPS else 0
    shapes = {name: value.shape for name, value in model.weights.items()}
    for turn in range(ROUNDS):
        shared, rate = encoded.sparkSession.sparkContext.broadcast(model), 0.01 / 2**turn

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            copy = Attention(shared.value.vectors, shared.value.single, {name: value.copy() for name, value in shared.value.weights.items()})
            slow, fast = ({name: np.zeros_like(value) for name, value in copy.weights.items()} for _ in range(2))
            done = 0
            for part in (part for batch in batches for part in slices(batch, "words", SLICE)):
                found = Tokens(*part.columns)
                vectors = copy.vectors.of(found)
                classes = copy.classes(found, vectors)[found.word]
                for _ in range(-(-again // ROUNDS) or 1):
                    for x, spot, valid in copy.rows(found, vectors, WINDOW, BATCH):
                        done += 1
                        for name, slope in copy.slope(x, valid, classes[spot]).items():
                            slow[name] = 0.9 * slow[name] + 0.1 * slope
                            fast[name] = 0.99 * fast[name] + 0.01 * slope**2
                            copy.weights[name] += (rate * slow[name] / (1 - 0.9**done) / (np.sqrt(fast[name] / (1 - 0.99**done)) + 1e-8)).astype(np.float32)
            if done:
                flat = np.concatenate([copy.weights[name].ravel() for name in shapes]).astype(float)
                yield pa.RecordBatch.from_pydict({"steps": [done], "weights": [flat]})

        # Few texts take part in every round, many in one each.
        rows = (encoded if again else encoded.where(F.col("turn") == turn)).select("words", "units")
        copies = rows.mapInArrow(run, "steps long, weights array<double>").select("steps", F.posexplode("weights").alias("place", "weight"))
        mean = copies.groupBy("place").agg((F.sum(F.col("weight") * F.col("steps")) / F.sum("steps")).alias("weight")).toArrow().sort_by("place")["weight"].to_numpy()
        if len(mean):
            cuts = np.cumsum([int(np.prod(shape)) for shape in shapes.values()])[:-1]
            model.weights = {name: part.reshape(shapes[name]).astype(np.float32) for name, part in zip(shapes, np.split(mean, cuts))}


def chances(model: Attention, tokens: Tokens, vectors: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """log10 probability of every token's class, given the text before it."""
    half, found = WINDOW // 2, np.zeros(len(classes), np.float32)
    starts = np.zeros(len(classes), bool)
    starts[tokens.first[:-1]] = True
    last = np.zeros((1, half, PARTS[-1] + STATE), np.float32)
    for x, spot, valid in model.rows(tokens, vectors, half, 2 * BATCH):
        # Every input is projected once; each row's window is the row before and itself.
        made = np.concatenate([last, model.project(x)])
        last = made[-1:]
        q, own = np.split(made[1:, :, : PARTS[1]], PARTS[:1], -1)
        k, v = np.split(sliding_window_view(made.reshape(-1, made.shape[-1])[:, PARTS[1] :], WINDOW, 0)[::half].transpose(0, 2, 1), [MATCHED], -1)
        chance = _powers(model.scores(model.states(q, own, k, v, starts[spot[:, 0]])[1]))
        right = np.take_along_axis(chance, classes[spot][..., None], -1) / _total(chance)
        found[spot[valid]] = right[valid, 0]
    return np.log10(found + 1e-12)


def score_texts(docs: DataFrame, learn: Column, tokenizer: str) -> DataFrame:
    """doc_id, n_tokens, n_known, train_tokens, base_score (word counts alone) and score of every document.

    The model learns from the rows where learn holds. Scores are log10
    probabilities of the whole text, its words in lower case and its end.
    """
    spark = docs.sparkSession
    encoded = encode(docs, learn, tokenizer)
    training = encoded.where("learn").select("turn", "words", "units")
    vectors = learn_vectors(training, max(word_ids(tokenizer).tokenizer.get_vocab().values()) + 1 + FIRST_UNIT)
    counts = count_words(training, vectors).checkpoint()
    top = counts.orderBy(F.desc("n"), "word").limit(FREQUENT_WORDS).toPandas()
    single = np.sort(top["word"][top["word"] != END].to_numpy(np.int64)[:SINGLE])
    top = top.sort_values("word")
    own = F.col("word").isin(single.tolist())
    masses = counts.groupBy(F.when(own, F.col("word")).alias("own"), F.when(~own, F.col("group")).alias("group")).agg(F.sum("n").alias("n"), F.count("*").alias("words")).collect()
    seen, kinds = np.zeros(CLASSES), np.zeros(CLASSES)
    for row in masses:
        place = row.group if row.own is None else 1 + GROUPS + int(np.searchsorted(single, row.own))
        seen[place], kinds[place] = row.n, row.words
    every = int(seen.sum())
    room, rooms = np.log10(every + 0.1 * (kinds.sum() + 1)), np.log10(seen + 0.1 * (kinds + 1))

    draw = np.random.default_rng(5)
    normal = lambda *shape: (draw.standard_normal(shape) * 0.25).astype(np.float32)
    weights = {"query": normal(WIDTH, MATCHED), "key": normal(WIDTH, MATCHED), "value": normal(WIDTH, STATE), "own": normal(WIDTH, STATE), "out": normal(STATE, CLASSES) * 0}
    model = Attention(vectors, single, weights | {"bias": np.log(seen + 0.1).astype(np.float32), "back": np.zeros(WINDOW, np.float32)})
    train(training, model, every)
    shared = spark.sparkContext.broadcast((model, top["word"].to_numpy(np.int64), top["n"].to_numpy(np.int64)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        attention, frequent, often = shared.value
        for part in (part for batch in batches for part in slices(batch, "words", SLICE)):
            tokens = Tokens(part.column(1), part.column(2))
            text, vectors = tokens.text, attention.vectors.of(tokens)
            classes = attention.classes(tokens, vectors)[tokens.word]
            order = np.argsort(tokens.hash)  # in order, neighbours are found near each other
            at = np.empty(len(order), np.int64)
            at[order] = np.minimum(np.searchsorted(frequent, tokens.hash[order]), max(0, len(frequent) - 1))
            here = (frequent[at] == tokens.hash if len(frequent) else np.zeros(len(at), bool))[tokens.word]
            at = at[tokens.word]
            total = lambda values, of: np.bincount(of, values, part.num_rows).astype(float)  # whole numbers if there are none
            rare = np.concatenate([[0], np.cumsum(np.bincount(text[~here], minlength=part.num_rows))]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    part.column(0), pa.array(np.diff(tokens.first)), pa.array(np.bincount(text[here], minlength=part.num_rows)), pa.array(total(np.log10(often[at[here]] + 0.1), text[here])),
                    pa.array(total(chances(attention, tokens, vectors, classes) - rooms[classes], text)), pa.ListArray.from_arrays(rare, pa.array(tokens.hash[tokens.word[~here]])),
                ],
                names=["doc_id", "n_tokens", "n_known", "counted", "fit", "words"],
            )

    kind = encoded.schema["doc_id"].dataType.simpleString()
    rows = encoded.select("doc_id", "words", "units").mapInArrow(run, f"doc_id {kind}, n_tokens long, n_known long, counted double, fit double, words array<long>")
    scored = rows.withColumn("row", F.monotonically_increasing_id()).checkpoint()
    n = F.coalesce("n", F.lit(0))
    added = scored.select("row", F.explode("words").alias("word")).join(counts, "word", "left").groupBy("row").agg(F.sum((n > 0).cast("long")).alias("more_known"), F.sum(F.log10(n + 0.1)).alias("more_counted"))
    counted = F.col("counted") + F.coalesce("more_counted", F.lit(0.0))
    return scored.join(added, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(every).cast("long").alias("train_tokens"),
        (counted - F.col("n_tokens") * float(room)).alias("base_score"),
        (counted + F.col("fit")).alias("score"),
    )
