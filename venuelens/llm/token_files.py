"""Files of token ids in a canonical, length-limited Huffman code.

A token file is a folder with two Parquet tables. ``code`` has the code length
of every id, from which the canonical code follows. ``blocks`` has the ids:
each row holds a run of whole documents, their ids as one bit stream, and the
bit offset of every CHECKPOINT-th id. Blocks decode on their own, and within a
block all stretches between checkpoints are decoded side by side, one table
look-up per id.

Documents follow one another by doc_id, or in the order that the caller names.
Those with an equal place are ordered by their ids, so reruns agree.

Every document ends with END_ID, so null and empty texts have one id. Rows that
repeat a doc_id stay separate documents.
"""

from __future__ import annotations

import heapq
import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from venuelens.llm.subwords import word_ids

END_ID = 1
LONGEST_CODE = 16
CHECKPOINT = 512
BLOCK_IDS = 1 << 20


def code_lengths(counts: dict[int, int], longest: int = LONGEST_CODE) -> dict[int, int]:
    """Code length of every id with a count, optimal among codes of at most longest bits (package-merge)."""
    if len(counts) == 1:
        return dict.fromkeys(counts, 1)
    longest = max(longest, (len(counts) - 1).bit_length())
    leaves = sorted((n, i) for i, n in counts.items())
    # A package is (weight, its leaf or None, its two parts); the cheapest 2n - 2 of the last row are chosen.
    single = [(n, i, None) for n, i in leaves]
    row = single
    for _ in range(longest - 1):
        pairs = [(a[0] + b[0], None, (a, b)) for a, b in zip(row[::2], row[1::2])]
        row = list(heapq.merge(single, pairs, key=lambda x: x[0]))
    lengths = dict.fromkeys(counts, 0)
    open_ = row[: 2 * len(leaves) - 2]
    while open_:
        _, leaf, parts = open_.pop()
        if parts is None:
            lengths[leaf] += 1
        else:
            open_.extend(parts)
    return lengths


class Code:
    """The canonical code of given lengths: ids of equal length take consecutive codes in ascending order."""

    def __init__(self, lengths: dict[int, int]):
        self.longest = max(lengths.values())
        self.length = np.zeros(max(lengths) + 1, np.int64)
        self.bits = np.zeros(max(lengths) + 1, np.uint64)
        self.id_at = np.zeros(1 << self.longest, np.uint32)  # by the next bits of the stream
        at = 0
        for size, i in sorted((size, i) for i, size in lengths.items()):
            self.length[i], self.bits[i] = size, at >> (self.longest - size)
            self.id_at[at : at + (1 << (self.longest - size))] = i
            at += 1 << (self.longest - size)

    def encode(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The ids' bit stream and the bit offset of every CHECKPOINT-th id."""
        sizes = self.length[ids]
        ends = np.cumsum(sizes)
        starts = ends - sizes
        word = starts >> 5
        shifted = self.bits[ids] << (64 - (starts & 31) - sizes).astype(np.uint64)
        n = int(ends[-1] >> 5) + 2
        # Bits of different ids never overlap, so sums of at most 32 bits are exact unions.
        high = np.bincount(word, (shifted >> np.uint64(32)).astype(float), n)
        low = np.bincount(word + 1, (shifted & np.uint64(0xFFFFFFFF)).astype(float), n)
        return (high + low).astype(">u4").tobytes(), starts[::CHECKPOINT]

    def decode(self, stream: bytes, checkpoints: np.ndarray, n: int) -> np.ndarray:
        """The n ids of a bit stream."""
        data = np.frombuffer(stream + bytes(8), np.uint8).astype(np.uint32)
        ahead = (data[:-3] << 24) | (data[1:-2] << 16) | (data[2:-1] << 8) | data[3:]
        at = checkpoints.astype(np.int64)
        out = np.zeros((CHECKPOINT, len(at)), np.uint32)
        last = len(ahead) - 1
        for step in range(CHECKPOINT):
            window = (ahead[np.minimum(at >> 3, last)] << (at & 7).astype(np.uint32)) >> np.uint32(32 - self.longest)
            out[step] = self.id_at[window]
            at += self.length[out[step]]
        return out.T.reshape(-1)[:n]


def written_order(docs: DataFrame) -> list[Column]:
    """The order in which the rows of a table were written; doc_id if they don't come from files."""
    if not docs.inputFiles():
        return [F.col("doc_id")]
    origin = docs.metadataColumn("_metadata")
    return [F.length(origin["file_path"]), origin["file_path"], origin["row_index"]]


def encode_texts(docs: DataFrame, tokenizer: str, order: Sequence[Column | str] = ("doc_id",)) -> DataFrame:
    """doc_id, place in the order and ids (little-endian bytes, END_ID last) of every whole text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_ids(tokenizer)
        end = np.array([END_ID], words.dtype).tobytes()
        for batch in batches:
            ids = [found + end for found in words.encode_all(batch.column(2).to_pylist())]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(ids, pa.binary())], names=["doc_id", "place", "ids"])

    place = F.struct(*(F.col(by).alias(f"by_{i}") if isinstance(by, str) else by.alias(f"by_{i}") for i, by in enumerate(order)))
    rows = docs.select("doc_id", place.alias("place"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(run, f"{', '.join(f'{name} {rows.schema[name].dataType.simpleString()}' for name in ('doc_id', 'place'))}, ids binary")


def _count_ids(tokens: DataFrame, dtype: str) -> dict[int, int]:
    """How often each id occurs; at most one entry for each id of the vocabulary."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            for raw in batch.column(0):
                found = np.bincount(np.frombuffer(raw.as_buffer(), dtype))
                if len(found) > len(total):
                    found, total = total, found.astype(np.int64)
                total[: len(found)] += found
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"id": used, "n": total[used]})

    return {row.id: row.n for row in tokens.select("ids").mapInArrow(run, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).collect()}


def write_token_files(docs: DataFrame, tokenizer: str, folder: str, order: Sequence[Column | str] = ("doc_id",)) -> None:
    """Encode all texts and write them, in the given order, as a new token file."""
    spark, dtype = docs.sparkSession, word_ids(tokenizer).dtype.str
    encode_texts(docs, tokenizer, order).write.option("compression", "zstd").parquet(f"{folder}/ids")
    tokens = spark.read.parquet(f"{folder}/ids")
    lengths = code_lengths(_count_ids(tokens, dtype) or {END_ID: 1})
    spark.createDataFrame(sorted(lengths.items()), "id int, bits int").coalesce(1).write.parquet(f"{folder}/code")
    kind = tokens.schema["doc_id"].dataType.simpleString()

    def block(number: int, docs: list, ids: list[np.ndarray], code: Code) -> pa.RecordBatch:
        stream, checkpoints = code.encode(np.concatenate(ids))
        part = TaskContext.get().partitionId()
        return pa.RecordBatch.from_pydict(
            {"part": pa.array([part], pa.int32()), "block": pa.array([number], pa.int32()), "n_ids": [sum(map(len, ids))], "doc_ids": [docs], "doc_sizes": [[*map(len, ids)]], "checkpoints": [checkpoints], "stream": [stream]}
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code, number, size = Code(lengths), 0, 0
        docs, ids = [], []
        for batch in batches:
            for doc, raw in zip(batch.column(0).to_pylist(), batch.column(1)):
                docs.append(doc)
                ids.append(np.frombuffer(raw.as_buffer(), dtype).astype(np.int64))
                size += len(ids[-1])
                if size >= BLOCK_IDS:
                    yield block(number, docs, ids, code)
                    docs, ids, number, size = [], [], number + 1, 0
        if docs:
            yield block(number, docs, ids, code)

    blocks = tokens.repartitionByRange("place").sortWithinPartitions("place", "ids").select("doc_id", "ids").mapInArrow(
        run, f"part int, block int, n_ids long, doc_ids array<{kind}>, doc_sizes array<long>, checkpoints array<long>, stream binary"
    )
    blocks.write.option("compression", "none").parquet(f"{folder}/blocks")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """doc_id, start (ids of all documents before it), n_tokens and ids_crc32 of every document in a token file."""
    lengths = {row.id: row.bits for row in spark.read.parquet(f"{folder}/code").collect()}
    blocks = spark.read.parquet(f"{folder}/blocks")
    kind = blocks.schema["doc_ids"].dataType.elementType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = Code(lengths)
        for batch in batches:
            for row in range(batch.num_rows):
                part, number, n, docs, sizes, checkpoints, stream = (column[row] for column in batch.columns)
                sizes = sizes.values.to_numpy()
                ids = code.decode(stream.as_py(), checkpoints.values.to_numpy(), n.as_py()).astype("<u4")
                ends = np.cumsum(sizes)
                sums = [zlib.crc32(ids[end - size : end]) for size, end in zip(sizes, ends)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part.as_py()] * len(sizes), pa.int32()), pa.array([number.as_py()] * len(sizes), pa.int32()), docs.values, pa.array(ends - sizes), pa.array(sizes), pa.array(sums, pa.int64())],
                    names=["part", "block", "doc_id", "inside", "n_tokens", "ids_crc32"],
                )

    read = blocks.mapInArrow(run, f"part int, block int, doc_id {kind}, inside long, n_tokens long, ids_crc32 long")
    sizes = blocks.select("part", "block", "n_ids")
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row for each written part
    parts = sizes.groupBy("part").agg(F.sum("n_ids").alias("n")).select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    within = Window.partitionBy("part").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.withColumn("first", F.coalesce(F.sum("n_ids").over(within), F.lit(0))).join(parts, "part").select("part", "block", (F.col("first") + F.col("before")).alias("first"))
    return read.join(starts, ["part", "block"]).select("doc_id", (F.col("first") + F.col("inside")).alias("start"), "n_tokens", "ids_crc32")
