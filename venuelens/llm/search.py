"""Ranked lexical search: the best documents for each query text by exact integer scores.

A document's score for a query sums, over the query's terms, the term's weight
times its impact in the document, which levels off with repetitions and falls
with the document's length. Both are whole numbers.

1. Every document keeps only the terms that occur in some query, with their
   counts. These small rows are written once.
2. Queries and documents are laid out as dense tiles: a tile of queries has the
   weights of the terms that it really uses, a tile of documents the impacts of
   the same terms. One matrix multiplication scores all queries of the tile
   against all documents of the other. It runs in float64, and a tile whose sums
   could pass 2**53 is multiplied in parts, so every score is exact.
3. Each task keeps the best documents of every query, ties included, and the
   best of all tasks are ranked at the end.

Queries are taken in blocks of bounded size, each with its own pass over the
documents. Null and empty texts have no terms and are neither found nor
find anything. Query rows that are repeated whole count once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from venuelens.llm.words import LOWER_CASE, PLAIN_WORDS, slices, split_words, text_bytes
from venuelens.operators.ranking import running_totals

#: Terms are runs of ASCII digits, ASCII letters and all characters beyond ASCII.
TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
BEST = 10
#: Pairs of a query and one of its terms that one pass over the documents serves.
BLOCK_TERMS = 1_000_000
#: Sides of the tiles: queries, terms and documents.
TILE_QUERIES, TILE_TERMS, TILE_DOCS = 256, 4096, 1024
#: No impact is larger, and float64 adds whole numbers exactly below this sum.
MOST_IMPACT, EXACT_BELOW = 1_000_000, 2**53


def query_terms(queries: DataFrame, key: str) -> DataFrame:
    """number (one for each distinct query), its key, and every term of it with its count."""
    lowered = F.translate(F.col("text").cast("string"), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    distinct = queries.select(F.col(key).alias("key"), F.col("text").cast("string").alias("text")).distinct()
    terms = distinct.select("key", F.xxhash64("key", "text").alias("query"), F.explode(F.regexp_extract_all(lowered, F.lit(TERM), F.lit(0))).alias("term"))
    return terms.groupBy("key", "query", "term").agg(F.count("*").alias("times"))


def _hashes(terms: list[str]) -> np.ndarray:
    return split_words(*text_bytes(pa.array(terms, pa.string())), PLAIN_WORDS, LOWER_CASE).hash


def term_vectors(docs: DataFrame, terms: list[str]) -> DataFrame:
    """doc_id, length (terms with repeats), and the given terms that occur, by position in the list, with their counts."""
    hashes = _hashes(terms)
    order = np.argsort(hashes)
    ranked = hashes[order]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in slices(batch, "text")):
            words = split_words(*text_bytes(part.column(1)), PLAIN_WORDS, LOWER_CASE)
            at = np.minimum(np.searchsorted(ranked, words.hash), len(ranked) - 1)
            known = np.flatnonzero(ranked[at] == words.hash)
            cells, times = np.unique(words.text[known] * len(ranked) + order[at[known]], return_counts=True)
            ends = np.searchsorted(cells, np.arange(part.num_rows + 1) * len(ranked)).astype(np.int32)
            lists = [pa.ListArray.from_arrays(ends, pa.array(values.astype(np.int32))) for values in (cells % len(ranked), times)]
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(words.counts.astype(np.int64)), *lists], names=["doc_id", "length", "terms", "times"])

    rows = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, length long, terms array<int>, times array<int>")


def exact_product(weights: np.ndarray, impacts: np.ndarray) -> np.ndarray:
    """Matrix product of whole numbers as int64; weights too large for exact sums are multiplied in halves."""
    if weights.sum(axis=1).max(initial=0) * MOST_IMPACT < EXACT_BELOW:
        return (weights @ impacts).astype(np.int64)
    half = np.floor(weights / 2)
    return exact_product(half, impacts) + exact_product(weights - half, impacts)


def impacts(times: np.ndarray, lengths: np.ndarray, documents: int, total: int) -> np.ndarray:
    """How much a term adds that occurs so many times in documents of these lengths."""
    numbers = lengths if 75 * int(lengths.max(initial=0)) * documents < 2**63 else lengths.astype(object)
    size = 25 + (75 * numbers * documents // total).astype(np.int64)
    return 1_000_000_000 * times // (1000 * times + 8 * size)


def _best(found: pa.Table, best: int) -> pa.Table:
    """The best rows of each query, by score and then doc_id."""
    ranked = found.sort_by([("query", "ascending"), ("score", "descending"), ("doc_id", "ascending")])
    query = ranked.column("query").to_numpy()
    return ranked.filter(pa.array(np.arange(len(query)) - np.searchsorted(query, query) < best))


def _dense(rows: np.ndarray, terms: np.ndarray, values: np.ndarray, height: int, used: np.ndarray) -> np.ndarray:
    """A tile with a row for each query or document and a column for each of the used terms."""
    at = np.minimum(np.searchsorted(used, terms), len(used) - 1)
    inside = used[at] == terms
    tile = np.zeros((height, len(used)))
    tile[rows[inside], at[inside]] = values[inside]
    return tile


def best_documents(vectors: DataFrame, weights: tuple[np.ndarray, np.ndarray, np.ndarray], documents: int, total: int, best: int) -> DataFrame:
    """query, score and doc_id of each task's best documents for every query.

    ``weights`` has the queries' numbers in ascending order, their terms and the
    terms' weights; ``documents`` and ``total`` count the documents and all their terms.
    """
    query, term, weight = weights
    tiles = []
    for first in range(0, int(query[-1]) + 1, TILE_QUERIES):
        own = slice(*np.searchsorted(query, (first, first + TILE_QUERIES)))
        tiles.append((first, own, np.unique(term[own])))

    def score(part: pa.RecordBatch, least: np.ndarray) -> Iterator[pa.Table]:
        """All rows of a tile of documents that may be among the best."""
        lists = part.column(2)
        doc = np.repeat(np.arange(part.num_rows), pc.list_value_length(lists).to_numpy(zero_copy_only=False))
        terms, times = (pc.list_flatten(part.column(i)).to_numpy().astype(np.int64) for i in (2, 3))
        impact = impacts(times, part.column(1).to_numpy()[doc], documents, total)
        for first, own, used in tiles:
            height = min(TILE_QUERIES, len(least) - first)
            scores = np.zeros((height, part.num_rows), np.int64)
            for begin in range(0, len(used), TILE_TERMS):
                some = used[begin : begin + TILE_TERMS]
                scores += exact_product(_dense(query[own] - first, term[own], weight[own], height, some), _dense(doc, terms, impact, part.num_rows, some).T)
            bar = np.maximum(least[first : first + height], 1)
            if part.num_rows > best:
                bar = np.maximum(bar, np.partition(scores, -best, axis=1)[:, -best])
            row, column = np.nonzero(scores >= bar[:, None])
            yield pa.table({"query": row + first, "score": scores[row, column], "doc_id": part.column(0).take(pa.array(column))})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, least = None, np.zeros(int(query[-1]) + 1, np.int64)
        for batch in batches:
            for begin in range(0, batch.num_rows, TILE_DOCS):
                new = [*score(batch.slice(begin, TILE_DOCS), least)]
                found = _best(pa.concat_tables(new if found is None else [found, *new]), best)
                numbers, scores = found.column("query").to_numpy(), found.column("score").to_numpy()
                full = np.flatnonzero(np.bincount(numbers, minlength=len(least)) == best)
                least[full] = scores[np.searchsorted(numbers, full, "right") - 1]
        if found is not None:
            yield from found.combine_chunks().to_batches()

    return vectors.where(F.size("terms") > 0).mapInArrow(run, f"query long, score long, doc_id {vectors.schema['doc_id'].dataType.simpleString()}")


def search(docs: DataFrame, queries: DataFrame, key: str, best: int = BEST) -> DataFrame:
    """The query's key, rank (from 1), doc_id and score of the best documents for each query; equal scores by doc_id."""
    terms = query_terms(queries, key).checkpoint()
    sizes = running_totals(terms.groupBy("query").agg(F.count("*").alias("size")), [], [F.col("query")], "size")
    blocks = sizes.select("query", F.floor((F.col("total") - 1) / BLOCK_TERMS).cast("int").alias("block")).checkpoint()
    found = []
    for (block,) in blocks.select("block").distinct().collect():
        rows = terms.join(blocks.where(F.col("block") == block), "query").select("query", "term", "times").orderBy("query").toPandas()
        lexicon = np.unique(rows["term"])
        vectors = term_vectors(docs, lexicon.tolist()).checkpoint()
        documents, total = vectors.agg(F.count_if(F.col("length") > 0), F.coalesce(F.sum("length"), F.lit(0))).first()
        holding = np.zeros(len(lexicon), np.int64)
        for term, n in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
            holding[term] = n
        weight = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * int(n) + 1))) for n in holding])
        numbers, number = np.unique(rows["query"], return_inverse=True)
        term = np.searchsorted(lexicon, rows["term"])
        own = best_documents(vectors, (number, term, weight[term] * rows["times"].to_numpy()), documents, total, best)
        names = docs.sparkSession.createDataFrame([(i, int(n)) for i, n in enumerate(numbers)], "query long, number long")
        found.append(own.join(names, "query").select(F.col("number").alias("query"), "score", "doc_id"))
    if not found:
        found = [docs.select(F.lit(0).cast("long").alias("query"), F.lit(0).cast("long").alias("score"), "doc_id").where("false")]
    order = Window.partitionBy("query").orderBy(F.col("score").desc(), F.col("doc_id").asc_nulls_last())
    ranked = reduce(DataFrame.unionByName, found).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    return ranked.join(terms.select("query", "key").distinct(), "query").select(F.col("key").alias(key), "rank", "doc_id", "score")
