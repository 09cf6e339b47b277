"""Shards of equal size that keep linked documents together.

Documents that share a link key, such as a hash of their text, are linked.
They start laid out group by group over all shards and then move in rounds of
balanced label propagation: every document looks at where its neighbours' bytes lie and
wants to go to the heaviest shard that has room. Shards admit movers up to
their free capacity, whole groups first, so no shard ever overfills and a
group too large for one shard fills several. Documents without links come
last and level out what is left.

Sizes end up equal within about a hundredth, unless a single document is larger. Rows that repeat a doc_id stay
together; null keys link nothing; an empty table gives no shards. Only
DataFrame functions are used.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venuelens.operators.ranking import running_totals

SHARDS = 16
MOST_ROUNDS = 12
#: A document above this part of a shard is placed before the smaller ones; a shard with less room is full.
LARGE_PARTS = 100


def _loads(nodes: DataFrame, shards: int) -> list[int]:
    """Bytes in each shard."""
    found = {row.shard: row.load for row in nodes.groupBy("shard").agg(F.sum("size").alias("load")).collect()}
    return [found.get(shard, 0) for shard in range(shards)]


def join_documents(left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
    """Join on doc_id, where null equals null."""
    return left.join(right.withColumnRenamed("doc_id", "same_id"), F.col("doc_id").eqNullSafe(F.col("same_id")), how).drop("same_id")


def _moves(nodes: DataFrame, links: DataFrame, room: list[int], least_room: float) -> DataFrame:
    """doc_id and the shard it moves to, for the documents that are admitted.

    A shard with less than least_room counts as full, or all would wait for it.
    """
    members = join_documents(links, nodes)
    weights = members.groupBy("key", F.col("shard").alias("to")).agg(F.sum("size").alias("weight"))
    open_ = [shard for shard, free in enumerate(room) if free > least_room]
    pulls = members.join(weights, "key").where((F.col("to") == F.col("shard")) | F.col("to").isin(open_))
    pulls = pulls.groupBy("doc_id", "size", "shard", "to").agg(F.sum("weight").alias("pull"), F.min("key").alias("group"))
    # Equal pulls are settled by a hash that all members of a group share, or pairs would swap places forever.
    best = F.max_by(F.struct("to", "group"), F.struct("pull", F.xxhash64("group", "to")))
    wishes = pulls.groupBy("doc_id", "size", "shard").agg(best.alias("best")).select("doc_id", "size", "shard", "best.*").where("to <> shard")
    queued = running_totals(wishes, ["to"], [F.xxhash64("group"), F.col("doc_id")], "size", "queue")
    free = F.element_at(F.array(*(F.lit(x).cast("long") for x in room)), F.col("to") + 1)
    return queued.where(F.col("queue") <= free).select("doc_id", "to")


def _fill(free: DataFrame, gaps: list[int]) -> DataFrame:
    """Lay documents end to end and cut the line into shards in proportion to the gaps."""
    line = running_totals(free, [], [F.xxhash64("doc_id"), F.col("doc_id")], "size", "end")
    total = free.agg(F.sum("size")).first()[0] or 0
    bounds = [bound * total / max(1, sum(gaps)) for bound in accumulate(gaps)][:-1]
    middle = F.col("end") - F.col("size") / 2
    return line.select("doc_id", sum(((middle >= bound).cast("int") for bound in bounds), F.lit(0)).alias("shard"), "size")


def assign_shards(docs: DataFrame, links: DataFrame, shards: int = SHARDS) -> DataFrame:
    """doc_id and shard for documents (doc_id, size) and their links (doc_id, key)."""
    items = docs.groupBy("doc_id").agg(F.sum("size").alias("size")).checkpoint()
    shared = links.where("key is not null").distinct()
    shared = shared.join(shared.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key"), "key").checkpoint()
    capacity = -(-(items.agg(F.sum("size")).first()[0] or 0) // shards)

    grouped = join_documents(items, shared.groupBy("doc_id").agg(F.min("key").alias("group"))).checkpoint()
    line = running_totals(grouped, [], [F.xxhash64("group"), F.col("doc_id")], "size", "end")
    linked = grouped.agg(F.sum("size")).first()[0] or 1
    start = F.floor((F.col("end") - F.col("size") / 2) * shards / linked).cast("int")
    nodes = line.select("doc_id", "size", start.alias("shard")).checkpoint()
    loads = _loads(nodes, shards)
    for _ in range(MOST_ROUNDS):
        moves = _moves(nodes, shared, [capacity - load for load in loads], capacity / LARGE_PARTS).checkpoint()
        if moves.isEmpty():
            break
        nodes = join_documents(nodes, moves, "left").select("doc_id", "size", F.coalesce("to", "shard").alias("shard")).checkpoint()
        loads = _loads(nodes, shards)
    if max(loads) > capacity:  # links alone overfilled a shard from the start
        nodes = running_totals(nodes, ["shard"], [F.xxhash64("doc_id"), F.col("doc_id")], "size", "filled").where(F.col("filled") <= capacity).select("doc_id", "size", "shard").checkpoint()
        loads = _loads(nodes, shards)

    free = join_documents(items, nodes.select("doc_id"), "left_anti").checkpoint()
    placed = nodes.select("doc_id", "shard", "size")
    large = F.col("size") > capacity / LARGE_PARTS
    for part in (free.where(large), free.where(~large)):  # the many small documents make up for where large ones fell
        placed = placed.unionByName(_fill(part, [max(0, capacity - load) for load in _loads(placed, shards)])).checkpoint()
    return placed.select("doc_id", "shard")
