"""Resharding by minimum-cost flow: even out shards while moving the fewest bytes.

Rows are counted in blocks (a fixed number for each old shard, by hash of the
key). The block sizes, never the rows, decide the plan: a minimum-cost flow
from old shard sizes to new capacities says how many bytes go from where to
where, whole blocks are chosen to match it, and every row follows its block.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCKS = 1024
"""Blocks of an old shard: the plan holds shards x blocks numbers, whatever the number of rows."""


def cheapest_flow(supply: Sequence[int], capacity: Sequence[int], cost: np.ndarray) -> np.ndarray:
    """Bytes to send from each old shard (row) to each new one (column) at the least total cost.

    Successive shortest paths over the residual graph. The capacities must
    hold the supply.
    """
    left, room = np.array(supply, dtype=np.int64), np.array(capacity, dtype=np.int64)
    if left.sum() > room.sum():
        raise ValueError("the new shards cannot hold the old ones")
    flow = np.zeros(cost.shape, dtype=np.int64)
    while left.any():
        to_old, via_new = np.where(left > 0, 0.0, np.inf), np.full(len(left), -1)
        to_new, via_old = np.full(len(room), np.inf), np.full(len(room), -1)
        while True:
            reach = to_old[:, None] + cost
            nearer = reach.min(axis=0) < to_new - 1e-9
            to_new[nearer], via_old[nearer] = reach.min(axis=0)[nearer], reach.argmin(axis=0)[nearer]
            back = np.where(flow > 0, to_new[None, :] - cost, np.inf)
            shorter = back.min(axis=1) < to_old - 1e-9
            if not shorter.any():
                break
            to_old[shorter], via_new[shorter] = back.min(axis=1)[shorter], back.argmin(axis=1)[shorter]
        new = int(np.where(room > 0, to_new, np.inf).argmin())
        path, end = [], new
        while True:
            old = int(via_old[new])
            path.append((old, new, 1))
            if via_new[old] < 0:
                break
            new = int(via_new[old])
            path.append((old, new, -1))
        pushed = min([left[old], room[end], *(flow[a, b] for a, b, sign in path if sign < 0)])
        for a, b, sign in path:
            flow[a, b] += sign * pushed
        left[old] -= pushed
        room[end] -= pushed
    return flow


def place_blocks(sizes: np.ndarray, shards: int) -> np.ndarray:
    """The new shard of every block, from ``sizes`` (old shard x block): near-equal shards, fewest bytes moved."""
    old_shards, total = len(sizes), int(sizes.sum())
    capacity = [total // shards + (k < total % shards) for k in range(shards)]
    cost = 1.0 - np.eye(old_shards, shards)
    flow = cheapest_flow(sizes.sum(axis=1), capacity, cost)
    home = np.array([k if k < shards else int(flow[k].argmax()) for k in range(old_shards)])
    place = np.repeat(home[:, None], sizes.shape[1], axis=1)
    for old in range(old_shards):
        largest_first = np.argsort(-sizes[old], kind="stable")
        free = np.ones(sizes.shape[1], dtype=bool)
        for new in np.argsort(-flow[old], kind="stable"):
            wanted = flow[old, new]
            if new == home[old] or not wanted:
                continue
            for block in largest_first:
                if free[block] and 0 < sizes[old, block] <= wanted:
                    place[old, block], free[block] = new, False
                    wanted -= sizes[old, block]
    return even_out(sizes, place, shards)


def even_out(sizes: np.ndarray, place: np.ndarray, shards: int) -> np.ndarray:
    """Move what whole blocks left over: from the fullest to the emptiest shard, while the gap between them shrinks."""
    load = np.bincount(place.ravel(), weights=sizes.ravel(), minlength=shards).astype(np.int64)
    while True:
        full, empty = int(load.argmax()), int(load.argmin())
        gap = load[full] - load[empty]
        inside = (place == full) & (sizes > 0) & (sizes < gap)
        if not inside.any():
            return place
        at = np.unravel_index(np.where(inside, np.abs(2 * sizes - gap), np.iinfo(np.int64).max).argmin(), sizes.shape)
        place[at] = empty
        load[full] -= sizes[at]
        load[empty] += sizes[at]


def reshard(rows: DataFrame, key: str, size: Column, old_shard: Column, old_shards: int, shards: int, blocks: int = BLOCKS) -> DataFrame:
    """``rows`` with ``size``, ``old_shard``, ``shard`` and ``slot`` (a gapless place in the shard, from 0).

    ``old_shard`` must lie in 0 to ``old_shards`` - 1; NULL counts as 0. Shard
    sizes differ by less than the smallest block that could still narrow the
    gap. An empty table gives an empty result. Existing columns of these names
    are replaced. ``key`` should be (nearly) unique, as equal keys share a block.
    """
    placed = rows.withColumns({"size": size, "old_shard": F.coalesce(old_shard, F.lit(0)).cast("int")})
    placed = placed.withColumn("block", F.pmod(F.xxhash64(F.col(key)), F.lit(blocks)).cast("int"))
    counted = placed.groupBy("old_shard", "block").agg(F.sum("size").alias("bytes"), F.count("*").alias("n")).collect()
    sizes, counts = np.zeros((2, old_shards, blocks), dtype=np.int64)
    for row in counted:
        sizes[row.old_shard, row.block], counts[row.old_shard, row.block] = row.bytes, row.n
    place = place_blocks(sizes, shards)
    plan, filled = [], [0] * shards
    for old, block in np.argwhere(counts > 0).tolist():
        shard = int(place[old, block])
        plan.append((old, block, shard, filled[shard]))
        filled[shard] += int(counts[old, block])
    spark = rows.sparkSession
    layout = spark.createDataFrame(plan, "old_shard int, block int, shard int, first_slot long")
    order = Window.partitionBy("shard", "old_shard", "block").orderBy(key, "size")
    return (
        placed.drop("shard", "slot", "first_slot")
        .join(F.broadcast(layout), ["old_shard", "block"])
        .withColumn("slot", F.col("first_slot") + F.row_number().over(order) - 1)
        .drop("block", "first_slot")
    )


def rewrite_shards(resharded: DataFrame, folder: str) -> list[int]:
    """Write the shards whose rows changed under ``folder`` (one sub-folder for each); return their numbers.

    Shards that neither gained nor lost a row keep their files and are not written.
    """
    moved = resharded.filter("shard <> old_shard").select(F.explode(F.array("shard", "old_shard")).alias("shard"))
    changed = sorted(row.shard for row in moved.distinct().collect())
    resharded.filter(F.col("shard").isin(changed)).write.partitionBy("shard").parquet(folder)
    return changed


def rewritten(resharded: DataFrame, folder: str) -> DataFrame:
    """All rows as they are stored after ``rewrite_shards``: changed shards as read from ``folder``, the others as they were."""
    changed = rewrite_shards(resharded, folder)
    written = resharded.sparkSession.read.schema(resharded.schema).parquet(folder)
    return resharded.filter(~F.col("shard").isin(changed)).unionByName(written)
