"""Exact top-k search by inner product.

Vectors are rotated by the singular vectors of the whole table, so that their
first components carry most of every product, and packed into blocks by
descending length. A query block first meets the block of the longest vectors,
which gives each query a threshold. Other blocks are visited only if the
product of lengths can reach it, and within a block the partial sum plus the
Cauchy-Schwarz bound on the rest decides which exact products are computed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 2048
HEAD = 16
"""Rotated components in the partial sum."""
EXACT = 2.0**53
"""Doubles hold every whole number up to this."""

BLOCK_SCHEMA = "longest double, lowest double, ids binary, least binary, vectors binary"
HIT_SCHEMA = "query_id long, vec_id long, score long"


def usable(vectors: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """``vec_id, v`` without vectors that are NULL or hold NULL or non-finite components."""
    v = F.col(vector_column)
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.filter(F.col(id_column).isNotNull() & v.isNotNull() & finite).select(F.col(id_column).cast("long").alias("vec_id"), v.alias("v"))


def matrix(column: pd.Series, width: int) -> np.ndarray:
    """Whole-number vectors as rows; shorter ones are filled up with zeros."""
    out = np.zeros((len(column), width), dtype=np.int64)
    for row, v in zip(out, column, strict=True):
        row[: len(v)] = v
    return out


def rotation(vectors: DataFrame, width: int) -> np.ndarray:
    """Right singular vectors of the table, from its width x width matrix of products."""

    def products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((width, width))
        for batch in batches:
            m = matrix(batch["v"], width).astype(float)
            total += m.T @ m
        yield pd.DataFrame({"i": np.arange(width), "sums": list(total)})

    partial = vectors.mapInPandas(products, "i int, sums array<double>").select("i", F.posexplode("sums"))
    gram = np.zeros((width, width))
    for row in partial.groupBy("i", "pos").agg(F.sum("col").alias("total")).collect():
        gram[row.i, row.pos] = row.total
    return np.linalg.eigh(gram)[1][:, ::-1]


def packed(vectors: DataFrame, width: int, rows: int) -> DataFrame:
    """Vectors in blocks of at most ``rows``, by descending length; ``least`` holds the score that each row asks for."""

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), rows):
                part = batch.iloc[at : at + rows]
                m, ids, least = matrix(part["v"], width), part["vec_id"].to_numpy(np.int64), part["least"].to_numpy(float)
                longest = np.sqrt((m.astype(float) ** 2).sum(axis=1)).max()
                yield pd.DataFrame({"longest": [longest], "lowest": [least.min()], "ids": [ids.tobytes()], "least": [least.tobytes()], "vectors": [m.tobytes()]})

    length = F.aggregate("v", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    by_length = [F.desc("length"), F.asc("vec_id")]
    ordered = vectors.withColumn("length", length).repartitionByRange(*by_length).sortWithinPartitions(*by_length)
    return ordered.select("vec_id", "v", "least").mapInPandas(pack, BLOCK_SCHEMA).withColumn("block", F.monotonically_increasing_id()).checkpoint()


def scores(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Inner products of all rows, exact: in doubles while they hold the sums, else in 64-bit integers."""
    most = float(np.abs(left).max(initial=0)) * float(np.abs(right).max(initial=0)) * left.shape[1]
    return (left.astype(float) @ right.astype(float).T).astype(np.int64) if most < EXACT else left @ right.T


def best_in_block(q: np.ndarray, q_ids: np.ndarray, v: np.ndarray, v_ids: np.ndarray, turn: np.ndarray, least: np.ndarray, k: int) -> pd.DataFrame:
    """Each query's at most ``k`` best vectors of one block whose score reaches its threshold ``least``."""
    rq, rv = q @ turn, v @ turn
    rest = np.sqrt((rq[:, HEAD:] ** 2).sum(axis=1))[:, None] * np.sqrt((rv[:, HEAD:] ** 2).sum(axis=1))[None, :]
    bound = rq[:, :HEAD] @ rv[:, :HEAD].T + rest
    slack = 1e-9 * (1 + np.abs(least) + np.sqrt((rq**2).sum(axis=1)) * np.sqrt((rv**2).sum(axis=1)).max(initial=0))
    able = bound >= (least - slack)[:, None]
    columns = able.any(axis=0)
    found = []
    v, v_ids, able = v[columns], v_ids[columns], able[:, columns]
    for row in np.flatnonzero(able.any(axis=1)):
        some = np.flatnonzero(able[row] & (v_ids != q_ids[row]))
        score = scores(q[row : row + 1], v[some])[0]
        keep = score >= least[row]
        score, ids = score[keep], v_ids[some][keep]
        top = np.lexsort((ids, -score))[:k]
        found.append(pd.DataFrame({"query_id": q_ids[row], "vec_id": ids[top], "score": score[top]}))
    return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype("int64")


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` highest inner products of every query.

    Both tables have ``vec_id`` and ``v``, an array of whole numbers. A query
    does not meet rows of its own id. Ties go to the smaller ``vec_id``; with
    fewer than ``k`` other vectors all are returned. Shorter vectors count as
    filled up with zeros.
    """
    width = max(vectors.agg(F.max(F.size("v"))).first()[0] or 0, 1)
    turn = rotation(vectors, width)

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                q, v = (np.frombuffer(x, np.int64).reshape(-1, width) for x in (row.query_vectors, row.vectors))
                q_ids, v_ids = np.frombuffer(row.query_ids, np.int64), np.frombuffer(row.ids, np.int64)
                yield best_in_block(q, q_ids, v, v_ids, turn, np.frombuffer(row.query_least), k)

    def asking(with_least: DataFrame) -> DataFrame:
        own = packed(with_least, width, block_rows // 2)
        return own.select(*(F.col(c).alias(f"query_{c}") for c in own.columns))

    anything = F.lit(float("-inf"))
    blocks = packed(vectors.withColumn("least", anything), width, block_rows)
    top_block = blocks.orderBy(F.desc("longest"), "block").limit(1)
    first = asking(queries.withColumn("least", anything)).crossJoin(F.broadcast(top_block)).mapInPandas(search, HIT_SCHEMA)
    reached = first.groupBy("query_id").agg(F.when(F.count("*") >= k, F.min("score")).cast("double").alias("least"))
    known = queries.join(reached, F.col("vec_id") == F.col("query_id"), "left").select("vec_id", "v", F.coalesce("least", anything).alias("least"))

    asked = asking(known)
    reachable = F.col("longest") * F.col("query_longest") * (1 + 1e-9) >= F.col("query_lowest")
    visits = blocks.select("block", "longest").join(asked.select("query_block", "query_longest", "query_lowest"), reachable).select("block", "query_block")
    hits = visits.join(blocks, "block").join(asked, "query_block").mapInPandas(search, HIT_SCHEMA)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return hits.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
