"""Fixity audit of two replicas by Merkle trees.

Each record gets a digest; records are put in order of their position (an
offset or number) and ranges of positions are hashed into leaves, leaves into
nodes, and so on up to one root. Two replicas with equal roots are equal.
Otherwise only the branches whose hashes differ are followed down to the
records that are changed, missing or extra.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FAN_OUT = 64
"""Positions in a leaf, and children of a node."""


def record_digest(columns: list[str]) -> Column:
    """SHA-256 over all ``columns``; NULL differs from an empty text, and field bounds count."""
    fields = [F.coalesce(F.concat(F.octet_length(text), F.lit(":"), text), F.lit("-")) for text in (F.col(c).cast("string") for c in columns)]
    return F.sha2(F.concat_ws("|", *fields), 256)


def digests(records: DataFrame, position: str, columns: list[str]) -> DataFrame:
    """``position, digest``: one row per position.

    Records that share a position are folded into one digest by count and sum,
    which combine before the shuffle. Records without a position stand at
    negative places made from their contents.
    """
    each = records.select(F.col(position).cast("long").alias("position"), record_digest(columns).alias("digest"))
    content = F.xxhash64("digest")
    placed = each.withColumn("position", F.coalesce("position", -1 - F.pmod(content, F.lit(2**40))))
    folded = F.concat_ws("|", F.min("digest"), F.max("digest"), F.count("*"), F.sum(content.cast("decimal(38,0)")))
    return placed.groupBy("position").agg(F.sha2(folded, 256).alias("digest"))


def parents(nodes: DataFrame, fan_out: int) -> DataFrame:
    """The next level of the tree: a parent hashes its children in order, with their places."""
    child = F.struct("position", "digest")
    return (
        nodes.groupBy(F.floor(F.col("position") / fan_out).alias("position"))
        .agg(F.array_sort(F.collect_list(child)).alias("children"))
        .select("position", F.sha2(F.to_json("children"), 256).alias("digest"))
    )


def tree(leaves: DataFrame, levels: int, fan_out: int = FAN_OUT) -> list[DataFrame]:
    """All levels from the records up to the root."""
    built = [leaves]
    for _ in range(levels):
        built.append(parents(built[-1], fan_out).checkpoint())
    return built


def audit(left: DataFrame, right: DataFrame, position: str, columns: list[str], fan_out: int = FAN_OUT) -> DataFrame:
    """Records in which two replicas differ: ``position, fault`` and both digests.

    ``fault`` is ``changed``, ``missing`` (not in ``right``) or ``extra`` (only
    in ``right``). Records with a NULL position are compared by contents and
    reported at negative positions; given positions must not be negative.
    Equal replicas, two empty ones included, give no rows.
    """
    sides = [digests(side, position, columns).checkpoint() for side in (left, right)]
    spans = [side.agg(F.max(F.abs("position"))).first()[0] or 0 for side in sides]
    levels = next(n for n in range(1, 64) if fan_out**n > max(spans))
    trees = [tree(side, levels, fan_out) for side in sides]
    differing = None
    for level in range(levels, -1, -1):
        ours, theirs = (built[level] for built in trees)
        if differing is not None:
            below = F.floor(F.col("position") / fan_out) == F.col("parent")
            ours, theirs = (side.join(differing, below, "left_semi") for side in (ours, theirs))
        differing = compared(ours, theirs)
        if level:
            differing = differing.select(F.col("position").alias("parent")).checkpoint()
            if differing.isEmpty():
                return compared(*(side.limit(0) for side in sides))
    return differing


def compared(ours: DataFrame, theirs: DataFrame) -> DataFrame:
    """Positions whose digests differ, with the kind of fault."""
    left, right = ours.withColumnRenamed("digest", "digest_left"), theirs.withColumnRenamed("digest", "digest_right")
    fault = F.when(F.col("digest_right").isNull(), "missing").when(F.col("digest_left").isNull(), "extra").otherwise("changed")
    return (
        left.join(right, "position", "full_outer")
        .filter(~F.col("digest_left").eqNullSafe(F.col("digest_right")))
        .select("position", fault.alias("fault"), "digest_left", "digest_right")
    )
