"""Near-duplicate documents by Jaccard similarity of word n-grams.

Shingles are ordered by rarity. Two similar sets must share part of their
rarest shingles, the prefix: one rare shingle, or, as the prefix is extended,
two frequent ones of the same class. Documents that share such a signature are
candidates; bounds on size and overlap discard most, and those left are
verified on their whole sets, group by group.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridepulse.llm.components import components
from ridepulse.llm.marks import likely

RARITY_BITS = 18
"""Shingles are counted in 2 to this power of buckets; any order is right, a finer one has fewer candidates."""
FREQUENT = 3
"""Times the mean count from which a bucket's shingles are frequent."""
CLASSES = 32
"""Classes of frequent shingles."""
CELLS = 128
"""Cells of the histogram that bounds the overlap of two sets."""
SMALL = 40
"""Documents sharing a signature that are compared one by one; more are linked through one of them and verified as a group."""
BLOCK = 4000
"""Documents of a group that are verified in one task."""

LETTER = np.random.default_rng(11).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 2**64)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: int, n: int) -> np.ndarray:
    return np.concatenate([[np.uint64(1)], np.cumprod(np.full(n, base, dtype=np.uint64))])


class Shingler:
    """Distinct shingle hashes of whole texts, sorted."""

    def __init__(self, words: int) -> None:
        self.words, self.up, self.down = words, powers(BASE, 1 << 16), powers(INVERSE, 1 << 16)

    def __call__(self, text: str | None) -> np.ndarray:
        data = np.frombuffer(b" " + (text or "").encode("utf-8", "replace").translate(LOWER) + b" ", np.uint8)
        if len(data) > len(self.up):
            self.up, self.down = powers(BASE, 2 * len(data)), powers(INVERSE, 2 * len(data))
        space = (data == 32) | ((data >= 9) & (data <= 13))
        edges = np.flatnonzero(space[1:] != space[:-1]) + 1
        starts, ends = edges[::2], edges[1::2]
        if not len(starts):
            return np.zeros(0, np.uint64)
        total = np.cumsum(LETTER[data] * self.up[: len(data)])
        word = mixed((total[ends - 1] - total[starts - 1]) * self.down[starts])
        n = min(self.words, len(word))
        shingle = np.zeros(len(word) - n + 1, np.uint64)
        for k in range(n):
            shingle = mixed(shingle + word[k : len(word) - n + 1 + k] + np.uint64(k + n))
        return np.unique(shingle)


def allowed(n: np.ndarray | int, percent: int) -> np.ndarray | int:
    """Shingles of a set of ``n`` that a similar set may lack."""
    return n - -(-percent * n // 100)


def signatures(hashes: np.ndarray, counts: np.ndarray, percent: int) -> np.ndarray:
    """What a set shares at least one of with every similar set.

    With ``missing`` shingles allowed, the prefix is long enough when its rare
    shingles plus, for each class, its frequent ones but one exceed
    ``missing``. Sets too small for that use single shingles alone, and sets
    that can be similar to such a small one use both.
    """
    count = counts[hashes >> np.uint64(64 - RARITY_BITS)]
    order = np.lexsort((hashes, count))
    hashes, frequent = hashes[order], count[order] > FREQUENT * counts.mean()
    missing, small = allowed(len(hashes), percent), 100 * (CLASSES + 2) // percent + 1
    singles = hashes[: missing + 1]
    if len(hashes) < small:
        return singles
    group = np.where(frequent, (hashes % np.uint64(CLASSES)).astype(np.int64), -1)
    new = np.zeros(len(hashes), dtype=bool)
    new[np.unique(group, return_index=True)[1]] = True
    enough = int(np.searchsorted(np.cumsum(~(new & frequent)), missing + 1)) + 1
    head, group = hashes[:enough], group[:enough]
    found = [head[group < 0]]
    if len(found[0]) < enough:
        by_class = np.lexsort((head, group))
        by_class = by_class[group[by_class] >= 0]
        for apart in range(1, len(by_class)):
            same = group[by_class[apart:]] == group[by_class[:-apart]]
            if not same.any():
                break
            found.append(mixed(head[by_class[:-apart]][same] * np.uint64(3) + head[by_class[apart:]][same]))
    if len(hashes) * percent <= 100 * small:
        found.append(singles)
    return np.unique(np.concatenate(found))


def linked(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect what similarity connects among ``sets``.

    Overlaps are counted for sets outside the largest component only. Those
    skipped for it are taken up again if another component outgrows it.
    """
    sizes = np.array([len(s) for s in sets])
    owner, flat = np.repeat(np.arange(len(sets)), sizes), np.concatenate(sets)
    order = np.argsort(flat, kind="stable")
    owner, flat = owner[order], flat[order]
    label, links = np.arange(len(sets)), []
    waiting, skipped = list(np.argsort(sizes, kind="stable")), []
    while waiting or skipped:
        largest = np.bincount(label).argmax()
        if not waiting:
            waiting, skipped = [at for at in skipped if label[at] != largest], []
            continue
        at = waiting.pop(0)
        if label[at] == largest:
            skipped.append(at)
            continue
        first, last = np.searchsorted(flat, sets[at], "left"), np.searchsorted(flat, sets[at], "right")
        runs = last - first
        places = np.repeat(first - np.concatenate([[0], np.cumsum(runs)[:-1]]), runs) + np.arange(runs.sum())
        shared = np.bincount(owner[places], minlength=len(sets))
        similar = np.flatnonzero(100 * shared >= percent * (sizes + sizes[at] - shared))
        for other in similar[np.unique(label[similar], return_index=True)[1]]:
            if label[other] != label[at]:
                links.append((int(at), int(other)))
                label[label == label[other]] = label[at]
    return links


def near_duplicates(documents: DataFrame, key: str, words: int, percent: int) -> DataFrame:
    """``key, n_shingles, component_id``: the smallest key reachable through links.

    Two documents link when their sets of distinct ``words``-word shingles
    have a Jaccard similarity of ``percent`` / 100 or more. Shorter texts are
    one shingle; without words the set is empty and links with nothing. A-Z
    count as lower case, words lie between ASCII white space. ``key`` must be
    a whole number.
    """
    texts = documents.select(F.col(key).cast("long").alias("id"), "text")
    measured = texts.mapInPandas(lambda batches: measure(batches, words), "id long, n int, code long, cells binary").checkpoint()
    parts = measured.filter("id is null").groupBy("n").applyInPandas(added, "part int, counts binary").collect()
    counts = np.concatenate([np.frombuffer(r.counts, np.int64) for r in sorted(parts, key=lambda r: r.part)] or [np.zeros(1 << RARITY_BITS)])
    found = measured.filter("id is not null")
    first = found.filter("n > 0").groupBy("code").agg(F.min("id").alias("first"))

    # Moved once: what follows works on all rows of a signature where they are.
    signed = texts.mapInPandas(lambda batches: signed_sets(batches, words, percent, counts), "signature long, code long, n int").repartition("signature").distinct()
    same = Window.partitionBy("signature")
    counted = signed.withColumns({"sharing": F.count("*").over(same), "hub": F.min(F.struct("n", "code")).over(same)})
    shared = counted.filter("sharing > 1").checkpoint()
    few = shared.filter(F.col("sharing") <= SMALL).select("signature", "code", "n")
    other = few.select("signature", F.col("code").alias("code_b"), F.col("n").alias("n_b"))
    near_size = (F.col("code") < F.col("code_b")) & (100 * F.least("n", "n_b") >= percent * F.greatest("n", "n_b"))
    pairs = few.join(other, "signature").filter(near_size).select("code", "code_b").distinct()
    cells = found.groupBy("code").agg(F.min("cells").alias("cells"))
    bounded = pairs.join(cells, "code").join(cells.select(F.col("code").alias("code_b"), F.col("cells").alias("cells_b")), "code_b")

    @F.pandas_udf("boolean")
    def enough(a: pd.Series, b: pd.Series) -> pd.Series:
        return may_link(a, b, percent)

    possible = bounded.filter(enough("cells", "cells_b")).select("code", "code_b")
    hubs = shared.filter(F.col("sharing") > SMALL).select("code", F.col("hub.code").alias("code_b"))
    groups = components(possible.union(hubs).toDF("a", "b"))

    links = verified(texts, groups.join(first, F.col("node") == F.col("code")).select(F.col("first").alias("id"), "component"), words, percent)
    reached = components(links).withColumnRenamed("node", "first")
    joined = found.select("id", "n", "code").join(first, "code", "left").join(reached, "first", "left")
    return joined.select(F.col("id").alias(key), F.col("n").cast("long").alias("n_shingles"), F.coalesce("component", "first", "id").alias("component_id"))


def code_of(hashes: np.ndarray) -> int:
    """A name for a whole set."""
    return int(mixed(np.array([mixed(hashes * np.uint64(5)).sum() + np.uint64(len(hashes))]))[0].view(np.int64))


def measure(batches: Iterator[pd.DataFrame], words: int) -> Iterator[pd.DataFrame]:
    """Size, code and histogram of every document's set; rows without id hold this partition's counts of shingles, in parts."""
    shingles, total = Shingler(words), np.zeros(1 << RARITY_BITS, np.int64)
    for batch in batches:
        sets = [shingles(text) for text in batch["text"]]
        cells = [zlib.compress(np.bincount((s >> np.uint64(8)).astype(np.int64) % CELLS, minlength=CELLS).astype("<u4").tobytes(), 1) for s in sets]
        yield pd.DataFrame({"id": batch["id"], "n": [len(s) for s in sets], "code": [code_of(s) for s in sets], "cells": cells})
        total += np.bincount((np.concatenate(sets or [np.zeros(0, np.uint64)]) >> np.uint64(64 - RARITY_BITS)).astype(np.int64), minlength=len(total))
    parts = [x.tobytes() for x in total.reshape(64, -1)]
    yield pd.DataFrame({"id": pd.array([None] * 64, "Int64"), "n": range(64), "code": 0, "cells": parts})


def added(key: tuple, parts: pd.DataFrame) -> pd.DataFrame:
    return pd.DataFrame({"part": [key[0]], "counts": [sum(np.frombuffer(x, np.int64) for x in parts["cells"]).tobytes()]})


def signed_sets(batches: Iterator[pd.DataFrame], words: int, percent: int, counts: np.ndarray) -> Iterator[pd.DataFrame]:
    """``signature, code, n`` of the sets that are not empty; equal ones of a batch give their rows once."""
    shingles = Shingler(words)
    for batch in batches:
        sets = {code_of(s): s for s in map(shingles, batch["text"]) if len(s)}
        if sets:
            signs = [signatures(s, counts, percent) for s in sets.values()]
            many = [len(x) for x in signs]
            codes, sizes = np.repeat(list(sets), many), np.repeat([len(s) for s in sets.values()], many)
            yield pd.DataFrame({"signature": np.concatenate(signs).view(np.int64), "code": codes, "n": sizes})


def may_link(a: pd.Series, b: pd.Series, percent: int) -> pd.Series:
    """Whether the overlap that two histograms allow is enough."""
    left, right = (np.frombuffer(b"".join(map(zlib.decompress, x)), "<u4").reshape(-1, CELLS).astype(np.int64) for x in (a, b))
    most = np.minimum(left, right).sum(axis=1)
    return pd.Series(100 * most >= percent * (left.sum(axis=1) + right.sum(axis=1) - most))


def verified(texts: DataFrame, groups: DataFrame, words: int, percent: int) -> DataFrame:
    """``a, b``: links that hold between whole sets and connect all that similarity connects in each of ``groups``.

    Small groups share tasks; a group of more than ``BLOCK`` documents is cut
    into blocks, and every two blocks meet in a task of their own.
    """
    sizes = groups.groupBy("component").agg(F.count("*").alias("size")).filter("size > 1").checkpoint()
    tasks = (sizes.agg(F.sum("size")).first()[0] or 0) // BLOCK + 1
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    placed = groups.join(sizes, "component").withColumn("blocks", blocks).select("id", "component", "blocks").checkpoint()

    def shingled(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingles = Shingler(words)
        for batch in batches:
            yield batch.assign(hashes=[shingles(text).tobytes() for text in batch["text"]]).drop(columns="text")

    def link(group: pd.DataFrame) -> pd.DataFrame:
        found = []
        for _, one in group.groupby("component"):
            ids = one["id"].to_numpy()
            found += [(ids[a], ids[b]) for a, b in linked([np.frombuffer(x, np.uint64) for x in one["hashes"]], percent)]
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    found = likely(texts, placed, ["id"]).join(placed, "id").select("id", "text", "component", "blocks")
    sets = found.mapInPandas(shingled, "id long, component long, blocks int, hashes binary")
    met = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda k: F.struct(F.least(k, own).alias("i"), F.greatest(k, own).alias("j")))
    task = F.when(F.col("blocks") > 1, F.col("component")).otherwise(F.pmod(F.xxhash64("component"), F.lit(tasks)))
    dealt = sets.select("id", "component", "hashes", task.alias("task"), F.explode(met).alias("at"))
    return dealt.groupBy("task", "at.i", "at.j").applyInPandas(link, "a long, b long")
