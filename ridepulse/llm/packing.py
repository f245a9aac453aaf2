"""Packing documents into as few fixed-length sequences as possible.

Only the number of pieces of each length matters, so the plan is made from a
table of at most ``capacity`` counts, whatever the size of the corpus. It
follows the linear grouping scheme: large pieces are sorted into groups of
equal cardinality and rounded up to the largest of their group; a linear
programme over the few rounded sizes finds the best combinations; actual
pieces take the rounded places. The smallest place of each combination is
left open, and with it the room that rounding cost: the pieces meant for it and
the small ones fill it, longest first, where they fit best.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridepulse.llm import tokens

GROUPS = 48
"""Groups of large pieces: sizes in the linear programme."""
LARGE = (1 / 3, 1 / 2)
"""Shares of a sequence from which a piece is large; each gives a plan, and the best is used."""
SLICES = 128
"""Parts in which the pieces of one length are numbered."""
PIECE_SCHEMA = "piece int, start long, length int, ids_crc32 long"


def pieces(documents: DataFrame, key: str, vocabulary: str, capacity: int, end: int) -> DataFrame:
    """``key, piece, start, length, ids_crc32``: token ids of whole texts plus ``end``, cut only if longer than ``capacity``.

    All pieces but the first are full. NULL text counts as empty.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoding = tokens.load(vocabulary)
        for batch in batches:
            rows = []
            for name, text in zip(batch[key], batch["text"], strict=True):
                ids = np.append(tokens.ids(encoding, text or ""), end).astype("<u4")
                first = len(ids) % capacity or capacity
                bounds = [0, *range(first, len(ids) + 1, capacity)]
                rows += [(name, k, a, b - a, zlib.crc32(ids[a:b])) for k, (a, b) in enumerate(zip(bounds, bounds[1:], strict=False))]
            yield pd.DataFrame(rows, columns=[key, "piece", "start", "length", "ids_crc32"])

    kind = documents.schema[key].dataType.simpleString()
    return documents.select(key, "text").mapInPandas(cut, f"`{key}` {kind}, {PIECE_SCHEMA}")


def best_mixtures(sizes: np.ndarray, wanted: np.ndarray, capacity: int) -> list[tuple[np.ndarray, float]]:
    """Combinations of ``sizes`` and how often to use each, so that few sequences hold ``wanted`` pieces.

    The linear programme is solved by column generation: prices from the
    present combinations, then the most valuable new one by knapsack.
    """
    n = len(sizes)
    basis = np.diag(capacity // sizes).astype(float)
    for _ in range(50 * n):
        price = np.linalg.solve(basis.T, np.ones(n))
        value, last = np.zeros(capacity + 1), np.full(capacity + 1, -1)
        for room in range(1, capacity + 1):
            value[room] = value[room - 1]
            fits = np.flatnonzero(sizes <= room)
            if len(fits):
                gain = value[room - sizes[fits]] + price[fits]
                if gain.max() > value[room] + 1e-12:
                    value[room], last[room] = gain.max(), fits[gain.argmax()]
        if value[capacity] <= 1 + 1e-7:
            break
        column, room = np.zeros(n), capacity
        while room:
            if last[room] < 0:
                room -= 1
            else:
                column[last[room]] += 1
                room -= sizes[last[room]]
        used, step = np.linalg.solve(basis, wanted), np.linalg.solve(basis, column)
        ratio = np.where(step > 1e-9, used / np.where(step > 1e-9, step, 1), np.inf)
        basis[:, ratio.argmin()] = column
    return list(zip(basis.T.astype(int), np.linalg.solve(basis, wanted), strict=True))


@dataclass
class Packing:
    """Runs of like sequences, and the place of every piece by length and number.

    ``places`` rows: length, first number, first sequence, offset, pieces of
    this run next to each other in a sequence.
    """

    capacity: int
    sequences: int = 0
    room: dict[int, list[tuple[int, int]]] = field(default_factory=dict)
    places: list[tuple[int, int, int, int, int]] = field(default_factory=list)
    placed: dict[int, int] = field(default_factory=dict)

    def put(self, length: int, count: int, first: int, offset: int, each: int = 1) -> None:
        done = self.placed.get(length, 0)
        self.places.append((length, done, first, offset, each))
        self.placed[length] = done + count

    def free(self, left: int, first: int, count: int) -> None:
        if count and left:
            self.room.setdefault(left, []).append((first, count))

    def open(self, count: int) -> int:
        self.sequences += count
        return self.sequences - count

    def fill_mixture(self, slots: list[list[list[int]]], count: int) -> None:
        """Use one combination ``count`` times; ``slots`` hold [length, number] runs of pieces, longest first."""
        at = self.open(count)
        while count:
            heads = [slot[0] for slot in slots]
            run = min(count, *(head[1] for head in heads))
            offset = 0
            for slot, head in zip(slots, heads, strict=True):
                self.put(head[0], run, at, offset)
                offset += head[0]
                head[1] -= run
                if not head[1]:
                    slot.pop(0)
            self.free(self.capacity - offset, at, run)
            at, count = at + run, count - run

    def best_fit(self, length: int, count: int) -> None:
        """Put pieces where they leave the least room, opening sequences when none fits."""
        while count:
            fitting = [left for left in self.room if left >= length]
            if not fitting:
                new = -(-count // (self.capacity // length))
                self.room[self.capacity] = [(self.open(new), new)]
                continue
            left = min(fitting)
            first, many = self.room[left].pop()
            if not self.room[left]:
                del self.room[left]
            each = min(left // length, count)
            full = min(many, count // each)
            self.put(length, full * each, first, self.capacity - left, each)
            self.free(left - each * length, first, full)
            self.free(left, first + full, many - full)
            count -= full * each


def taken(stock: list[list[int]], count: int) -> list[list[int]]:
    """Remove the next ``count`` pieces from [length, number] runs."""
    out = []
    while count:
        run = min(count, stock[0][1])
        out.append([stock[0][0], run])
        stock[0][1] -= run
        count -= run
        if not stock[0][1]:
            stock.pop(0)
    return out


def plan(counts: dict[int, int], capacity: int, share: float) -> Packing:
    """Where the pieces go, from their number by length; those over ``share`` of a sequence are large."""
    packing = Packing(capacity)
    lengths = sorted(counts, reverse=True)
    large = [[length, counts[length]] for length in lengths if length > capacity * share]
    total, groups = sum(n for _, n in large), []
    for k in range(GROUPS):
        if size := total * (k + 1) // GROUPS - total * k // GROUPS:
            groups.append(taken(large, size))
    if groups:
        sizes, wanted = np.array([g[0][0] for g in groups]), np.array([float(sum(n for _, n in g)) for g in groups])
        for mixture, times in best_mixtures(sizes, wanted, capacity):
            if whole := int(times + 1e-9):
                longest_first = np.repeat(np.arange(len(groups)), mixture)
                packing.fill_mixture([taken(groups[g], whole) for g in longest_first[: max(1, len(longest_first) - 1)]], whole)
    rest = dict.fromkeys(lengths, 0)
    for length, n in [run for group in groups for run in group] + [[x, counts[x]] for x in lengths if x <= capacity * share]:
        rest[length] += n
    for length, n in rest.items():
        packing.best_fit(length, n)
    return packing


def pack(cut: DataFrame, keys: list[str], capacity: int) -> DataFrame:
    """``cut`` (with a ``length`` of 1 to ``capacity``) with ``sequence_id`` and a gapless ``offset`` in it."""
    sliced = cut.withColumn("slice", F.pmod(F.xxhash64(*keys), F.lit(SLICES)).cast("int"))
    numbers = sliced.groupBy("length", "slice").agg(F.count("*").alias("n")).checkpoint()
    counts = {r.length: r.n for r in numbers.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    best = min((plan(counts, capacity, share) for share in LARGE), key=lambda packing: packing.sequences)
    places = np.array(sorted(best.places), dtype=np.int64).reshape(-1, 5)
    known = cut.sparkSession.sparkContext.broadcast(places)

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        runs = known.value
        row = runs[np.searchsorted(runs[:, 0] << 40 | runs[:, 1], length.to_numpy(np.int64) << 40 | number.to_numpy(np.int64), side="right") - 1]
        before = number.to_numpy(np.int64) - row[:, 1]
        return pd.DataFrame({"sequence_id": row[:, 2] + before // row[:, 4], "offset": row[:, 3] + before % row[:, 4] * length.to_numpy(np.int64)})

    earlier = Window.partitionBy("length").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = numbers.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))).drop("n")
    inside = F.row_number().over(Window.partitionBy("length", "slice").orderBy(*keys)) - 1
    numbered = sliced.withColumn("inside", inside).join(starts, ["length", "slice"])
    placed = numbered.withColumn("at", place("length", F.col("before") + F.col("inside")))
    return placed.select(*cut.columns, "at.sequence_id", "at.offset")
