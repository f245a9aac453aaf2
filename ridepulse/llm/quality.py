"""Text quality scores from document statistics.

Random Fourier features of the statistics approximate a Gaussian kernel; the
normal equations of a ridge regression on the labels are summed by partition,
and an isotonic curve turns the raw output into the chance of a good label.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STATISTICS = 18
FEATURES = 256
SPAN = 50
"""Neighbouring words among which variety is measured, so that it does not depend on a text's length."""
BINS = 512
"""Steps of the raw output in which the isotonic curve is fitted."""


def byte_class(members: str) -> np.ndarray:
    return np.isin(np.arange(256), np.frombuffer(members.encode(), np.uint8))


LETTERS = byte_class("abcdefghijklmnopqrstuvwxyz")
CAPITALS = byte_class("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
CLASSES = np.stack([LETTERS, CAPITALS, byte_class("0123456789"), byte_class(" "), byte_class("\n"), byte_class(".,;:'\"-?!()"), byte_class("|/\\<>{}[]=_"), byte_class("#$%&*@^~+"), np.arange(256) >= 128], axis=1).astype(float)


def variety(numbers: np.ndarray) -> float:
    """Mean share of different words in all runs of ``SPAN`` neighbouring words; a shorter text is one run."""
    n = len(numbers)
    span, places = min(SPAN, n), np.arange(n)
    order = np.argsort(numbers, kind="stable")
    same = numbers[order[1:]] == numbers[order[:-1]]
    before = np.full(n, -1)
    before[order[1:][same]] = order[:-1][same]
    first_in = np.minimum(places, n - span) - np.maximum(before, places - span)
    return float(np.maximum(first_in, 0).sum() / max(span * (n - span + 1), 1))


def statistics(text: str) -> np.ndarray:
    """Shares of character classes, repetition, and lengths of words and lines of a whole text."""
    data = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    words, size = text.split(), max(len(data), 1)
    number = {word: k for k, word in enumerate(dict.fromkeys(words))}
    numbers = np.fromiter(map(number.__getitem__, words), np.int64, len(words))
    shares = np.bincount(data, minlength=256) @ CLASSES / size
    lines = text.count("\n") + 1
    n = max(len(words), 1)
    more = [
        np.log1p(len(data)),
        np.log1p(len(words)),
        len(data) / n if words else 0.0,
        len(number) / n,
        variety(numbers),
        np.log1p(len(data) / lines),
        np.log1p(lines),
        np.count_nonzero(data[1:] == data[:-1]) / size,
        np.count_nonzero(numbers[1:] == numbers[:-1]) / max(n - 1, 1),
    ]
    return np.concatenate([shares, more])


def with_statistics(documents: DataFrame, keys: list[str]) -> DataFrame:
    """``keys`` and the ``statistics`` of each whole ``text``; NULL counts as empty."""

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch[keys].assign(statistics=[statistics(text or "").tolist() for text in batch["text"]])

    kept = documents.select(*keys, "text")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema if f.name != "text")
    return kept.mapInPandas(measure, f"{schema}, statistics array<double>")


@dataclass
class QualityModel:
    """Scores statistics; holds a few thousand numbers."""

    mean: np.ndarray
    scale: np.ndarray
    waves: np.ndarray
    phase: np.ndarray
    weights: np.ndarray
    raw: np.ndarray
    chance: np.ndarray

    def features(self, column: pd.Series) -> np.ndarray:
        x = (np.array(column.tolist()).reshape(len(column), -1) - self.mean) / self.scale
        return np.hstack([np.ones((len(x), 1)), np.cos(np.clip(x, -8, 8) @ self.waves + self.phase)])

    def output(self, column: pd.Series) -> np.ndarray:
        return self.features(column) @ self.weights

    def score(self, column: pd.Series) -> np.ndarray:
        return np.interp(self.output(column), self.raw, self.chance)


def pooled(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The non-decreasing sequence nearest to ``values`` (pool adjacent violators)."""
    pools: list[list[float]] = []
    for value, weight in zip(values, weights, strict=True):
        pools.append([value, weight, 1])
        while len(pools) > 1 and pools[-2][0] >= pools[-1][0]:
            v, w, n = pools.pop()
            last = pools[-1]
            last[0], last[1], last[2] = (last[0] * last[1] + v * w) / (last[1] + w), last[1] + w, last[2] + n
    return np.repeat([p[0] for p in pools], [int(p[2]) for p in pools])


def normal_equations(rows: DataFrame, model: QualityModel) -> np.ndarray:
    """The sums of z'z and z'label over all rows, added up by partition, then by matrix row."""
    size = len(model.phase) + 1

    def products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((size, size + 1))
        for batch in batches:
            z = model.features(batch["statistics"])
            total += z.T @ np.column_stack([z, batch["label"].to_numpy(float)])
        yield pd.DataFrame({"row": np.arange(size), "sums": [x.tobytes() for x in total]})

    def added(key: tuple, parts: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"row": [key[0]], "sums": [sum(map(np.frombuffer, parts["sums"])).tobytes()]})

    summed = rows.mapInPandas(products, "row int, sums binary").groupBy("row").applyInPandas(added, "row int, sums binary")
    return np.array([np.frombuffer(r.sums) for r in sorted(summed.collect(), key=lambda r: r.row)])


def fit(labelled: DataFrame, calibrate: Column, width: float = 6.0, ridge: float = 1e-3, seed: int = 7) -> QualityModel:
    """Learn from ``statistics`` and ``label`` (0 or 1) of all rows.

    Rows where ``calibrate`` holds shape the isotonic curve, the others the
    regression. ``width`` is the Gaussian kernel's, in standard deviations.
    Rows without a label are left out; without any the score is 0.5.
    """
    rows = labelled.filter("label is not null").select("statistics", "label", calibrate.alias("held"))
    moments = [f(F.col("statistics")[i]) for i in range(STATISTICS) for f in (F.mean, F.stddev_pop)]
    mean, scale = np.array([x or 0.0 for x in rows.agg(*moments).first()]).reshape(-1, 2).T
    rng = np.random.default_rng(seed)
    waves, phase = rng.normal(size=(STATISTICS, FEATURES)) / width, rng.uniform(0, 2 * np.pi, FEATURES)
    model = QualityModel(mean, np.where(scale > 1e-9, scale, 1.0), waves, phase, np.zeros(FEATURES + 1), np.zeros(1), np.full(1, 0.5))
    sums = normal_equations(rows.filter(~F.col("held")), model)
    if not len(sums) or not sums[0, 0]:
        return model
    model.weights = np.linalg.solve(sums[:, :-1] + ridge * sums[0, 0] * np.eye(len(sums)), sums[:, -1])

    def binned(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            step = np.clip(np.floor((model.output(batch["statistics"]) + 0.5) * BINS / 2), 0, BINS - 1)
            yield pd.DataFrame({"step": step.astype("int32"), "label": batch["label"].astype(float)})

    steps = rows.filter("held").mapInPandas(binned, "step int, label double").groupBy("step").agg(F.mean("label").alias("share"), F.count("*").alias("n"))
    found = sorted(steps.collect(), key=lambda r: r.step)
    if found:
        model.raw = (np.array([r.step for r in found]) + 0.5) * 2 / BINS - 0.5
        model.chance = pooled(np.array([r.share for r in found]), np.array([float(r.n) for r in found]))
    return model


def scored(measured: DataFrame, model: QualityModel) -> DataFrame:
    """``measured`` with its ``statistics`` replaced by a ``score`` from 0 to 1."""
    known = measured.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(column: pd.Series) -> pd.Series:
        return pd.Series(known.value.score(column))

    return measured.withColumn("score", score("statistics")).drop("statistics")
