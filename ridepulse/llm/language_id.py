"""Telling the language of a text by hyperdimensional profiles.

Every letter has a fixed random vector of plus and minus ones. Three
neighbouring letters are bound into one vector by shifting each by its place and
multiplying them; the vectors of all such triples of a text, added up, are its
profile. Profiles of texts in one language add up to that language's prototype,
and a text is given the language whose prototype points most nearly its way.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DIMENSIONS = 1024
UNKNOWN = "und"
LETTERS_AT_ONCE, TEXTS_AT_ONCE = 1 << 18, 128
"""Neighbouring texts that are profiled together; a text of more letters is profiled alone."""
TRIPLES_AT_ONCE = 1 << 14
OTHER = re.compile(r"[\W\d_]+")


def letter_vector(letter: int) -> np.ndarray:
    """The vector of one code point, the same everywhere."""
    return np.random.default_rng(letter).integers(0, 2, DIMENSIONS, dtype=np.int8) * np.int8(2) - np.int8(1)


class Profiler:
    """Counts the letter triples of texts and turns counts into vectors."""

    def __init__(self) -> None:
        self.known: dict[int, np.ndarray] = {}

    def bound(self, triples: np.ndarray) -> np.ndarray:
        """A row for each triple: its letters' vectors, shifted by place and multiplied."""
        rows = np.ones((len(triples), DIMENSIONS), np.int8)
        for place in range(3):
            letters, at = np.unique(triples >> np.int64(21 * place) & np.int64(0x1FFFFF), return_inverse=True)
            for letter in letters.tolist():
                if letter not in self.known:
                    self.known[letter] = letter_vector(letter)
            rows *= np.roll(np.stack([self.known[x] for x in letters.tolist()]), place, axis=1)[at]
        return rows

    def counts(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The triples that occur, and how often in each text; runs of anything but letters count as one space."""
        data = np.frombuffer("\n".join(texts).encode("utf-32-le", "replace"), "<u4").astype(np.int64)
        triples = data[:-2] << 42 | data[1:-1] << 21 | data[2:]
        owner = np.cumsum(data == 10)[:-2]
        inside = (data[:-2] != 10) & (data[1:-1] != 10) & (data[2:] != 10)
        kinds, kind = np.unique(triples[inside], return_inverse=True)
        found = np.bincount(owner[inside] * len(kinds) + kind, minlength=len(texts) * len(kinds))
        return kinds, found.reshape(len(texts), len(kinds))

    def profiles(self, kinds: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """For each row of counts, the sum of its triples' vectors."""
        parts = range(0, len(kinds), TRIPLES_AT_ONCE)
        return sum((counts[:, k : k + TRIPLES_AT_ONCE].astype(np.float32) @ self.bound(kinds[k : k + TRIPLES_AT_ONCE]).astype(np.float32) for k in parts), np.zeros((len(counts), DIMENSIONS), np.float32))


def letters_only(text: str | None) -> str:
    """Lower-case letters with one space between words and at both ends; empty if there are none."""
    words = OTHER.sub(" ", (text or "").lower()).strip()
    return f" {words} " if words else ""


def grouped(texts: list[str]) -> Iterator[tuple[int, int]]:
    """Bounds of the groups of neighbouring texts that are profiled together."""
    first = size = 0
    for at, text in enumerate(texts):
        size += len(text)
        if size >= LETTERS_AT_ONCE or at + 1 - first == TEXTS_AT_ONCE:
            yield first, at + 1
            first, size = at + 1, 0
    if first < len(texts):
        yield first, len(texts)


def prototypes(documents: DataFrame) -> tuple[list[str], np.ndarray]:
    """The languages in ``lang`` and a vector for each: the sum over all its texts' triples.

    Sums are added up by partition, then by Spark; only one vector a language
    reaches the driver. Rows without a language or without letters are left out.
    """

    def added(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        profiler, total = Profiler(), {}
        for batch in batches:
            texts, langs = [letters_only(text) for text in batch["text"]], batch["lang"].to_numpy()
            for a, b in grouped(texts):
                kinds, counts = profiler.counts(texts[a:b])
                names, lang = np.unique(langs[a:b].astype(str), return_inverse=True)
                by_lang = np.stack([counts[lang == k].sum(axis=0) for k in range(len(names))])
                for name, sums in zip(names, profiler.profiles(kinds, by_lang).astype(float), strict=True):
                    total[name] = total.get(name, 0) + sums
        for name, sums in total.items():
            yield pd.DataFrame({"lang": name, "at": np.arange(DIMENSIONS), "value": np.rint(sums).astype(np.int64)})

    labelled = documents.filter("lang is not null and text is not null").select("lang", "text")
    sums = labelled.mapInPandas(added, "lang string, at int, value long").groupBy("lang", "at").agg(F.sum(F.col("value").cast("double")).alias("value"))
    found = sums.groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("at", "value"))).alias("values")).orderBy("lang").collect()
    vectors = np.array([[v.value for v in r["values"]] for r in found]).reshape(len(found), DIMENSIONS)
    return [r.lang for r in found], vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


def identified(documents: DataFrame, key: str, training: Column) -> DataFrame:
    """``key, lang_pred, score``: the language of every whole text, learned from ``lang`` of the rows where ``training`` holds.

    ``score`` is the cosine between text and prototype, 0 where it is negative.
    A text without letters, NULL among them, is ``und`` with score 0, and so is
    every text if nothing was learned. Of equally near languages the first by
    name is taken. Repeated rows stay.
    """
    names, vectors = prototypes(documents.filter(F.coalesce(training, F.lit(False))))

    def identify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        profiler = Profiler()
        for batch in batches:
            texts = [letters_only(text) for text in batch["text"]]
            best, score = np.full(len(texts), -1), np.zeros(len(texts))
            for a, b in grouped(texts) if names else ():
                kinds, counts = profiler.counts(texts[a:b])
                profiles = profiler.profiles(kinds, counts)
                near = profiles @ vectors.T / np.maximum(np.linalg.norm(profiles, axis=1, keepdims=True), 1e-12)
                best[a:b] = np.where([bool(text) for text in texts[a:b]], near.argmax(axis=1), -1)
                score[a:b] = np.where(best[a:b] < 0, 0, np.clip(near.max(axis=1), 0, 1))
            yield pd.DataFrame({"key": batch["key"], "lang_pred": [names[k] if k >= 0 else UNKNOWN for k in best], "score": score})

    texts = documents.select(F.col(key).alias("key"), "text")
    kind = texts.schema["key"].dataType.simpleString()
    return texts.mapInPandas(identify, f"key {kind}, lang_pred string, score double").withColumnRenamed("key", key)
