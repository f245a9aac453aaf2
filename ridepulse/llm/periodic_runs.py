"""Finding passages that repeat a phrase over and over, and cutting them to one copy.

An online table of diagonals: the words are read once, and each word's earlier
occurrences lengthen the matches at their distances (lags). A match that ends
and was long enough is a run, which is emitted at once. The table holds only
lags that match at the moment.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHORTEST = 12
"""Words from which a repetition counts as a run."""

RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"


def periodic_runs(words: Sequence, shortest: int = SHORTEST) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of every maximal run, by start and period.

    A run repeats its smallest period at least twice and has ``shortest`` words
    or more, so at least half of ``shortest`` neighbouring words match at its
    lag, and at least as many as the lag itself. Words are therefore compared as
    phrases of that size, which recur far less often than single words: short
    lags first, then longer ones by phrases twice as long, until none recurs.
    """
    size = -(-shortest // 2)
    phrases, least, found = numbered(zip(*(words[k:] for k in range(size)), strict=False)), 1, {}
    while phrases:
        match_diagonals(phrases, size, range(least, 2 * size), shortest, found)
        phrases, least, size = numbered(zip(phrases, phrases[size:], strict=False)), 2 * size, 2 * size
    return sorted((start, length, period) for (start, length), period in found.items())


def numbered(phrases: Iterable) -> list[int]:
    """A number for each phrase, equal for equal ones; nothing if none recurs."""
    number: dict = {}
    found = [number.setdefault(phrase, len(number)) for phrase in phrases]
    return found if len(number) < len(found) else []


def match_diagonals(phrases: list[int], size: int, wanted: range, shortest: int, found: dict[tuple[int, int], int]) -> None:
    """Add the runs with a period in ``wanted`` to ``found``, which maps start and length to the smallest period.

    Inside a run of a shorter period, new lags wait: runs that begin and end
    there are part of it, and those that outlast it are found where it ends and
    followed back to their start. So one word repeated throughout takes little
    longer than any other text.
    """
    waiting, reached = bytearray(len(phrases)), 0
    inner = [(start + 2 * period, start + length - size + 1) for (start, length), period in found.items()]
    for first, end in sorted((x for x in inner if x[0] < x[1]), key=lambda x: (x[0], -x[1])):
        if end > reached:
            waiting[max(first, reached + 1) : end] = bytes([1]) * (end - max(first, reached + 1))
            reached = end
    earlier, lags = defaultdict(list), {}
    for at, phrase in enumerate([*phrases, -1]):
        for lag in [lag for lag in lags if phrases[at - lag] != phrase]:
            start = lags.pop(lag) - lag
            length = at + size - 1 - start
            if length >= max(shortest, 2 * lag):
                found[start, length] = min(lag, found.get((start, length), lag))
        places = earlier[phrase]
        if places and not waiting[at]:
            for place in reversed(places):
                lag = at - place
                if lag >= wanted.stop:
                    break
                if lag in wanted and lag not in lags:
                    first = at
                    while first > lag and phrases[first - 1] == phrases[first - 1 - lag]:
                        first -= 1
                    lags[lag] = first
        places.append(at)


def without_repeats(words: Sequence, runs: Sequence[tuple[int, int, int]]) -> list:
    """The words that no run holds after its first period."""
    kept, at = [], 0
    for start, end in sorted((start + period, start + length) for start, length, period in runs):
        kept += words[at:start]
        at = max(at, end)
    return kept + list(words[at:])


def collapse_runs(documents: DataFrame, key: str, shortest: int = SHORTEST) -> DataFrame:
    """``key, runs, collapsed``: the periodic runs of every whole text, and its words with each run cut to one period.

    Words lie between ASCII white space and are numbered from 0; in
    ``collapsed`` one space parts them. NULL and empty texts have no runs and
    collapse to empty text. Rows are handled one by one, so repeated keys stay.
    """

    def collapse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            runs, collapsed = [], []
            for text in batch["text"]:
                words = (text or "").encode("utf-8", "replace").split()
                runs.append(periodic_runs(words, shortest))
                collapsed.append(b" ".join(without_repeats(words, runs[-1])).decode())
            named = [[{"start": s, "length": n, "period": p} for s, n, p in found] for found in runs]
            yield pd.DataFrame({"key": batch["key"], "runs": named, "collapsed": collapsed})

    texts = documents.select(F.col(key).alias("key"), "text")
    kind = texts.schema["key"].dataType.simpleString()
    return texts.mapInPandas(collapse, f"key {kind}, runs {RUNS}, collapsed string").withColumnRenamed("key", key)
