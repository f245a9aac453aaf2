"""Removing long passages that occur more than once, by suffix arrays.

Strings of the wanted length are dealt out by anchors that equal strings choose
alike, so that whatever can match meets in one shard. There a suffix array is
built by prefix doubling that only re-sorts what is still undecided, common
prefixes come from Kasai's walk through the text, and strings whose neighbour
agrees over the whole length are repeats. A very frequent anchor is spread over
several shards; strings equal across them are found by their 64-bit hashes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridepulse.llm.anchors import regions, string_hashes
from ridepulse.llm.marks import likely, parted

SHARD_BYTES = 1 << 20
"""Text that is put into one suffix array, unless a single anchor brings more."""
MOST_BYTES = 1 << 28
"""Text that a suffix array can hold, as four letters and a place are sorted as one number."""
SHARD_REGIONS = 1024
"""Different regions of one anchor in a shard; more are spread over shards."""
TASK_REGIONS = 8 * SHARD_REGIONS
SHARDS_IN_RANGE = 16
"""Shards of a spread anchor whose strings are matched in one task."""

PLACES = "id long, anchor long, content long, first int, last int"
COVERED = "anchor long, content long, a int, b int"


def suffix_array(data: np.ndarray) -> np.ndarray:
    """Places in the order of their suffixes; less than ``MOST_BYTES`` of data."""
    n = len(data)
    if n >= MOST_BYTES:
        raise ValueError(f"{n} bytes are too many for one suffix array")
    bits = np.uint64(n.bit_length())
    padded, key = np.append(data.astype(np.uint64) + np.uint64(1), np.zeros(3, np.uint64)), np.zeros(n, np.uint64)
    for k in range(4):
        key = key << np.uint64(9) | padded[k : k + n]
    places, rank, known = np.arange(n, dtype=np.uint64), np.zeros(n + 1, np.uint64), 4
    order = np.sort(key << bits | places)
    order, group = (order & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64), order >> bits
    new = np.concatenate([[True], group[1:] != group[:-1]])
    while True:
        start = np.maximum.accumulate(np.where(new, np.arange(n), 0))
        rank[order] = start.astype(np.uint64) + np.uint64(1)
        open_groups = np.flatnonzero(~(new & np.append(new[1:], True)))
        if not len(open_groups):
            return order
        at = order[open_groups]
        key = rank[at] << bits | rank[np.minimum(at + known, n)]
        again = np.argsort(key)
        order[open_groups], key = at[again], key[again]
        new[open_groups] = np.concatenate([[True], key[1:] != key[:-1]])
        known *= 2


def common_prefixes(data: np.ndarray, order: np.ndarray, bounds: np.ndarray, most: int) -> np.ndarray:
    """Bytes that each place shares with the one before it in ``order``, up to ``most``.

    Kasai's walk: the next place shares at most one byte less. All regions of
    the text are walked side by side.
    """
    before = np.full(len(data), -1)
    before[order[1:]] = order[:-1]
    shared, carried = np.zeros(len(data), np.int64), np.zeros(len(bounds) - 1, np.int64)
    at, live = bounds[:-1].copy(), np.arange(len(bounds) - 1)
    while len(live):
        i, j, h = at[live], before[at[live]], np.maximum(carried[live] - 1, 0)
        room = np.where(j < 0, 0, np.minimum(len(data) - np.maximum(i, j), most))
        h = np.minimum(h, room)
        going = np.flatnonzero(h < room)
        while len(going):
            going = going[data[i[going] + h[going]] == data[j[going] + h[going]]]
            h[going] += 1
            going = going[h[going] < room[going]]
        shared[i], carried[live] = h, h
        at[live] += 1
        live = live[at[live] < bounds[live + 1]]
    return shared


def repeated_starts(texts: list[bytes], length: int) -> list[np.ndarray]:
    """For each text: whether the string of ``length`` bytes at each start also begins elsewhere in ``texts``."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    sizes = np.array([len(t) for t in texts])
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    ends = np.repeat(bounds[1:], sizes)
    order = suffix_array(data)
    shared = common_prefixes(data, order, bounds, length)[order]
    whole = (ends - np.arange(len(data)) >= length)[order]
    starts = np.flatnonzero(whole)
    reached = np.minimum.reduceat(np.append(shared, 0), starts + 1)[:-1]
    match = reached >= length
    repeated = np.zeros(len(data), dtype=bool)
    repeated[order[starts]] = np.append(match, False) | np.append(False, match)
    return [repeated[a : b - length + 1] for a, b in zip(bounds, bounds[1:], strict=False)]


def candidates(texts: list[bytes], length: int) -> list[tuple[int, int]]:
    """For each text, first and last start of the strings whose hash occurs more than once; the first is after the last if there are none."""
    sizes = np.array([len(t) for t in texts])
    hashes = string_hashes(np.frombuffer(b"".join(texts), np.uint8), length)
    first = np.cumsum(sizes) - sizes
    owner = np.repeat(np.arange(len(texts)), sizes - length + 1)
    place = np.arange(len(owner)) - np.repeat(np.cumsum(sizes - length + 1) - (sizes - length + 1), sizes - length + 1)
    order = np.argsort(hashes[first[owner] + place])
    hashes = hashes[first[owner[order]] + place[order]]
    same = np.append(hashes[1:] == hashes[:-1], False)
    again = order[same | np.insert(same[:-1], 0, False)]
    low, high = np.full(len(texts), np.iinfo(np.int64).max), np.full(len(texts), -1)
    np.minimum.at(low, owner[again], place[again])
    np.maximum.at(high, owner[again], place[again])
    return list(zip(low.tolist(), high.tolist(), strict=True))


def runs(starts: np.ndarray, length: int) -> list[tuple[int, int]]:
    """Spans of bytes that strings at the marked starts cover."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], starts.astype(np.int8), [0]])))
    return [(int(a), int(b) - 1 + length) for a, b in zip(edges[::2], edges[1::2], strict=True)]


def places_of(batches: Iterator[pd.DataFrame], length: int) -> Iterator[pd.DataFrame]:
    """The regions of every text: its anchor, a hash of its content, and the first and last string that belong to it."""
    for batch in batches:
        found = []
        for name, text in zip(batch["id"], batch["text"], strict=True):
            data = (text or "").encode("utf-8", "replace")
            anchor, first, last = regions(np.frombuffer(data, np.uint8), length)
            content = [int.from_bytes(hashlib.blake2b(data[a : b + length], digest_size=8).digest(), "little", signed=True) for a, b in zip(first.tolist(), last.tolist(), strict=True)]
            found.append(pd.DataFrame({"id": name, "anchor": anchor.view(np.int64), "content": content, "first": first, "last": last}))
        yield pd.concat(found) if found else pd.DataFrame()


def cut_regions(batches: Iterator[pd.DataFrame], length: int) -> Iterator[pd.DataFrame]:
    """The bytes of the wanted regions of every text."""
    for batch in batches:
        found = []
        for text, wanted in zip(batch["text"], batch["wanted"], strict=True):
            data = text.encode("utf-8", "replace")
            found += [(r["task"], r["shards"], r["anchor"], r["content"], data[r["first"] : r["last"] + length]) for r in wanted]
        yield pd.DataFrame(found, columns=["task", "shards", "anchor", "content", "data"])


def searched(group: pd.DataFrame, length: int) -> pd.DataFrame:
    """Spans of each region that strings repeated in this task cover; anchors stay whole, shards under ``SHARD_BYTES``.

    Only the parts of regions whose strings have equal hashes go into a suffix array, which then compares them by bytes.
    """
    group, found = group.sort_values("anchor", kind="stable"), []
    sizes = group["data"].map(len).to_numpy()
    anchors = group["anchor"].to_numpy()
    cuts, filled = [0], 0
    bounds = np.append(np.flatnonzero(np.concatenate([[True], anchors[1:] != anchors[:-1]])), len(group))
    for a, b in zip(bounds, bounds[1:], strict=False):
        if filled and filled + sizes[a:b].sum() > SHARD_BYTES:
            cuts.append(a)
            filled = 0
        filled += sizes[a:b].sum()
    for a, b in zip(cuts, [*cuts[1:], len(group)], strict=True):
        part = group.iloc[a:b]
        likely = [(row, first, last) for row, (first, last) in zip(part.itertuples(), candidates(part["data"].tolist(), length), strict=True) if first <= last]
        if likely:
            texts = [row.data[first : last + length] for row, first, last in likely]
            for (row, first, _), starts in zip(likely, repeated_starts(texts, length), strict=True):
                found += [(row.anchor, row.content, first + x, first + y) for x, y in runs(starts, length)]
    return pd.DataFrame(found, columns=["anchor", "content", "a", "b"])


def sorted_strings(batches: Iterator[pd.DataFrame], length: int) -> Iterator[pd.DataFrame]:
    """The strings of spread anchors by hash, sorted and cut by binary search into ranges that meet in one task each."""
    for batch in batches:
        found = []
        for row in batch.itertuples():
            ranges = -(-row.shards // SHARDS_IN_RANGE)
            edges = np.array([(k << 64) // ranges for k in range(1, ranges)], np.uint64)
            hashes = string_hashes(np.frombuffer(row.data, np.uint8), length)
            order = np.argsort(hashes)
            cuts = [0, *np.searchsorted(hashes[order], edges).tolist(), len(order)]
            found += [(row.anchor, row.content, k, hashes[order[a:b]].tobytes(), order[a:b].astype("<i4").tobytes()) for k, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)) if a < b]
        yield pd.DataFrame(found, columns=["anchor", "content", "part", "hashes", "starts"])


def merged(group: pd.DataFrame, length: int) -> pd.DataFrame:
    """Spans of each region that strings of one range cover which occur in more than one place, found in the merged order."""
    hashes = np.frombuffer(b"".join(group["hashes"]), np.uint64)
    together = np.sort(hashes)
    twice = np.searchsorted(together, hashes, "right") - np.searchsorted(together, hashes, "left") > 1
    row = np.repeat(np.arange(len(group)), group["hashes"].map(len) // 8)[twice]
    start = np.frombuffer(b"".join(group["starts"]), "<i4")[twice].astype(np.int64)
    order = np.lexsort((start, row))
    row, start = row[order], start[order]
    apart = np.flatnonzero((np.diff(row, prepend=-1) != 0) | (np.diff(start, prepend=0) > length))
    last = np.append(apart[1:], len(row))[: len(apart)] - 1
    return pd.DataFrame({"anchor": group["anchor"].to_numpy()[row[apart]], "content": group["content"].to_numpy()[row[apart]], "a": start[apart], "b": start[last] + length})


def repeated_spans(documents: DataFrame, key: str, length: int) -> DataFrame:
    """``id, spans``: for documents that have any, the merged byte spans [a, b) covered by strings of ``length`` bytes that also start elsewhere.

    Texts are whole UTF-8 strings; matches never cross documents, and places in
    one document count like any other. ``key`` must be a whole number.
    """
    texts = documents.filter("text is not null").select(F.col(key).cast("long").alias("id"), "text")
    places = texts.mapInPandas(lambda batches: places_of(batches, length), PLACES).checkpoint()
    contents = places.groupBy("anchor", "content").agg(F.count("*").alias("copies"), F.min(F.struct("id", "first", "last")).alias("at"))
    kinds = contents.groupBy("anchor").agg(F.count("*").alias("kinds"), F.sum("copies").alias("n")).filter("n > 1")
    repeated = contents.join(kinds, "anchor").checkpoint()

    mixed = repeated.filter("kinds > 1")
    shards = F.ceil(F.col("kinds") / SHARD_REGIONS).cast("int")
    tasks = mixed.count() // TASK_REGIONS + 1
    shard = F.when(shards > 1, F.xxhash64("anchor", F.pmod("content", shards))).otherwise(F.pmod(F.xxhash64("anchor"), F.lit(tasks)))
    wanted = mixed.select("at.id", F.struct(shard.alias("task"), shards.alias("shards"), "anchor", "content", "at.first", "at.last").alias("w")).groupBy("id").agg(F.collect_list("w").alias("wanted"))
    holding = likely(texts, mixed.select("at.id"), ["id"])
    cut = holding.join(wanted, "id").select("text", "wanted").mapInPandas(lambda batches: cut_regions(batches, length), "task long, shards int, anchor long, content long, data binary").checkpoint()
    inside = cut.groupBy("task").applyInPandas(lambda group: searched(group, length), COVERED)
    spread = cut.filter("shards > 1").mapInPandas(lambda batches: sorted_strings(batches, length), "anchor long, content long, part int, hashes binary, starts binary")
    across = spread.groupBy("anchor", "part").applyInPandas(lambda group: merged(group, length), COVERED)
    whole = repeated.filter("copies > 1").select("anchor", "content", F.lit(0).alias("a"), (F.col("at.last") - F.col("at.first") + length).alias("b"))
    covered = inside.union(across).union(whole).groupBy("anchor", "content").agg(F.collect_set(F.struct("a", "b")).alias("spans"))

    shifted = F.transform("spans", lambda s: F.struct((s["a"] + F.col("first")).alias("a"), (s["b"] + F.col("first")).alias("b")))
    return places.join(covered, ["anchor", "content"]).groupBy("id").agg(F.array_sort(F.flatten(F.collect_list(shifted))).alias("spans"))


def removal(documents: DataFrame, key: str, spans: DataFrame) -> DataFrame:
    """``key, n_bytes, n_removed, n_spans, kept``: every document without its repeated spans; NULL text counts as empty.

    Only texts that are likely to have spans are moved to them.
    """

    def remove(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for name, text, spans in zip(batch["id"], batch["text"], batch["spans"], strict=True):
                data, end, kept, n = (text or "").encode("utf-8", "replace"), 0, [], 0
                for span in spans if spans is not None else ():
                    if span["a"] > end or not n:
                        kept.append(data[end : span["a"]])
                        n += 1
                    end = max(end, span["b"])
                kept = b"".join([*kept, data[end:]])
                rows.append((name, len(data), len(data) - len(kept), n, kept))
            yield pd.DataFrame(rows, columns=["id", "n_bytes", "n_removed", "n_spans", "kept"])

    spans = spans.checkpoint()
    texts = documents.select(F.col(key).cast("long").alias("id"), "text")
    holding, others = parted(texts, spans, ["id"])
    matched = holding.join(spans, "id", "left").union(others.withColumn("spans", F.lit(None).cast(spans.schema["spans"].dataType)))
    return matched.mapInPandas(remove, "id long, n_bytes long, n_removed long, n_spans long, kept binary").withColumnRenamed("id", key)
