"""Ranking documents for search items by the terms they share, exactly.

Documents are indexed where they lie. In every part of the index, the documents
that hold a term are put into blocks of similar documents, and each block keeps,
for every term, the highest weight that any of its documents gives it. An item
reads blocks in the order of the score that these summaries allow and stops
once no block left can reach its best documents so far.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TERM = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
"""Digits, ASCII letters and all characters beyond ASCII, in UTF-8."""
PART_CELLS = 1 << 24
"""Documents times terms in one part of an index."""
BLOCK = 32
"""Documents in a block, on average."""
SKETCH = 16
"""Numbers by which documents are compared when they are put into blocks."""
ITEM_BYTES = 4 << 20
"""Text of the items that are searched for in one pass over the documents."""

ROW = "id long, n long, terms binary, times binary"
HIT = "item long, id long, score long"


def terms_of(text: str | None) -> list[bytes]:
    """The terms of a whole text; only A-Z count as lower case."""
    return TERM.findall((text or "").encode("utf-8", "replace").lower())


def weight(length: np.ndarray, times: np.ndarray, documents: int, total: int) -> np.ndarray:
    """What a term that occurs ``times`` is worth in documents of ``length`` terms, in whole numbers."""
    relative = 10 + 90 * length * documents // total
    return 1_000_000_000 * times // (1000 * times + 8 * relative)


def rarity(documents: int, holding: np.ndarray) -> np.ndarray:
    return np.floor(1000 * np.log((2 * documents + 2) / (2 * holding + 1))).astype(np.int64)


class IndexPart:
    """Documents as rows of term weights, and for each term the blocks of similar documents that hold it."""

    def __init__(self, weights: np.ndarray, items: list[np.ndarray]) -> None:
        self.weights, self.highest = weights, weights.max(axis=0, initial=0)
        turned = np.random.default_rng(5).normal(size=(weights.shape[1], SKETCH)).astype(np.float32)
        sketch = weights.astype(np.float32) @ turned
        self.sketch = sketch / np.maximum(np.linalg.norm(sketch, axis=1, keepdims=True), 1e-9)
        self.items, self.asking = items, defaultdict(list)
        for number, terms in enumerate(items):
            for term in terms.tolist():
                self.asking[term].append(number)
        self.blocks: dict[int, tuple[list[np.ndarray], np.ndarray, np.ndarray]] = {}
        self.room = PART_CELLS

    def of_term(self, term: int) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
        """The term's blocks: their documents, and the highest weight in each of all terms that some item asks for beside it.

        They are made when first read, and kept while there is room.
        """
        if term in self.blocks:
            return self.blocks[term]
        beside = np.unique(np.concatenate([self.items[number] for number in self.asking[term]]))
        holding = np.flatnonzero(self.weights[:, term])
        nearest = (self.sketch[holding] @ self.sketch[holding[::BLOCK]].T).argmax(axis=1)
        order = np.argsort(nearest, kind="stable")
        starts = np.flatnonzero(np.diff(nearest[order], prepend=-1))
        made = np.split(holding[order], starts[1:]), np.maximum.reduceat(self.weights[np.ix_(holding[order], beside)], starts, axis=0), beside
        if made[1].size <= self.room:
            self.blocks[term] = made
            self.room -= made[1].size
        return made

    def search(self, terms: np.ndarray, rare: np.ndarray, least: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents and their scores, the ``k`` best with a score of ``least`` or more among them.

        Terms come in the order of what they can add to a score; once all that
        are left cannot make up ``least``, no document is missing.
        """
        reach = self.highest[terms] * rare
        order = np.argsort(-reach, kind="stable")
        seen, documents, scores = np.zeros(len(self.weights), dtype=bool), np.zeros(0, np.int64), np.zeros(0, np.int64)
        for term, left in zip(terms[order].tolist(), np.cumsum(reach[order][::-1])[::-1].tolist(), strict=True):
            if left < least:
                break
            members, summaries, beside = self.of_term(term)
            most = summaries[:, np.searchsorted(beside, terms)] @ rare
            by_bound, at, step = np.argsort(-most, kind="stable"), 0, 2
            while at < len(by_bound) and most[by_bound[at]] >= least:
                read = np.concatenate([members[b] for b in by_bound[at : at + step] if most[b] >= least])
                read = read[~seen[read]]
                seen[read] = True
                documents, scores = np.concatenate([documents, read]), np.concatenate([scores, self.weights[np.ix_(read, terms)] @ rare])
                at, step = at + step, 2 * step
                if len(scores) >= k:
                    least = max(least, int(np.partition(scores, -k)[-k]))
        good = scores >= least
        return documents[good], scores[good]


def index_rows(batches: Iterator[pd.DataFrame], wanted: dict[bytes, int]) -> Iterator[pd.DataFrame]:
    """Length of every text in terms, and which of the wanted terms it holds how often."""
    for batch in batches:
        rows = []
        for name, text in zip(batch["id"], batch["text"], strict=True):
            terms = terms_of(text)
            found = [(wanted[t], n) for t, n in Counter(terms).items() if t in wanted]
            numbers, times = zip(*found, strict=True) if found else ((), ())
            rows.append((name, len(terms), np.array(numbers, "<i4").tobytes(), np.array(times, "<i8").tobytes()))
        yield pd.DataFrame(rows, columns=["id", "n", "terms", "times"])


def holding_counts(batches: Iterator[pd.DataFrame], size: int) -> Iterator[pd.DataFrame]:
    """How many documents of a partition hold each term."""
    total = np.zeros(size, np.int64)
    for batch in batches:
        total += np.bincount(np.frombuffer(b"".join(batch["terms"]), "<i4"), minlength=size)
    held = np.flatnonzero(total)
    yield pd.DataFrame({"term": held, "n": total[held]})


def best_rows(hits: DataFrame, k: int, *by: str) -> DataFrame:
    """The ``k`` best rows of each group with their ``rank``; equal scores by ascending id."""
    place = F.row_number().over(Window.partitionBy(*by).orderBy(F.desc("score"), "id"))
    return hits.withColumn("rank", place).filter(F.col("rank") <= k)


def search_block(texts: DataFrame, items: dict[int, list[bytes]], k: int) -> DataFrame:
    """``item, rank, id, score`` for items that are searched for in one pass."""
    wanted = {term: number for number, term in enumerate(sorted({t for terms in items.values() for t in terms}))}
    rows = texts.mapInPandas(lambda batches: index_rows(batches, wanted), ROW).filter("n > 0").checkpoint()
    documents, total = rows.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    held = rows.mapInPandas(lambda batches: holding_counts(batches, len(wanted)), "term int, n long").groupBy("term").agg(F.sum("n").alias("n"))
    holding = np.zeros(len(wanted), np.int64)
    for r in held.collect():
        holding[r.term] = r.n
    rare, size = rarity(documents, holding), max(PART_CELLS // max(len(wanted), 1), BLOCK)
    numbers = {item: np.array([wanted[t] for t in terms], np.int64) for item, terms in items.items()}

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        least = dict.fromkeys(numbers, 1)
        best = {item: np.zeros(0, np.int64) for item in numbers}
        for part in parts(batches, size):
            times = [np.frombuffer(x, "<i8") for x in part["times"]]
            row = np.repeat(np.arange(len(part)), [len(x) for x in times])
            weights = np.zeros((len(part), len(wanted)), np.int32)
            weights[row, np.frombuffer(b"".join(part["terms"]), "<i4")] = weight(part["n"].to_numpy()[row], np.concatenate(times), documents, total)
            index, ids = IndexPart(weights, list(numbers.values())), part["id"].to_numpy()
            for item, terms in numbers.items():
                at, scores = index.search(terms, rare[terms], least[item], k)
                best[item] = np.sort(np.concatenate([best[item], scores]))[-k:]
                if len(best[item]) == k:
                    least[item] = max(int(best[item][0]), 1)
                yield pd.DataFrame({"item": item, "id": ids[at], "score": scores})

    hits = rows.mapInPandas(search, HIT).withColumn("part", F.pmod(F.xxhash64("id"), F.lit(64)))
    return best_rows(best_rows(hits, k, "item", "part"), k, "item").select("item", "rank", "id", "score")


def parts(batches: Iterator[pd.DataFrame], size: int) -> Iterator[pd.DataFrame]:
    """The rows of all batches, cut anew into tables of at most ``size`` rows."""
    waiting, n = [], 0
    for batch in batches:
        while len(batch):
            waiting.append(batch.iloc[: size - n])
            batch, n = batch.iloc[size - n :], n + len(waiting[-1])
            if n == size:
                yield pd.concat(waiting)
                waiting, n = [], 0
    if waiting:
        yield pd.concat(waiting)


def ranked_documents(documents: DataFrame, key: str, items: DataFrame, k: int = 10) -> DataFrame:
    """``item_id, rank, <key>, score``: for each of ``items`` (``item_id, text``), its ``k`` best documents with a score above 0.

    ``key`` must be a whole number. Rows with the same ``item_id`` are one item
    that has the terms of all of them; NULL and empty texts have no terms.
    Items are searched for in as many passes as their texts need, each with a
    bounded amount of them; documents are always read whole.
    """
    texts = documents.select(F.col(key).cast("long").alias("id"), "text")
    named = items.groupBy("item_id").agg(F.array_join(F.collect_list("text"), " ").alias("text")).checkpoint()
    total = named.agg(F.coalesce(F.sum(F.octet_length("text") + 16), F.lit(0))).first()[0]
    passes = total // ITEM_BYTES + 1
    numbered = named.withColumn("item", F.xxhash64("item_id"))
    found = None
    for number in range(passes):
        block = numbered.filter(F.pmod("item", F.lit(passes)) == number).select("item", "text").collect()
        hits = search_block(texts, {r.item: sorted(set(terms_of(r.text))) for r in block}, k)
        found = hits if found is None else found.union(hits)
    return numbered.select("item", "item_id").join(found, "item").select("item_id", "rank", F.col("id").alias(key), "score")
