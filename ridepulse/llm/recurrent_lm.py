"""A gated recurrent language model over words, with a class-factored softmax.

Words are counted over the whole training corpus. The most frequent ones are
put into classes of words that occur in like documents; all others form one
class. The network reads classes and predicts the next one, and the counts say
which word of the class it is. A document is scored in windows, with the state
carried from one to the next.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from ridepulse.llm.decontamination import lower_ascii

FREQUENT = 32_768
"""Words with an own place in a class; all others are looked up by a join."""
TOPICS, LEVELS = 8, 8
"""Kinds of documents that words are told apart by, and steps of frequency in each: together the classes."""
STATE = 16
WINDOW = 32
"""Steps of truncated backpropagation."""
ROUNDS = 4
"""Parts of the training documents; the network learns from one after the other, and is averaged over tasks after each."""
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def word_counts(documents: DataFrame) -> DataFrame:
    """``word, c`` over whole texts."""
    words = F.explode(F.split(lower_ascii(F.col("text")), r"[\x09-\x0D ]+")).alias("word")
    return documents.select(words).filter("word <> ''").groupBy("word").agg(F.count("*").alias("c"))


@dataclass
class Vocabulary:
    """Frequent words: number, class and share of the class; class 0 holds rare words and class 1 the end of a text."""

    number: dict[bytes, int]
    count: np.ndarray
    group: np.ndarray
    share: np.ndarray

    def read(self, text: str | None) -> tuple[np.ndarray, list[bytes]]:
        """Numbers of a text's words (-1: rare), and the rare words."""
        words = (text or "").encode("utf-8", "replace").translate(LOWER).split()
        numbers = np.fromiter(map(self.number.get, words, [-1] * len(words)), np.int64, len(words))
        return numbers, [words[k] for k in np.flatnonzero(numbers < 0)]

    def classes(self, numbers: np.ndarray) -> np.ndarray:
        return np.append(np.where(numbers < 0, 0, np.append(self.group, 0)[numbers]), 1)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


class Network:
    """Gated recurrent unit: ``weights`` by name, all in one flat list for averaging."""

    def __init__(self, classes: int, flat: np.ndarray) -> None:
        self.shapes = {"read": (classes, 3 * STATE), "turn": (STATE, 3 * STATE), "out": (STATE, classes), "bias": (1, classes)}
        self.flat, self.weights, at = flat.astype(np.float32), {}, 0
        for name, shape in self.shapes.items():
            self.weights[name] = self.flat[at : at + shape[0] * shape[1]].reshape(shape)
            at += shape[0] * shape[1]

    def step(self, h: np.ndarray, previous: np.ndarray) -> tuple[np.ndarray, ...]:
        x, u = self.weights["read"][previous], h @ self.weights["turn"]
        gates = sigmoid(x[:, : 2 * STATE] + u[:, : 2 * STATE])
        keep, reset = gates[:, :STATE], gates[:, STATE:]
        new = np.tanh(x[:, 2 * STATE :] + reset * u[:, 2 * STATE :])
        return new + keep * (h - new), keep, reset, new, u[:, 2 * STATE :]

    def log_chances(self, states: np.ndarray, wanted: np.ndarray) -> np.ndarray:
        logits = states @ self.weights["out"] + self.weights["bias"]
        return logits[np.arange(len(wanted)), wanted] - np.log(np.exp(logits).sum(axis=1))

    def score(self, texts: list[np.ndarray]) -> np.ndarray:
        """Log chance of each whole sequence of classes, all read side by side, longest first."""
        sizes = np.array([len(t) for t in texts])
        order = np.argsort(-sizes, kind="stable")
        flat, starts = np.concatenate(texts), (np.cumsum(sizes) - sizes)[order]
        live = len(texts) - np.searchsorted(np.sort(sizes), np.arange(sizes.max()), side="right")
        h, previous, total = np.zeros((len(texts), STATE), np.float32), np.ones(len(texts), np.int64), np.zeros(len(texts))
        for first in range(0, len(live), WINDOW):
            states, wanted, lanes = [], [], []
            for t in range(first, min(first + WINDOW, len(live))):
                n = live[t]
                h = self.step(h[:n], previous[:n])[0]
                previous = flat[starts[:n] + t]
                states.append(h)
                wanted.append(previous)
                lanes.append(np.arange(n))
            total += np.bincount(np.concatenate(lanes), self.log_chances(np.concatenate(states), np.concatenate(wanted)), len(texts))
        out = np.empty(len(texts))
        out[order] = total
        return out

    def gradient(self, h: np.ndarray, previous: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Mean gradient of the loss over one window (steps x lanes), and the state after it."""
        grown, steps, seen = Network(self.shapes["read"][0], np.zeros_like(self.flat)), [], np.vstack([previous[None], wanted[:-1]])
        for now in seen:
            after, *inner = self.step(h, now)
            steps.append((h, after, *inner))
            h = after
        last, back, g = h, np.zeros_like(h), grown.weights
        states = np.concatenate([after for _, after, *_ in steps])
        error = states @ self.weights["out"] + self.weights["bias"]
        error = np.exp(error - error.max(axis=1, keepdims=True))
        error /= error.sum(axis=1, keepdims=True)
        error[np.arange(wanted.size), wanted.ravel()] -= 1
        g["out"] += states.T @ error
        g["bias"] += error.sum(axis=0)
        pulls = (error @ self.weights["out"].T).reshape(*wanted.shape, STATE)
        d_read, d_turn = np.empty((2, *wanted.shape, 3 * STATE), np.float32)
        for t in range(len(wanted) - 1, -1, -1):
            before, _, keep, reset, new, u = steps[t]
            d = back + pulls[t]
            d_new = d * (1 - keep) * (1 - new * new)
            d_read[t, :, :STATE] = d * (before - new) * keep * (1 - keep)
            d_read[t, :, STATE : 2 * STATE] = d_new * u * reset * (1 - reset)
            d_read[t, :, 2 * STATE :] = d_new
            d_turn[t] = d_read[t]
            d_turn[t, :, 2 * STATE :] *= reset
            back = d * keep + d_turn[t] @ self.weights["turn"].T
        g["turn"] += np.concatenate([before for before, *_ in steps]).T @ d_turn.reshape(-1, 3 * STATE)
        order = np.argsort(seen, axis=None, kind="stable")
        classes, first = np.unique(seen.ravel()[order], return_index=True)
        g["read"][classes] += np.add.reduceat(d_read.reshape(-1, 3 * STATE)[order], first)
        return grown.flat / wanted.size, last


def train(network: Network, texts: list[np.ndarray], lanes: int = 512, rate: float = 0.02) -> int:
    """One pass over ``texts``, laid end to end in lanes, by truncated backpropagation (Adam); returns the tokens read.

    The last lane is filled up from the start of the texts.
    """
    flat = np.concatenate(texts)
    steps = -(-len(flat) // lanes)
    grid = np.resize(flat, steps * lanes).reshape(lanes, steps).T
    h, previous = np.zeros((lanes, STATE), np.float32), np.ones(lanes, np.int64)
    mean, square = np.zeros_like(network.flat), np.zeros_like(network.flat)
    for k, first in enumerate(range(0, steps, WINDOW), 1):
        window = grid[first : first + WINDOW]
        slope, h = network.gradient(h, previous, window)
        previous = window[-1]
        mean += 0.1 * (slope - mean)
        square += 0.01 * (slope * slope - square)
        network.flat -= rate / np.sqrt(k**0.5) * (mean / (1 - 0.9**k)) / (np.sqrt(square / (1 - 0.99**k)) + 1e-6)
    return len(flat)


def most_frequent(counts: DataFrame, n: int) -> list[Row]:
    """The ``n`` most frequent words, equal counts by word.

    Words are first counted by steps of frequency, so that only those of the
    steps that hold the wanted ones are sorted and sent to the driver.
    """
    step, least, reached = F.floor(F.log2("c") * 8), 0, 0
    for row in counts.groupBy(step.alias("step")).agg(F.count("*").alias("words")).orderBy(F.desc("step")).collect():
        least, reached = row.step, reached + row.words
        if reached >= n:
            break
    return counts.filter(step >= least).orderBy(F.desc("c"), "word").limit(n).collect()


def vocabulary(counts: DataFrame, documents: DataFrame) -> Vocabulary:
    """Class the most frequent words by the documents they occur in, then by frequency."""
    top = most_frequent(counts, FREQUENT)
    count = np.array([r.c for r in top], dtype=np.int64)
    words = Vocabulary({r.word.encode(): k for k, r in enumerate(top)}, count, np.zeros(len(top), np.int64), np.ones(len(top)))
    marks = 32

    def profiles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((len(count), marks))
        for batch in batches:
            for text in batch["text"]:
                numbers = words.read(text)[0]
                numbers = numbers[numbers >= 0]
                profile = np.bincount(numbers[numbers < marks], minlength=marks) / max(len(numbers), 1)
                total[np.unique(numbers)] += profile
        seen = np.flatnonzero(total.any(axis=1))
        yield pd.DataFrame(total[seen], columns=[f"m{k}" for k in range(marks)]).assign(word=seen)

    columns = ", ".join(f"m{k} double" for k in range(marks))
    found = documents.select("text").mapInPandas(profiles, f"{columns}, word long").groupBy("word").agg(*(F.sum(f"m{k}") for k in range(marks))).collect()
    points = np.zeros((len(count), marks))
    for row in found:
        points[row[0]] = row[1:]
    points /= np.maximum(np.linalg.norm(points, axis=1, keepdims=True), 1e-12)
    topic = clusters(points, TOPICS)
    for k in range(TOPICS):
        own = np.flatnonzero(topic == k)
        level = np.cumsum(count[own]) * LEVELS // (count[own].sum() + 1)
        words.group[own] = 2 + k * LEVELS + level
    total = np.bincount(words.group, count, 2 + TOPICS * LEVELS)
    words.share = count / total[words.group]
    return words


def clusters(points: np.ndarray, k: int) -> np.ndarray:
    """Nearest of ``k`` centres, which start far apart and move to the mean of their points."""
    if not len(points):
        return np.zeros(0, np.int64)
    centres = points[:1]
    for _ in range(k - 1):
        centres = np.vstack([centres, points[(points[:2048] @ centres.T).max(axis=1).argmin()]])
    for _ in range(20):
        nearest = (points @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, points)
        centres = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-12)
    return nearest


def score_documents(documents: DataFrame, key: str, training: Column) -> DataFrame:
    """``key, n_tokens, n_known, train_tokens, base_score, score`` of every whole text (NULL: empty).

    Learns from the documents where ``training`` holds. Tokens are words
    between white space, with A-Z in lower case, and one end. ``base_score`` is
    the log10 chance by smoothed counts alone, ``score`` the model's.
    """
    known_texts = documents.filter(training)
    counts = word_counts(known_texts).checkpoint()
    ends = known_texts.count()
    total = counts.agg(F.coalesce(F.sum("c"), F.lit(0)).alias("n"), F.count("*").alias("v")).first()
    tokens, kinds = total.n + ends, total.v + (ends > 0)
    words = vocabulary(counts, known_texts)
    classes = 2 + TOPICS * LEVELS
    rare = total.n - int(words.count.sum())
    mass = np.bincount(words.group, words.count, classes) + np.bincount([0, 1], [rare, ends], classes) + 1.0
    rng = np.random.default_rng(5)
    network = Network(classes, np.zeros(classes * 4 * STATE + 3 * STATE * STATE + classes))
    network.flat[: -classes] = rng.normal(size=len(network.flat) - classes) * 0.1
    network.weights["bias"][:] = np.log(mass / mass.sum())

    part = F.pmod(F.xxhash64(F.col(key), F.lit("train")), F.lit(ROUNDS))
    for k in range(ROUNDS):
        now = network.flat.copy()

        def learn(batches: Iterator[pd.DataFrame], now: np.ndarray = now) -> Iterator[pd.DataFrame]:
            own, read = Network(classes, now), 0
            texts = [words.classes(words.read(text)[0]).astype(np.uint8) for batch in batches for text in batch["text"]]
            if texts:
                read = train(own, texts)
            yield pd.DataFrame({"place": np.arange(len(now)), "value": own.flat.astype(float) * read, "n": float(read)})

        moved = known_texts.filter(part == k).select("text").mapInPandas(learn, "place int, value double, n double").groupBy("place").agg(F.sum("value").alias("value"), F.sum("n").alias("n")).collect()
        for row in moved:
            if row.n:
                network.flat[row.place] = row.value / row.n

    base = np.log10(tokens + kinds + 1)
    rare_mass = np.log10(rare + total.v - len(words.count) + 1)
    weights, log_count, log_share = network.flat, np.log10(words.count + 1), np.log10(words.share)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = Network(classes, weights)
        for batch in batches:
            read = [words.read(text) for text in batch["text"]]
            chances = model.score([words.classes(numbers) for numbers, _ in read]) / np.log(10)
            own = [numbers[numbers >= 0] for numbers, _ in read]
            yield pd.DataFrame(
                {
                    "id": batch["id"],
                    "n": [len(numbers) + 1 for numbers, _ in read],
                    "known": [len(numbers) + (ends > 0) for numbers in own],
                    "base": [log_count[numbers].sum() + np.log10(ends + 1) for numbers in own],
                    "model": [chance + log_share[numbers].sum() for chance, numbers in zip(chances, own, strict=True)],
                    "rare": [[w.decode("utf-8", "replace") for w in words] for _, words in read],
                }
            )

    kind = documents.schema[key].dataType.simpleString()
    scored = documents.select(F.col(key).alias("id"), "text").mapInPandas(score, f"id {kind}, n long, known long, base double, model double, rare array<string>").checkpoint()
    others = scored.select("id", F.explode("rare").alias("word")).join(counts, "word")
    looked_up = others.groupBy("id").agg(F.count("*").alias("found"), F.sum(F.log10(F.col("c") + 1)).alias("more"))
    more, found = F.coalesce("more", F.lit(0.0)), F.coalesce("found", F.lit(0))
    return scored.join(looked_up, "id", "left").select(
        F.col("id").alias(key),
        F.col("n").alias("n_tokens"),
        (F.col("known") + found).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("base") + more - F.col("n") * float(base)).alias("base_score"),
        (F.col("model") + more - F.size("rare") * float(rare_mass)).alias("score"),
    )
