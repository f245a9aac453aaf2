"""Finding benchmark passages in documents by a prefix-filtered set join.

Every benchmark item is cut into windows of consecutive words, and a window
into shingles. A document holds a window only if it holds all its shingles, so
one shingle per window is enough to look for: the rarest one in the corpus.
Documents that hold it at a place where the whole window fits are compared with
the window word by word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridepulse.llm.marks import parted

BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
"""Words are what lies between these, after lower-casing A-Z: letters, digits and all characters beyond ASCII."""
WINDOW = 13
SHINGLE = 5


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z, and no other letters, in lower case."""
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    plain = F.octet_length(text) == F.length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, capitals, capitals.lower()))


def words(text: Column) -> Column:
    """The words of a text in order; none for NULL."""
    return F.coalesce(F.array_remove(F.split(lower_ascii(text), BETWEEN_WORDS), ""), F.array().cast("array<string>"))


def shingle(all_words: Column, at: Column, length: int) -> Column:
    """A hash of ``length`` words from place ``at`` (from 0)."""
    return F.xxhash64(*(F.get(all_words, at + k) for k in range(length)))


def windows(benchmark: DataFrame, window: int) -> DataFrame:
    """``item_ids, window``: every run of ``window`` words, or the whole of a shorter item; equal ones once."""
    item = benchmark.select("item_id", words(F.col("text")).alias("w")).filter(F.size("w") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("w") - window + 1, F.lit(1)))
    each = item.select("item_id", F.explode(F.transform(starts, lambda at: F.slice("w", at, window))).alias("window"))
    return each.groupBy("window").agg(F.collect_set(F.col("item_id").cast("string")).alias("item_ids"))


def shingles_of(listed: DataFrame, lengths: list[int]) -> DataFrame:
    """Every shingle of each window with its place; a window shorter than a shingle is one of its own length."""
    longest = max(lengths, default=1)
    length = F.least(F.size("window"), F.lit(longest))
    placed = listed.select("window_id", "window", length.alias("length"), F.explode(F.sequence(F.lit(0), F.size("window") - length)).alias("at"))
    value = F.coalesce(*(F.when(F.col("length") == n, shingle(F.col("window"), F.col("at"), n)) for n in lengths))
    return placed.select("window_id", "at", "length", value.alias("shingle"))


def places(documents: DataFrame, key: str, wanted: DataFrame, lengths: list[int]) -> DataFrame:
    """``key, at, length, shingle`` of the documents' shingles that are ``wanted``."""
    placed = documents.select(key, words(F.col("text")).alias("w")).select(key, "w", F.posexplode_outer("w").alias("at", "word"))
    found = None
    for n in lengths:
        some = placed.filter(F.col("at") <= F.size("w") - n).select(key, "at", F.lit(n).alias("length"), shingle(F.col("w"), F.col("at"), n).alias("shingle"))
        some = some.join(wanted.filter(F.col("length") == n).select("shingle").distinct(), "shingle", "left_semi")
        found = some if found is None else found.unionByName(some)
    return found


def without_windows(documents: DataFrame, key: str) -> DataFrame:
    """The rows of :func:`contamination` for documents that hold no window."""
    none = F.array().cast("array<string>")
    return documents.select(key, F.size(words(F.col("text"))).cast("long").alias("n_words"), F.lit(0).cast("long").alias("n_hit"), none.alias("item_ids"))


def contamination(documents: DataFrame, key: str, benchmark: DataFrame, window: int = WINDOW, size: int = SHINGLE) -> DataFrame:
    """``key, n_words, n_hit, item_ids``: words inside any benchmark window, and the items those are from.

    One row per document row, with ``item_ids`` sorted as strings. Documents
    without text have no words; items without words find nothing. ``key`` must
    be unique and not NULL.
    """
    listed = windows(benchmark, window).withColumn("window_id", F.xxhash64("window")).checkpoint()
    lengths = sorted(r.n for r in listed.select(F.least(F.size("window"), F.lit(size)).alias("n")).distinct().collect())
    if not lengths:
        return without_windows(documents, key)
    needed = shingles_of(listed, lengths).checkpoint()
    shared = places(documents, key, needed, lengths).checkpoint()
    frequency = shared.groupBy("shingle").agg(F.count("*").alias("n"))
    rarest = F.min(F.struct("n", "at", "shingle", "length")).alias("rarest")
    missing = needed.join(frequency, "shingle", "left").groupBy("window_id").agg(rarest, F.count_if(F.col("n").isNull()).alias("absent"))
    prefix = missing.filter("absent = 0").select("window_id", F.col("rarest.at").alias("before"), F.col("rarest.shingle").alias("shingle"))
    starts = shared.join(prefix, "shingle").withColumn("start", F.col("at") - F.col("before")).filter("start >= 0")
    candidates = starts.join(listed, "window_id").groupBy(key).agg(F.collect_list(F.struct("start", "window", "item_ids")).alias("candidates")).checkpoint()

    doubtful, others = parted(documents.select(key, "text"), candidates, [key])
    text = doubtful.join(candidates, key, "left").select(key, words(F.col("text")).alias("w"), "candidates")
    same = F.filter("candidates", lambda c: F.slice("w", c["start"] + 1, F.size(c["window"])) == c["window"])
    hit = text.select(key, F.size("w").cast("long").alias("n_words"), F.coalesce(same, F.array()).alias("hits"))
    spans = F.array_sort(F.transform("hits", lambda h: F.struct(h["start"].alias("a"), (h["start"] + F.size(h["window"])).alias("b"))))
    nothing = F.struct(F.lit(0).alias("end"), F.lit(0).alias("n"))
    covered = F.aggregate(spans, nothing, lambda s, x: F.struct(F.greatest(s["end"], x["b"]).alias("end"), (s["n"] + F.greatest(x["b"] - F.greatest(s["end"], x["a"]), F.lit(0))).alias("n")))
    items = F.array_sort(F.array_distinct(F.flatten(F.transform("hits", lambda h: h["item_ids"]))))
    found = hit.select(key, "n_words", covered["n"].cast("long").alias("n_hit"), items.alias("item_ids"))
    return without_windows(others, key).union(found)


def is_contaminated(share: int = 20) -> Column:
    """Whether at least one word in ``share`` is part of a benchmark passage."""
    return (F.col("n_hit") > 0) & (share * F.col("n_hit") >= F.col("n_words"))
