"""Removing lines that repeat an earlier line, exactly or within a few edits.

Segment-partition join: a line is split into one segment more than the allowed
edits, so at least one survives any allowed change unharmed. Longer lines are
probed with the substrings, near each segment's place, that could match a
segment of a line of their own or a slightly smaller length. Lines that share
one are compared by a banded bit-parallel edit distance.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridepulse.llm.marks import likely, parted

EDITS = 2
SHORTEST = 20
"""Characters from which a line can repeat one that differs by a few edits; shorter ones repeat equal lines only."""

LETTERS = "abcdefghilmnoprstuvwy"
"""Characters whose counts tell unlike lines apart before they are compared; two bits of a long each."""


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once."""
    return F.transform(F.array(value), body)[0]


def edit_distance(left: Column, right: Column, most: int) -> Column:
    """Edits between two texts if at most ``most``, else any larger number.

    Bit vectors hold the differences between neighbours in the 2 x ``most`` + 1
    cells around the diagonal of the distance table; a column of it takes a few
    bit operations. Once no cell of a column can be within ``most``, the rest
    of the texts is skipped. Both texts need at least ``most`` characters and may differ
    in length by ``most``.
    """
    full = (1 << (2 * most + 1)) - 1

    def equal(rows: Column, letter: Column, at: Column) -> Column:
        bits = [F.when(F.get(rows, at + (b - most)) == letter, F.lit(1 << b)).otherwise(F.lit(0)) for b in range(2 * most + 1)]
        return F.struct(sum(bits[1:], bits[0]).alias("same"), (F.size(rows) - at - 1 + most).alias("bottom"))

    def flipped(bits: Column) -> Column:
        return F.lit(full).bitwiseXOR(bits.bitwiseAND(F.lit(full)))

    def bit(bits: Column, at: Column) -> Column:
        return F.getbit(bits, at)

    def step(state: Column, x: Column) -> Column:
        up, down = state["up"], state["down"]
        carried = (x["same"].bitwiseAND(up) + up).bitwiseXOR(up).bitwiseOR(x["same"]).bitwiseOR(down).bitwiseAND(F.lit(full))
        return let(carried, lambda diagonal: let(down.bitwiseOR(flipped(diagonal.bitwiseOR(up))), lambda more: moved(state, x, diagonal, more)))

    def moved(state: Column, x: Column, diagonal: Column, more: Column) -> Column:
        less, below = diagonal.bitwiseAND(state["up"]), F.shiftright(diagonal, 1)
        last = x["bottom"]
        change = F.when(last >= 2 * most, 1 - bit(diagonal, F.lit(2 * most))).otherwise(bit(more, last) - bit(less, last))
        return F.struct(less.bitwiseOR(flipped(below.bitwiseOR(more))).alias("up"), below.bitwiseAND(more).alias("down"), (state["edits"] + change).cast("int").alias("edits"))

    def unless_lost(rows: Column, state: Column, x: Column) -> Column:
        lost = state["edits"] - F.bit_count(state["up"]) > most
        return F.when(lost, state).otherwise(let(equal(rows, x["letter"], x["at"]), lambda compared: step(state, compared)))

    start = F.struct(F.lit(full >> most << most).alias("up"), F.lit(0).alias("down"), F.lit(most).alias("edits"))
    letters = F.transform(F.split(right, ""), lambda letter, at: F.struct(letter.alias("letter"), at.alias("at")))
    return let(F.split(left, ""), lambda rows: F.aggregate(letters, start, lambda state, x: unless_lost(rows, state, x), lambda state: state["edits"]))


def segment(length: Column, number: int, segments: int) -> tuple[Column, Column]:
    """First character (from 1) and size of one of the near-equal segments of a line."""
    short = F.floor(length / segments).cast("int")
    longer = length % segments
    first = short * number + F.greatest(longer - (segments - number), F.lit(0)) + 1
    return first, short + F.when(F.lit(number) >= segments - longer, 1).otherwise(0)


def keys(line: Column, whole: Column, edits: int, probe: bool) -> Column:
    """For a line of ``whole`` characters: hashes of a line's segments, or of the substrings that may equal a segment of a line up to ``edits`` shorter."""
    found = []
    for number in range(edits + 1):
        for shorter in range(edits + 1 if probe else 1):
            length = whole - shorter
            first, size = segment(length, number, edits + 1)
            left = edits - number
            shifts = range(max(-number, shorter - left), min(number, shorter + left) + 1) if probe else [0]
            found += [F.xxhash64(length, F.lit(number), F.substring(line, first + shift, size)) for shift in shifts]
    return F.array(*found)


def letter_counts(line: Column) -> Column:
    """How often each of the ``LETTERS`` occurs, modulo four."""
    packed = F.lit(0).cast("long")
    for letter in LETTERS:
        count = F.octet_length(line) - F.octet_length(F.replace(line, F.lit(letter), F.lit("")))
        packed = F.shiftleft(packed, 2).bitwiseOR(count.bitwiseAND(F.lit(3)).cast("long"))
    return packed


def may_be_near(a: Column, b: Column, edits: int) -> Column:
    """Whether letter counts allow so few edits: each changes two counts by one at most.

    In Gray code, counts that are one apart differ in one bit.
    """
    apart, low_bits = a.bitwiseXOR(b), int("01" * len(LETTERS), 2)
    return F.bit_count(apart.bitwiseXOR(F.shiftright(apart, 1).bitwiseAND(F.lit(low_bits)))) <= 2 * edits


def lines_of(documents: DataFrame, key: str) -> DataFrame:
    """``key, number, line`` of every line (numbers from 0)."""
    return documents.select(key, F.posexplode(F.split("text", "\n")).alias("number", "line"))


def lines_at(places: DataFrame, lines: DataFrame, key: str) -> DataFrame:
    """``places`` with the text of their lines; most other lines are left out before any text is moved."""
    return places.join(likely(lines, places, [key, "number"]), [key, "number"])


def near_lines(kinds: DataFrame, lines: DataFrame, key: str, edits: int) -> DataFrame:
    """``h1, h2`` of the ``kinds`` of line that are at most ``edits`` away from another kind that comes earlier.

    Lines that share a segment are looked through until one is near, so that
    many alike lines make no table of their pairs.
    """
    same = Window.partitionBy("segment")
    placed = kinds.select("h1", "segments", F.explode("probes").alias("segment")).select("h1", "segment", F.array_contains("segments", F.col("segment")).alias("own"))
    seen = placed.withColumns({"least": F.min("h1").over(same), "most": F.max("h1").over(same), "owned": F.max("own").over(same)})
    met = seen.filter("owned and least < most").select("h1", "segment", "own").checkpoint()
    members = met.select("h1").distinct().join(kinds.select("h1", "h2", "place"), "h1")
    places = members.select("h1", "h2", F.col(f"place.{key}").alias(key), F.col("place.number").alias("number")).checkpoint()
    read = lines_at(places, lines, key).select("h1", "h2", F.struct(key, "number", "h1").alias("place"), "line", letter_counts(F.col("line")).alias("letters"))
    probes = met.join(read, "h1").checkpoint()
    later, earlier = probes.alias("later"), probes.alias("earlier")

    def near(longer: str, shorter: str) -> Column:
        alike = may_be_near(F.col("later.letters"), F.col("earlier.letters"), edits)
        distance = edit_distance(F.col(f"{longer}.line"), F.col(f"{shorter}.line"), edits)
        ordered = (F.col("later.segment") == F.col("earlier.segment")) & (F.col("earlier.place") < F.col("later.place"))
        return ordered & F.col(f"{shorter}.own") & alike & (distance <= edits)

    shrunk = later.join(earlier, near("later", "earlier"), "left_semi")
    grown = later.join(earlier, near("earlier", "later") & (F.length("earlier.line") > F.length("later.line")), "left_semi")
    return shrunk.union(grown).select("h1", "h2").distinct()


def repeated_lines(documents: DataFrame, key: str, edits: int = EDITS, shortest: int = SHORTEST) -> DataFrame:
    """``key, removed``: the numbers of lines that repeat an earlier line, for documents that have any.

    Lines are ordered by ``key`` and number. A line is a repeat if an earlier
    one is equal or at most ``edits`` away; the first of its kind stays. Lines
    under ``shortest`` characters repeat equal ones only, and blank lines, which
    part paragraphs, always stay; NULL text has no lines. Equal
    lines are known by 128 bits of hashes, so texts are moved only for lines
    that share a segment with another.
    """
    line, length = F.col("line"), F.length("line")
    lines, compared = lines_of(documents, key).filter(line.rlike(r"\S")), length >= max(shortest, 3 * edits + 1)
    coded = lines.withColumns({"h1": F.xxhash64("line"), "h2": F.xxhash64(F.lit(1), "line")})
    marks = {"segments": keys(line, length, edits, probe=False), "probes": keys(line, length, edits, probe=True)}
    marked = coded.select("h1", "h2", F.struct(key, "number").alias("place"), *[F.when(compared, mark).alias(name) for name, mark in marks.items()])
    kinds = marked.groupBy("h1", "h2").agg(F.min("place").alias("place"), F.count("*").alias("copies"), *[F.any_value(name).alias(name) for name in marks]).checkpoint()
    later = near_lines(kinds, lines, key, edits).withColumn("near", F.lit(True))
    known = kinds.filter("copies > 1").select("h1", "h2", "place").join(later, ["h1", "h2"], "full_outer")
    where = coded.select(key, "number", "h1", "h2").join(known, ["h1", "h2"])
    repeats = where.filter(F.col("near") | (F.struct(key, "number") != F.col("place")))
    return repeats.groupBy(key).agg(F.array_sort(F.collect_list("number")).alias("removed"))


def without_lines(documents: DataFrame, key: str, repeated: DataFrame) -> DataFrame:
    """``documents`` with the lines in ``repeated`` cut out of ``text``; other columns stay as they are."""
    kept = F.filter(F.split("text", "\n"), lambda line, number: ~F.array_contains("removed", number))
    text = F.when(F.col("removed").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n"))
    repeated = repeated.checkpoint()
    doubtful, others = parted(documents, repeated, [key])
    return others.union(doubtful.join(repeated, key, "left").withColumn("text", text).select(*documents.columns))
