"""Line dedup, benchmark passages and packing against plain loops, on random texts made up here."""

from __future__ import annotations

import os
import random
import re
import struct
import zlib

import pytest
from pyspark.sql import functions as F

from ridepulse.llm import decontamination, line_dedup, queries


def edits_between(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def edited(draw, line, edits):
    for _ in range(edits):
        at = draw.randrange(len(line))
        line = line[:at] + draw.choice(["", "é", line[at] + "x"]) + line[at + 1 :]
    return line


def test_repeated_lines_equal_comparing_all(spark):
    draw = random.Random(5)
    bases = ["".join(draw.choices("abcde é", k=draw.randint(18, 45))) for _ in range(12)]
    texts = ["\n".join(edited(draw, draw.choice(bases), draw.randint(0, 4)) for _ in range(draw.randint(1, 6))) for _ in range(40)]
    rows = list(enumerate([*texts, None, "", " \n\n ", "short\nshort", texts[0]]))

    earlier, expected = [], {}
    for key, text in rows:
        for number, line in enumerate((text or "").split("\n")):
            if not line.strip():
                continue
            near = (len(line) >= 20 and len(other) >= 20 and edits_between(line, other) <= 2 for other in earlier)
            if line in earlier or any(near):
                expected.setdefault(key, []).append(number)
            earlier.append(line)

    documents = spark.createDataFrame(rows, "doc_id long, text string").withColumn("number", F.lit("clash"))
    found = line_dedup.repeated_lines(documents, "doc_id").collect()
    assert {r.doc_id: r.removed for r in found} == expected


def test_many_alike_lines_make_no_table_of_pairs(spark):
    """Lines that share their beginning and end but are not near: their pairs would be counted by the thousands."""
    start, end = "the market opened early on " * 3, " and closed late in the evening" * 3
    draw = random.Random(8)
    middles = ["".join(draw.choices("abcdefghijklmnop", k=24)) for _ in range(150)]
    rows = [(k, start + middle + end) for k, middle in enumerate([*middles, middles[3] + "x", middles[7][1:], middles[9]])]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    line, lines = F.col("line"), line_dedup.lines_of(documents, "doc_id")
    marks = {name: line_dedup.keys(line, F.length(line), 2, probe=name == "probes") for name in ("segments", "probes")}
    kinds = lines.select(F.xxhash64("line").alias("h1"), F.xxhash64(F.lit(1), "line").alias("h2"), F.struct("doc_id", "number").alias("place"), *[mark.alias(name) for name, mark in marks.items()])
    near = line_dedup.near_lines(kinds.dropDuplicates(["h1"]), lines, "doc_id", 2)
    joins = near._jdf.queryExecution().optimizedPlan().toString()
    assert "Join LeftSemi" in joins and "Join Inner" not in joins
    assert {r.doc_id: r.removed for r in line_dedup.repeated_lines(documents, "doc_id").collect()} == {150: [0], 151: [0], 152: [0]}


def test_no_lines_at_all(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert line_dedup.repeated_lines(empty, "doc_id").count() == 0


def test_benchmark_passages_equal_comparing_all(spark):
    draw = random.Random(6)
    vocabulary = ["a", "b", "Ça", "d1", "e"]

    def some(n):
        return draw.choices(vocabulary, k=n)

    items = [some(n) for n in (1, 3, 6, 13, 14, 20, 30, 30)]
    items[0] = ["rare"]
    texts = []
    for _ in range(40):
        item = draw.choice(items)
        cut = draw.randrange(len(item))
        texts.append(", ".join(some(draw.randint(0, 30)) + item[cut // 3 :] + some(draw.randint(0, 9))))
    rows = list(enumerate([*texts, None, "", "...", texts[0]]))
    benchmark = [(f"i{k}", " ".join(item)) for k, item in enumerate(items)] + [("none", None), ("blank", "?"), ("twin", " ".join(items[3]))]

    def words(text):
        lowered = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)

    expected = {}
    for key, text in rows:
        w, hit, held = words(text), set(), set()
        for name, item in benchmark:
            b = words(item)
            for start in range(max(1, len(b) - 12) if b else 0):
                window = b[start : start + 13]
                for at in range(len(w) - len(window) + 1):
                    if w[at : at + len(window)] == window:
                        hit.update(range(at, at + len(window)))
                        held.add(name)
        expected[key] = (len(w), len(hit), sorted(held))

    documents = spark.createDataFrame(rows, "doc_id long, text string").withColumn("window", F.lit("clash"))
    found = decontamination.contamination(documents, "doc_id", spark.createDataFrame(benchmark, "item_id string, text string"))
    assert {r.doc_id: (r.n_words, r.n_hit, r.item_ids) for r in found.collect()} == expected


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names no vocabulary folder")
def test_packed_pieces_hold_every_token_once(spark):
    from tokenizers import Tokenizer

    draw = random.Random(7)
    texts = [" ".join(draw.choices(["word", "été", "x1", "\n", "Überlänge"], k=draw.choice([1, 30, 400, 3000]))) for _ in range(60)]
    rows = list(enumerate([*texts, None, "", texts[0]]))
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids = {key: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2] for key, text in rows}

    found = queries.packed(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    placed, filled = {}, {}
    for r in found:
        part = ids[r.doc_id][r.start : r.start + r.length]
        assert zlib.crc32(struct.pack(f"<{len(part)}I", *part)) == r.ids_crc32
        placed.setdefault(r.doc_id, []).append((r.piece, r.start, r.length))
        filled.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for key, whole in ids.items():
        pieces = sorted(placed[key])
        assert [p[0] for p in pieces] == list(range(len(pieces))) and len(pieces) == -(-len(whole) // 1024)
        assert [p[1] for p in pieces] == [sum(q[2] for q in pieces[:k]) for k in range(len(pieces))]
        assert sum(p[2] for p in pieces) == len(whole) and all(p[2] == 1024 for p in pieces[1:])
    for parts in filled.values():
        parts.sort()
        assert [p[0] for p in parts] == [sum(q[1] for q in parts[:k]) for k in range(len(parts))]
        assert sum(p[1] for p in parts) <= 1024
