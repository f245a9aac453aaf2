"""Each operator against a brute-force version, on small rows made up here: empty, NULL, repeated and odd ones among them."""

from __future__ import annotations

import math
import os
import random
import re
import string
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from ridepulse.llm import (
    decontamination,
    fixity,
    language_id,
    lexical_search,
    line_dedup,
    ngram_join,
    packing,
    periodic_runs,
    quality,
    queries,
    recurrent_lm,
    resharding,
    suffix_dedup,
    top_inner_products,
)
from ridepulse.llm.marks import likely, parted, without

DRAW = random.Random(2)
WORDS = ["".join(DRAW.choices(string.ascii_lowercase, k=5)) for _ in range(300)]


def text(n):
    return " ".join(DRAW.choices(WORDS, k=n))


@pytest.fixture(scope="module")
def rows():
    base = [text(120) for _ in range(12)]
    near = [t.replace(t.split()[60], "changed", 1) for t in base]
    return list(enumerate([*base, *near, base[0], "", None, "One", "one", "é Ü", " \n ", base[1] + "\n" + base[2]]))


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string").withColumn("code", F.lit("clash")).withColumn("n", F.lit(None).cast("int"))


def test_near_duplicates(documents, rows):
    sets = {}
    for key, t in rows:
        w = (t or "").lower().split() if key != 29 else (t or "").split()
        sets[key] = {tuple(w[k : k + 3]) for k in range(max(1, len(w) - 2))} if w else set()
    label = {key: key for key in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b]):
                    label[a] = label[b] = min(label[a], label[b])
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.near_duplicates(documents, "doc_id", 3, 90).collect()}
    assert found == {key: (len(sets[key]), label[key]) for key in sets}


def test_many_near_copies_are_one_group(spark):
    base = text(200).split()
    copies = [(k, " ".join([*base[:k], "x", *base[k + 1 :]])) for k in range(120)]
    groups = ngram_join.near_duplicates(spark.createDataFrame(copies, "doc_id long, text string"), "doc_id", 3, 90)
    assert {r.component_id for r in groups.collect()} == {0}


def test_groups_that_outgrow_each_other_stay_linked(spark):
    w = [f"w{k}" for k in range(1, 117)]
    texts = [w[:102], w[:107], w[4:115], [*w[4:115], "new"], w[:115]]
    table = spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(texts)], "doc_id long, text string")
    assert {r.component_id for r in ngram_join.near_duplicates(table, "doc_id", 3, 90).collect()} == {0}


def test_repeated_passages(documents, rows, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "SHARD_REGIONS", 2)
    length, data = 60, {key: (t or "").encode() for key, t in rows}
    seen = {}
    for b in data.values():
        for k in range(len(b) - length + 1):
            seen[b[k : k + length]] = seen.get(b[k : k + length], 0) + 1
    expected = {}
    for key, b in data.items():
        gone = {j for k in range(len(b) - length + 1) if seen[b[k : k + length]] > 1 for j in range(k, k + length)}
        expected[key] = bytes(x for j, x in enumerate(b) if j not in gone)
    left = suffix_dedup.removal(documents, "doc_id", suffix_dedup.repeated_spans(documents, "doc_id", length))
    assert {r.doc_id: bytes(r.kept) for r in left.collect()} == expected


def test_texts_without_repeated_passages_stay_in_place(spark):
    documents = spark.range(0, 5_000, numPartitions=1).selectExpr("id as doc_id", "'text' as text")
    spans = spark.createDataFrame([(7, [(1, 3)])], "id long, spans array<struct<a int, b int>>")
    joins = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {name: spark.conf.get(name) for name in joins}
    try:
        for name, value in joins.items():
            spark.conf.set(name, value)
        left = suffix_dedup.removal(documents, "doc_id", spans).withColumn("part", F.spark_partition_id())
        rows = left.collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert {r.doc_id: bytes(r.kept) for r in rows} == {k: b"tt" if k == 7 else b"text" for k in range(5_000)}
    assert max(Counter(r.part for r in rows).values()) > 4_900



def test_suffix_arrays_of_any_size():
    for data in (b"", b"a", b"ab" * 30, bytes(DRAW.choices(b"ab\xff", k=300))):
        order = suffix_dedup.suffix_array(np.frombuffer(data, np.uint8))
        assert order.tolist() == sorted(range(len(data)), key=lambda k: data[k:])
    twice = DRAW.randbytes(600_000) * 2
    order = suffix_dedup.suffix_array(np.frombuffer(twice, np.uint8)).tolist()
    assert all(twice[a : a + 700_000] < twice[b : b + 700_000] or b < a for a, b in zip(order[:2000], order[1:2000], strict=False))
    assert sorted(order) == list(range(len(twice)))


def test_benchmark_passages(spark, documents, rows):
    items = [(1, " ".join(rows[0][1].split()[10:40])), (2, "one"), (3, None), (4, "..."), (5, text(20))]
    found = decontamination.contamination(documents, "doc_id", spark.createDataFrame(items, "item_id long, text string"))
    hits = {r.doc_id: (r.n_hit, r.item_ids) for r in found.collect()}
    assert hits[0] == hits[24] == (30, ["1"]) and hits[27] == hits[28] == (1, ["2"]) and hits[26] == (0, []) and len(hits) == len(rows)


def test_lines_within_two_edits(spark):
    lines = ["a line that says enough", "a line that says enough", "a lime that says enoughs", "a line that says something else", "short", "short"]
    texts = spark.createDataFrame([(1, "\n".join(lines)), (2, "x line that says enough\nshort"), (3, None), (4, "")], "doc_id long, text string")
    found = line_dedup.repeated_lines(texts, "doc_id")
    assert {r.doc_id: r.removed for r in found.collect()} == {1: [1, 2, 5], 2: [0, 1]}
    assert {r.doc_id: r.text for r in line_dedup.without_lines(texts, "doc_id", found).collect()} == {1: "\n".join([lines[0], *lines[3:5]]), 2: "", 3: None, 4: ""}


def test_short_lines_repeat_equal_ones_only(spark):
    texts = spark.createDataFrame([(1, "Menu\n\nmenu\n \t\nMenu"), (2, "\nMenu\n \t\nMenus")], "doc_id long, text string")
    assert {r.doc_id: r.removed for r in line_dedup.repeated_lines(texts, "doc_id").collect()} == {1: [4], 2: [1]}


def test_edit_distance(spark):
    pairs = [(a, "".join(DRAW.choice([c, c, c, c, c, c + "q", ""]) for c in a)) for a in (text(4) for _ in range(200))]
    table = spark.createDataFrame(pairs, "a string, b string").filter("abs(length(a) - length(b)) <= 3")
    table = table.select(F.levenshtein("a", "b").alias("d"), line_dedup.edit_distance(F.col("a"), F.col("b"), 3).alias("e"))
    assert all(r.d == r.e if r.d <= 3 else r.e > 3 for r in table.collect())


def test_resharding_moves_little():
    sizes = np.random.default_rng(1).integers(1, 99, (4, 64))
    sizes[0] *= 5
    place = resharding.place_blocks(sizes, 5)
    load = np.bincount(place.ravel(), sizes.ravel(), 5)
    assert load.max() - load.min() <= sizes[place == load.argmax()].min()
    assert sizes[place != np.arange(4)[:, None]].sum() <= sizes[0].sum()


def test_changed_shards_are_rewritten_whole(spark, scratch):
    rows = [(k, None if k == 4 else f"page {k}", k % 3, 1 if k == 3 else k % 3, k) for k in range(30)]
    table = spark.createDataFrame(rows, "doc_id long, text string, old_shard int, shard int, slot long")
    stored = resharding.rewritten(table, f"{scratch}/moved")
    assert sorted(map(tuple, stored.collect())) == rows
    assert {name for name in os.listdir(f"{scratch}/moved") if name.startswith("shard=")} == {"shard=0", "shard=1"}
    still = table.withColumn("shard", F.col("old_shard"))
    assert sorted(resharding.rewritten(still, f"{scratch}/still").collect()) == sorted(still.collect())


def test_even_shards_hold_the_documents(spark, documents, rows, scratch):
    documents.withColumn("source", F.concat(F.lit("site"), F.col("doc_id") % 3)).write.parquet(f"{scratch}/documents.parquet")
    found = queries.even_shards(spark, scratch)
    assert any("/shard=" in path for path in found.inputFiles())
    assert {r.doc_id: (r.size, r.text_crc32) for r in found.collect()} == {key: (len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for key, t in rows}
    places = sorted((r.shard, r.slot) for r in found.collect())
    assert places == [(shard, slot) for shard in range(8) for slot in range(sum(s == shard for s, _ in places))]


def test_fixity(spark):
    left = spark.createDataFrame([(k, f"page {k}") for k in range(300)] + [(None, "loose")], "id long, body string")
    right = left.filter("id is null or id <> 7").withColumn("body", F.when(F.col("id") == 200, None).otherwise(F.col("body")))
    assert {(r.position, r.fault) for r in fixity.audit(left, right, "id", ["body"]).collect()} == {(7, "missing"), (200, "changed")}
    assert fixity.audit(left, left, "id", ["body"]).isEmpty()


def test_top_inner_products(spark):
    rng = np.random.default_rng(3)
    m = rng.integers(-50, 50, (400, 20))
    m[100:200] = m[100]
    vectors = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(m)], "vec_id long, v array<long>")
    found = top_inner_products.top_inner_products(vectors, vectors.filter("vec_id % 50 = 0"), 5, block_rows=64).collect()
    for q in range(0, 400, 50):
        best = [(k, int(s)) for k, s in sorted(enumerate(m @ m[q]), key=lambda x: (-x[1], x[0])) if k != q][:5]
        assert [(r.vec_id, r.score) for r in sorted(found) if r.query_id == q] == best


def test_packing_is_tight():
    counts = {n: DRAW.randrange(1, 40) for n in range(1, 1025, 7)}
    packings = [packing.plan(dict(counts), 1024, share) for share in packing.LARGE]
    assert min(p.sequences for p in packings) <= 1.02 * sum(n * c for n, c in counts.items()) / 1024 + 1


def test_quality_tells_prose_from_noise(spark):
    texts = [(k, text(60) if k % 3 else "|| ## " * 40, int(k % 3 > 0)) for k in range(300)] + [(300, None, None), (301, "", None)]
    table = spark.createDataFrame(texts, "doc_id long, text string, label int")
    measured = quality.with_statistics(table, ["doc_id", "label"])
    model = quality.fit(measured, F.col("doc_id") % 4 == 0)
    scores = {r.doc_id: (r.label, r.score) for r in quality.scored(measured, model).collect()}
    assert len(scores) == 302 and all((s > 0.5) == bool(label) for label, s in scores.values() if label is not None)


def test_word_statistics_cover_whole_texts():
    for n in (1, 2, 30, 50, 51, 127, 128, 400):
        words = DRAW.choices(WORDS[:40], k=n)
        runs = [words[k : k + 50] for k in range(max(1, n - 49))]
        found = quality.statistics(" ".join(words))
        assert np.isclose(found[13], np.mean([len(set(run)) / len(run) for run in runs]))
        assert np.isclose(found[17], sum(a == b for a, b in zip(words, words[1:], strict=False)) / max(n - 1, 1))
    assert np.isfinite(quality.statistics("")).all()


def test_gradient_of_the_network():
    rng = np.random.default_rng(0)
    size = 5 * 4 * recurrent_lm.STATE + 3 * recurrent_lm.STATE**2 + 5
    network = recurrent_lm.Network(5, rng.normal(size=size) * 0.3)
    words = rng.integers(0, 5, (6, 3))
    slope, _ = network.gradient(np.zeros((3, recurrent_lm.STATE), np.float32), np.ones(3, int), words)

    def loss(at, by):
        moved = recurrent_lm.Network(5, network.flat)
        moved.flat[at] += by
        return -moved.score(list(words.T)).mean() / 6

    for at in rng.integers(0, size, 25):
        assert abs((loss(at, 0.02) - loss(at, -0.02)) / 0.04 - slope[at]) < 2e-3


def test_language_model_learns_from_every_document(spark, monkeypatch):
    texts = [(k, f"w{k} " * (k + 1)) for k in range(24)]
    table = spark.createDataFrame(texts, "doc_id long, text string").repartition(2)
    read = spark.sparkContext.accumulator(0)
    train = recurrent_lm.train

    def counted(network, texts):
        read.add(sum(map(len, texts)))
        return train(network, texts)

    monkeypatch.setattr(recurrent_lm, "train", counted)
    words = recurrent_lm.vocabulary(recurrent_lm.word_counts(table), table)
    assert len(set(words.group)) > recurrent_lm.LEVELS
    scores = recurrent_lm.score_documents(table, "doc_id", F.lit(True)).collect()
    assert len(scores) == 24 and all(np.isfinite(r.score) for r in scores)
    assert read.value == sum(k + 2 for k in range(24))


def runs_by_comparing_all(words, shortest):
    found = {}
    for lag in range(1, len(words) // 2 + 1):
        same, start = [a == b for a, b in zip(words, words[lag:], strict=False)] + [False], 0
        for k, equal in enumerate(same):
            if not equal:
                if k - start + lag >= max(shortest, 2 * lag):
                    found.setdefault((start, k - start + lag), lag)
                start = k + 1
    return sorted((*place, lag) for place, lag in found.items())


def test_periodic_runs_equal_all_comparisons():
    for _ in range(2000):
        words = []
        while len(words) < 60:
            words += DRAW.choice([DRAW.choices("ab", k=DRAW.randrange(1, 9)), words[-DRAW.randrange(1, 30) :]]) * DRAW.randrange(1, 5)
        shortest = DRAW.choice([2, 5, 12])
        assert periodic_runs.periodic_runs(words, shortest) == runs_by_comparing_all(words, shortest)


def test_runs_are_cut_to_one_period(spark):
    loop = "x\ty\x1fz x\ty\x1fz\n" * 6
    texts = [(1, f"say {loop} end"), (2, None), (3, ""), (4, "no run here"), (4, "no run here"), (5, "same " * 50_000)]
    table = spark.createDataFrame(texts, "doc_id long, text string").withColumn("runs", F.lit("clash"))
    found = [(r.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in periodic_runs.collapse_runs(table, "doc_id").collect()]
    same = (4, [], "no run here")
    assert sorted(found) == [(1, [(1, 24, 2)], "say x y\x1fz end"), (2, [], ""), (3, [], ""), same, same, (5, [(0, 50_000, 1)], "same")]
    assert periodic_runs.collapse_runs(table.limit(0), "doc_id").count() == 0


def test_languages_of_texts_not_seen_before(small_dir, spark):
    documents = queries.table(spark, small_dir, "documents")
    found = queries.predicted_languages(spark, small_dir).filter("held_out").join(documents, "doc_id").filter("length(text) > 100")
    right = [r.lang == r.lang_pred and 0 < r.score <= 1 for r in found.collect()]
    assert len(right) > 20 and sum(right) >= 0.95 * len(right)


def test_languages_of_odd_texts(spark):
    rows = [(1, "the cat and the dog", "en"), (2, "der Hund und die Katze", "de"), (3, None, "en"), (4, "12 - 34", "de"), (5, "THE DOG!", None), (6, "", None), (7, "und der Hund " * 30_000, None), (7, "und der Hund", None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumn("score", F.lit("clash"))
    found = language_id.identified(table, "doc_id", F.col("lang").isNotNull()).collect()
    assert sorted((r.doc_id, r.lang_pred) for r in found) == [(1, "en"), (2, "de"), (3, "und"), (4, "und"), (5, "en"), (6, "und"), (7, "de"), (7, "de")]
    untrained = language_id.identified(table, "doc_id", F.lit(None).cast("boolean")).collect()
    assert {(r.lang_pred, r.score) for r in untrained} == {("und", 0.0)}


def test_lexical_search_equals_scoring_all(spark, rows, monkeypatch):
    monkeypatch.setattr(lexical_search, "PART_CELLS", 1)
    monkeypatch.setattr(lexical_search, "ITEM_BYTES", 300)
    items = [(k, " ".join(DRAW.choices(WORDS, k=12))) for k in range(20)]
    items += [(20, "one ONE É ü"), (21, None), (22, ""), (23, "unheard"), (None, WORDS[0]), (1, WORDS[1])]
    many = rows + [(100 + k, text(DRAW.randrange(1, 80))) for k in range(200)]
    table = spark.createDataFrame(many, "doc_id long, text string").withColumn("n", F.lit("clash"))
    terms = {key: Counter(re.findall(r"[0-9a-z\u0080-\U0010ffff]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))) for key, t in many}
    length = {key: sum(c.values()) for key, c in terms.items()}
    n, total, held = sum(map(bool, length.values())), sum(length.values()), Counter(t for c in terms.values() for t in c)
    asked = {}
    for key, t in items:
        asked.setdefault(key, set()).update(re.findall(r"[0-9a-z\u0080-\U0010ffff]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")))
    expected = []
    for key, wanted in asked.items():
        scores = []
        for name, c in terms.items():
            m = 10 + 90 * length[name] * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * held[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in wanted & c.keys())
            scores += [(-score, name)] if score else []
        expected += [(key, rank, name, -score) for rank, (score, name) in enumerate(sorted(scores)[:10], 1)]
    found = lexical_search.ranked_documents(table, "doc_id", spark.createDataFrame(items, "item_id long, text string"))
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(expected, key=repr)
    assert lexical_search.ranked_documents(table.limit(0), "doc_id", spark.createDataFrame(items, "item_id long, text string")).count() == 0


def test_nothing_to_learn_from(spark):
    texts = [(1, "some words here"), (2, None), (3, ""), (3, "")]
    table = spark.createDataFrame(texts, "doc_id long, text string")
    measured = quality.with_statistics(table, ["doc_id"])
    for labels in (measured.withColumn("label", F.lit(None).cast("int")), measured.withColumn("label", F.lit(1)).limit(0)):
        model = quality.fit(labels, calibrate=F.col("doc_id") == 1)
        assert [r.score for r in quality.scored(measured, model).collect()] == [0.5] * 4
    scored = recurrent_lm.score_documents(table, "doc_id", training=F.lit(False)).collect()
    assert sorted((r.doc_id, r.n_tokens, r.n_known, r.train_tokens) for r in scored) == [(1, 4, 0, 0), (2, 1, 0, 0), (3, 1, 0, 0), (3, 1, 0, 0)]
    assert all(np.isfinite([r.score, r.base_score]).all() for r in scored)


def test_language_model_counts(spark, rows, documents):
    learned = {key for key, _ in rows if key % 3}
    tokens = {key: [*re.findall(r"[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")), None] for key, t in rows}
    counts = Counter(word for key in learned for word in tokens[key])
    n, v = sum(counts.values()), len(counts)
    found = recurrent_lm.score_documents(documents, "doc_id", training=F.col("doc_id") % 3 != 0).collect()
    for r in found:
        words = tokens[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(counts[w] > 0 for w in words), n)
        assert math.isclose(r.base_score, sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in words), rel_tol=1e-9)
    assert len(found) == len(rows)


def test_most_frequent_words(spark):
    words = [(f"w{k:03}", DRAW.choice([1, 1, 2, 3, 9, 9, 1000])) for k in range(300)]
    counts = spark.createDataFrame(words, "word string, c long")
    for n in (1, 40, 200, 999):
        assert [tuple(r) for r in recurrent_lm.most_frequent(counts, n)] == sorted(words, key=lambda x: (-x[1], x[0]))[:n]
    assert recurrent_lm.most_frequent(counts.limit(0), 5) == []


def test_only_rows_that_a_join_may_keep_are_moved(spark):
    rows = spark.range(20_000).selectExpr("id", "id % 7 as part", "'text' as text")
    wanted = rows.filter("id % 1000 = 0")
    left = likely(rows, wanted, ["id", "part"])
    assert left.columns == rows.columns
    assert left.join(wanted, ["id", "part"], "left_semi").count() == 20
    assert left.count() < 40


def test_rows_that_surely_stay_are_not_compared(spark):
    rows = spark.range(20_000).selectExpr("nullif(id, 7) as id", "'text' as text").union(spark.sql("select null, 'text'"))
    unwanted = spark.range(0, 20_000, 1000).union(spark.sql("select null"))
    doubtful, others = parted(rows, unwanted.filter("id is not null"), ["id"])
    assert doubtful.count() < 40 and doubtful.count() + others.count() == 20_001
    left = without(rows, unwanted, ["id"])
    assert left.columns == rows.columns
    assert (left.count(), left.filter("id is null").count(), left.filter("id % 1000 = 0").count()) == (20_001 - 20, 2, 0)
