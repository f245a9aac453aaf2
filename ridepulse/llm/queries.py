"""Jobs of this package over a data set folder, each a function of ``(spark, tables_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridepulse.llm import (
    decontamination,
    language_id,
    lexical_search,
    line_dedup,
    ngram_join,
    packing,
    periodic_runs,
    quality,
    recurrent_lm,
    resharding,
    suffix_dedup,
    top_inner_products,
)
from ridepulse.plans.scratch import run_folder


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def remainder(divisor: int) -> Column:
    """A stable split of documents: CRC-32 of the id's text, modulo ``divisor``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % divisor


def even_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Move whole documents, stored in eight shards by source, to eight shards of near-equal bytes; sizes and checksums are those of the stored result."""
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    size = (F.octet_length(text) + 1).cast("long")
    by_source = F.pmod(F.xxhash64("source"), F.lit(8))
    moved = resharding.reshard(table(spark, tables_dir, "documents"), "doc_id", size, by_source, old_shards=8, shards=8)
    stored = resharding.rewritten(moved, run_folder(spark, "even-shards"))
    return stored.select("doc_id", size.alias("size"), F.crc32(text).alias("text_crc32"), F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "old_shard")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 highest inner products, in whole steps of 1/64, of every twentieth embedding."""
    usable = top_inner_products.usable(table(spark, tables_dir, "embeddings"), "vec_id", "embedding")
    vectors = usable.withColumn("v", F.transform("v", lambda x: F.floor(x.cast("double") * 64)))
    return top_inner_products.top_inner_products(vectors, vectors.filter("vec_id % 20 = 0"), k=20)


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, learned from the labels of four fifths of them."""
    held_out, good = remainder(5) == 0, 0.3
    measured = quality.with_statistics(table(spark, tables_dir, "documents"), ["doc_id"]).checkpoint()
    labels = table(spark, tables_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    model = quality.fit(measured.join(labels.filter(~held_out), "doc_id"), calibrate=remainder(5) == 1)
    scores = quality.scored(measured, model)
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= good).cast("int").alias("predicted"))


def packed(documents: DataFrame) -> DataFrame:
    """Documents as token sequences of at most 1024, each document ended by id 2."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    cut = packing.pieces(documents, "doc_id", vocabulary, capacity=1024, end=2).checkpoint()
    return packing.pack(cut, ["doc_id", "piece"], capacity=1024).withColumn("length", F.col("length").cast("long"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents, packed."""
    return packed(table(spark, tables_dir, "documents"))


def benchmark_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document that repeat benchmark passages; contaminated from a twentieth of its words on."""
    found = decontamination.contamination(table(spark, tables_dir, "documents"), "doc_id", table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        decontamination.is_contaminated().alias("contaminated"),
    )


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose three-word shingles agree to nine tenths."""
    return ngram_join.near_duplicates(table(spark, tables_dir, "documents"), "doc_id", words=3, percent=90)


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, the numbers of the lines that repeat an earlier line of the corpus."""
    documents = table(spark, tables_dir, "documents")
    lines = documents.select("doc_id", F.size(F.split(F.coalesce("text", F.lit("")), "\n")).alias("n_lines"))
    return lines.join(line_dedup.repeated_lines(documents, "doc_id"), "doc_id", "left").withColumn("removed", F.coalesce("removed", F.array().cast("array<int>")))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the passages of 400 bytes or more that occur more than once."""
    documents = table(spark, tables_dir, "documents")
    left = suffix_dedup.removal(documents, "doc_id", suffix_dedup.repeated_spans(documents, "doc_id", length=400))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-likelihood of every document by a recurrent model learned from six sevenths of them."""
    held_out = remainder(7) == 2
    scored = recurrent_lm.score_documents(table(spark, tables_dir, "documents"), "doc_id", training=~held_out)
    return scored.withColumn("held_out", held_out)


def looping_passages(documents: DataFrame) -> DataFrame:
    """For each of ``documents``, its longest run, checksums of all runs and of the text with every run cut to one period."""
    found = periodic_runs.collapse_runs(documents, "doc_id")
    listed = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("before"), (-r["period"]).alias("less"))))
    best = found.withColumn("best", longest)
    length, start, period = F.col("best.length"), -F.col("best.before"), -F.col("best.less")
    return best.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        start.alias("start"),
        length.alias("length"),
        period.alias("period"),
        F.floor(1000 * length / period).alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(listed, lambda line: F.concat(line, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def predicted_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from the texts of four fifths of them."""
    held_out = remainder(5) == 0
    found = language_id.identified(table(spark, tables_dir, "documents"), "doc_id", training=~held_out)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def ranked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each benchmark item, the ten documents that match its terms best."""
    return lexical_search.ranked_documents(table(spark, tables_dir, "documents"), "doc_id", table(spark, tables_dir, "benchmark"), k=10)
