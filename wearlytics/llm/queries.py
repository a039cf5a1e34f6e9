"""The text operators applied to a tables folder's ``documents``.

Each function takes (spark, tables_dir) and returns one row per document, or
per piece of one, with digests of what its operator made of it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearlytics.llm.common import documents, stored, table
from wearlytics.llm.decontaminate import contamination
from wearlytics.llm.hard_negatives import hard_negatives, whole_vectors
from wearlytics.llm.line_dedup import drop_repeated_lines
from wearlytics.llm.ngram_join import near_duplicates
from wearlytics.llm.packing import pack, token_pieces
from wearlytics.llm.phrases import collocations
from wearlytics.llm.recurrent_lm import score_texts
from wearlytics.llm.repetition import repetition
from wearlytics.llm.secret_scan import secrets
from wearlytics.llm.shards import assign_shards
from wearlytics.llm.token_files import read_token_files, write_token_files
from wearlytics.llm.tokens import tokenizer_file
from wearlytics.llm.toxicity import toxicity, train
from wearlytics.llm.warc import read_archives, write_archives
from wearlytics.session import work_dir


def line_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's line counts and the digest of its text without repeated lines."""
    kept = drop_repeated_lines(documents(spark, tables_dir))
    return kept.select("row.doc_id", "n_lines", "n_dropped",
                       F.sha2(F.coalesce("row.text", F.lit("")), 256).alias("kept_sha256"))


def token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's place and digest in the token-id files made of all texts."""
    path = work_dir(spark, "token-files")
    write_token_files(documents(spark, tables_dir), path, tokenizer_file("byte_bpe_50k.json"), end_id=0)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each tokenised document lies in the packed sequences."""
    pieces = token_pieces(documents(spark, tables_dir), tokenizer_file("word_bpe_49k.json"), end_id=1)
    pieces = stored(pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"), "pieces")
    return pack(pieces, ["doc_id", "start", "ids_crc32"])


def repetition_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's repetition figures and whether the quality rules keep it."""
    return documents(spark, tables_dir).select("doc_id", repetition(F.col("text")).alias("r")).select("doc_id", "r.*")


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's secrets: counts of the fixed patterns and all spans."""
    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    found = documents(spark, tables_dir).select("doc_id", secrets(F.col("text")).alias("spans"))
    fixed = F.filter("spans", lambda s: s["kind"] != "entropy")
    return found.select("doc_id", count("assign"), count("access"), count("hex"), count("entropy"),
                        F.sha2(joined(fixed), 256).alias("base_sha256"), joined("spans").alias("spans"))


def balanced_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's shard, with equal bytes per shard and equal texts together."""
    placed = assign_shards(documents(spark, tables_dir), n_shards=40)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's number of three-word shingles and its group of near duplicates."""
    return near_duplicates(documents(spark, tables_dir), n=3, percent=90)


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark item found in a document, with its similarity and place."""
    return contamination(documents(spark, tables_dir), table(spark, tables_dir, "benchmark"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's toxicity, learnt from four fifths of the labelled documents."""
    docs = documents(spark, tables_dir).withColumn("held_out", F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False)))
    model = train(docs.where(~F.col("held_out")), table(spark, tables_dir, "labels"))
    scored = docs.select("doc_id", "held_out", toxicity(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def text_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's log probability under a recurrent model and under word counts.

    Both learn from six sevenths of the documents; ``held_out`` marks the others.
    """
    docs = documents(spark, tables_dir)
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(False))
    return score_texts(docs, ~held_out).withColumn("held_out", held_out)


def web_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every web page as its WARC record says, after writing all pages to archives."""
    archives = write_archives(table(spark, tables_dir, "pages"), work_dir(spark, "web-archive"))
    return read_archives(archives, payloads=False).drop("payload")


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 phrases of each language that are most telling, from all texts."""
    return collocations(table(spark, tables_dir, "documents"))


def mined_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives of every hundredth vector, with every seventh label moved on by one."""
    vectors = whole_vectors(table(spark, tables_dir, "embeddings"))
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives(vectors.withColumn("label", moved), F.col("vec_id") % 100 == 0)
