"""Turn raw documents into packed training sequences.

Stages run in order.  Each takes the documents that the one before kept, and
its result is written as a table in the shared folder before the next reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearlytics.llm.common import stored, table
from wearlytics.llm.decontaminate import contamination
from wearlytics.llm.line_dedup import drop_repeated_lines
from wearlytics.llm.ngram_join import near_duplicates
from wearlytics.llm.packing import pack, token_pieces
from wearlytics.llm.tokens import tokenizer_file
from wearlytics.llm.toxicity import toxicity, train


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that are more likely clean than toxic."""
    model = train(docs, table(spark, tables_dir, "labels"))
    return docs.where(toxicity(F.col("text"), model) < 0.5)


def drop_common_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, without the lines that others repeat; ``n_chars`` follows the text."""
    kept = drop_repeated_lines(docs).select("row.*")
    return kept.withColumn("n_chars", F.char_length("text").cast("long")) if "n_chars" in docs.columns else kept


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates."""
    copies = near_duplicates(docs).where("doc_id <> component_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_leaked(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    leaked = contamination(docs, table(spark, tables_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(leaked, "doc_id", "left_anti").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The token ids of each piece of each document, and where it lies in sequences of 2048 tokens."""
    pieces = token_pieces(docs, tokenizer_file("word_bpe_49k.json"), end_id=1)
    return pack(stored(pieces, "pieces"), ["doc_id", "start", "ids"])


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_common_lines),
    ("n-gram join", drop_near_duplicates),
    ("decontamination", drop_leaked),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table."""
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
