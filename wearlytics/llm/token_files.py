"""Token-id files: tokenised documents in id order, with compact boundaries.

The format is a Parquet table, so Spark's committer writes it to any storage
and replaces the output of lost executors.  Each row is one block of
consecutive documents:

* ``shard``, ``block``: the position in document order; ``shard`` is the task
  that wrote the block and follows the order of ids across tasks;
* ``tokens_before``: tokens of the shard's earlier blocks;
* ``doc_ids``: the documents' ids, ascending;
* ``ends``: where each document ends in ``ids``, Elias-Fano encoded;
* ``ids``: all token ids in a row, little-endian, ``id_bytes`` bytes each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wearlytics.llm import elias_fano
from wearlytics.llm.tokens import encoder, text_batches

BLOCK_TOKENS = 1 << 20
BLOCKS = ("shard int, block int, tokens_before long, n_tokens long, id_bytes int, "
          "doc_ids array<long>, ends binary, ids binary")


def _block(shard: int, block: int, before: int, doc_ids: list, ids: list[bytes]) -> pd.DataFrame:
    tokens = np.frombuffer(b"".join(ids), dtype="<u4")
    ends = elias_fano.encode(np.cumsum([len(i) // 4 for i in ids]))
    id_bytes = 2 if tokens.max(initial=0) < 1 << 16 else 4
    return pd.DataFrame({"shard": [shard], "block": [block], "tokens_before": [before], "n_tokens": [len(tokens)],
                         "id_bytes": [id_bytes], "doc_ids": [doc_ids], "ends": [ends],
                         "ids": [tokens.astype(f"<u{id_bytes}").tobytes()]})


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int = 0) -> None:
    """Tokenise every whole text and write the files to ``path``.

    ``end_id`` follows each document, so a null or empty text has one token.
    Documents are in ascending order of id; rows without an id come first, and
    rows that share an id are ordered by text.
    """
    def blocks(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shard, block, before, size = TaskContext.get().partitionId(), 0, 0, 0
        end = np.array([end_id], dtype="<u4").tobytes()
        doc_ids, ids = [], []
        for frame in text_batches(frames):
            for doc_id, found in zip(frame["doc_id"], encoder(tokenizer_path).encode(list(frame["text"]))):
                doc_ids.append(None if pd.isna(doc_id) else int(doc_id))
                ids.append(found + end)
                size += len(found) // 4 + 1
                if size >= BLOCK_TOKENS:
                    yield _block(shard, block, before, doc_ids, ids)
                    block, before, size, doc_ids, ids = block + 1, before + size, 0, [], []
        if ids:
            yield _block(shard, block, before, doc_ids, ids)

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id") \
        .sortWithinPartitions("doc_id", "text")
    ordered.mapInPandas(blocks, BLOCKS).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents of token files as (doc_id, start, n_tokens, ids).

    ``start`` counts the tokens of all documents before; ``ids`` are
    little-endian unsigned 32-bit integers.
    """
    blocks = spark.read.schema(BLOCKS).parquet(path)
    # One row for each writing task, whatever the number of documents.
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = blocks.groupBy("shard").agg(F.sum("n_tokens").alias("n")) \
        .select("shard", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("shard_start"))

    def documents(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for b in frame.itertuples():
                ends = elias_fano.EliasFano(b.ends).all()
                starts = np.concatenate([[0], ends[:-1]])
                ids = np.frombuffer(b.ids, dtype=f"<u{b.id_bytes}").astype("<u4").tobytes()
                first = b.shard_start + b.tokens_before
                for at in range(0, len(ends), 500):
                    part = slice(at, at + 500)
                    yield pd.DataFrame({
                        "doc_id": pd.array([None if pd.isna(d) else int(d) for d in b.doc_ids[part]], dtype="Int64"),
                        "start": first + starts[part], "n_tokens": ends[part] - starts[part],
                        "ids": [ids[4 * s:4 * e] for s, e in zip(starts[part], ends[part])]})

    return blocks.join(F.broadcast(shards), "shard").mapInPandas(documents, "doc_id long, start long, n_tokens long, ids binary")


def read_document(block, doc_id: int) -> np.ndarray | None:
    """One document's ids from a block row, by two selects on its boundaries."""
    if doc_id not in block.doc_ids:
        return None
    i = list(block.doc_ids).index(doc_id)
    ends = elias_fano.EliasFano(bytes(block.ends))
    start = ends.select(i - 1) if i else 0
    return np.frombuffer(block.ids, dtype=f"<u{block.id_bytes}")[start:ends.select(i)]
