"""Hard negatives: vectors of another label that are nearly as close to an anchor as its positives.

The vectors are dealt to shards by their id, and every task builds a tree over
one shard (``range_tree``).  The anchors come to each shard in blocks, first to
find their positives and then, with the score windows that these set, to find
the negatives.  Shards return their best few for each anchor; Spark merges them.
Shards and blocks have a fixed size, so no task grows with the data.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wearlytics.llm.common import stored
from wearlytics.llm.range_tree import RangeTree

SHARD_ROWS = 40_000
BLOCK_ROWS = 10_000
FOUND = "anchor_id long, positive_id long, positive_score long, found_id long, score long"


def whole_vectors(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """(vec_id, label, vector) with components ``floor(scale * x)``.

    Rows without an id, label or vector, and rows with a missing or infinite
    component, are left out.  Of rows that share an id, the one with the
    smallest label and vector stays.  Shorter vectors count as if filled with zeros.
    """
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(F.lit(float(scale)) * x.cast("double")))
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(usable, F.lit(False)))
    kept = rows.groupBy("vec_id").agg(F.min(F.struct("label", whole.alias("vector"))).alias("r"))
    return kept.select(F.col("vec_id").cast("long"), F.col("r.label").cast("long").alias("label"), "r.vector")


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(vectors), width), dtype=np.int64)
    for row, vector in zip(out, vectors):
        row[:len(vector)] = vector
    return out


def _best(rows: DataFrame, queries: DataFrame, n_shards: int, n_blocks: int, k: int, same_label: bool) -> DataFrame:
    """The ``k`` best rows of each query over all shards, with its ``place`` from 1.

    ``queries`` has the columns anchor_id, anchor_label, anchor (its
    vector), positive_id, positive_score, low and high.
    """
    def search(shard: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        if shard.empty or asked.empty:
            return pd.DataFrame({c.split()[0]: pd.Series(dtype="int64") for c in FOUND.split(", ")})
        width = max(shard["vector"].map(len).max(), asked["anchor"].map(len).max())
        tree = RangeTree(shard["vec_id"].to_numpy(), shard["label"].to_numpy(), _matrix(shard["vector"], width))
        query, found, score = tree.best(_matrix(asked["anchor"], width), asked["anchor_label"].to_numpy(), asked["anchor_id"].to_numpy(),
                                        asked["low"].to_numpy(), asked["high"].to_numpy(), k, same_label)
        about = asked.iloc[query][["anchor_id", "positive_id", "positive_score"]]
        return about.assign(found_id=found, score=score)

    def every(n: int, name: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias(name)

    shards = rows.select("*", F.pmod(F.xxhash64("vec_id"), F.lit(n_shards)).cast("int").alias("shard"), every(n_blocks, "block"))
    blocks = queries.withColumn("block", F.pmod(F.xxhash64("anchor_id"), F.lit(n_blocks)).cast("int")).select("*", every(n_shards, "shard"))
    found = shards.groupBy("shard", "block").cogroup(blocks.groupBy("shard", "block")).applyInPandas(search, FOUND)
    best = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "found_id")
    return found.withColumn("place", F.row_number().over(best)).where(F.col("place") <= k)


def hard_negatives(vectors: DataFrame, is_anchor: Column, n_positives: int = 5, n_negatives: int = 10,
                   low_percent: int = 30, high_percent: int = 90) -> DataFrame:
    """The ``n_negatives`` best-scoring negatives of every anchor and positive.

    ``vectors`` has the columns of ``whole_vectors``.  An anchor's positives are
    the ``n_positives`` other rows of its label with the highest inner product.
    A negative has another label and from ``low_percent`` to ``high_percent`` of
    the positive's score.  Ties go to the smaller id.  Columns: anchor_id,
    positive_id, rank, negative_id, positive_score, negative_score.  Where an
    anchor has no positive, or a positive no negative, there is no row.
    """
    rows = stored(vectors.select("vec_id", "label", "vector"), "vectors")
    anchors = rows.where(is_anchor).select(F.col("vec_id").alias("anchor_id"), F.col("label").alias("anchor_label"), F.col("vector").alias("anchor"))
    n_shards, n_blocks = max(1, -(-rows.count() // SHARD_ROWS)), max(1, -(-anchors.count() // BLOCK_ROWS))

    unset, any_score = F.lit(0).cast("long"), np.iinfo(np.int64)
    asked = anchors.select("*", unset.alias("positive_id"), unset.alias("positive_score"),
                           F.lit(int(any_score.min)).alias("low"), F.lit(int(any_score.max)).alias("high"))
    positives = _best(rows, asked, n_shards, n_blocks, n_positives, same_label=True)

    # Whole scores inside the window; decimals, as the products may pass 64 bits.
    share = F.col("score").cast("decimal(20,0)")
    windows = positives.select("anchor_id", F.col("found_id").alias("positive_id"), F.col("score").alias("positive_score"),
                               F.ceil(share * low_percent / 100).cast("long").alias("low"), F.floor(share * high_percent / 100).cast("long").alias("high"))
    asked = stored(anchors.join(windows, "anchor_id"), "windows")
    negatives = _best(rows, asked, n_shards, n_blocks, n_negatives, same_label=False)
    return negatives.select("anchor_id", "positive_id", F.col("place").alias("rank"), F.col("found_id").alias("negative_id"),
                            "positive_score", F.col("score").alias("negative_score"))
