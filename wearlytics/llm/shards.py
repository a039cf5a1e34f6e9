"""Assign documents to shards of nearly equal bytes without splitting groups.

Documents with equal texts form a group that must stay together.  Groups are
balanced by Karmarkar-Karp differencing: every item starts as a partial
partition, and the two partial partitions with the largest spread are merged
again and again, the large parts of one with the small parts of the other.
Groups larger than a set share of all bytes are items of their own; smaller
ones are first gathered into a fixed number of hash buckets.  The number of
items is bounded, so one process can balance any amount of data.
"""

from __future__ import annotations

import heapq

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearlytics.llm.common import gapless, stored

ROW_BYTES = 16


def difference(sizes: list[int], n_parts: int) -> list[int]:
    """The part (0 to n_parts - 1) of each item, by Karmarkar-Karp differencing."""
    if not sizes:
        return []
    # A partial partition: part sums in ascending order, and the items of each part as a linked pair tree.
    heap = []
    for i, size in enumerate(sizes):
        sums = np.zeros(n_parts, dtype=np.int64)
        sums[-1] = size
        heap.append((-int(size), i, sums, [None] * (n_parts - 1) + [i]))
    heapq.heapify(heap)
    tie = len(sizes)
    while len(heap) > 1:
        _, _, sums_a, parts_a = heapq.heappop(heap)
        _, _, sums_b, parts_b = heapq.heappop(heap)
        sums = sums_a + sums_b[::-1]
        parts = [a if b is None else b if a is None else (a, b) for a, b in zip(parts_a, reversed(parts_b))]
        order = np.argsort(sums, kind="stable")
        sums = sums[order]
        heapq.heappush(heap, (-int(sums[-1] - sums[0]), tie, sums, [parts[k] for k in order]))
        tie += 1
    part_of = [0] * len(sizes)
    for part, tree in enumerate(heap[0][3]):
        stack = [] if tree is None else [tree]
        while stack:
            node = stack.pop()
            if isinstance(node, tuple):
                stack.extend(node)
            else:
                part_of[node] = part
    return part_of


def assign_shards(docs: DataFrame, n_shards: int = 40, n_buckets: int = 4096) -> DataFrame:
    """Return (doc_id, size, text_crc32, shard, slot) for every input row.

    ``size`` is the text's UTF-8 bytes plus 16.  ``slot`` numbers a shard's
    rows from 0.  Null and empty texts are one group.  Equal texts always
    share a shard; a group larger than an even share fills its shard alone.
    Rows without an id, or with a repeated one, are assigned like any other.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col("text"), F.lit(""))
    sized = stored(docs.select("doc_id", (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
                               F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("group")), "sized")
    groups = sized.groupBy("group").agg(F.sum("size").alias("bytes"))
    total = sized.agg(F.sum("size")).first()[0] or 0
    bucket = F.pmod("group", F.lit(n_buckets))
    # At most n_buckets groups can each hold more than this share of all bytes.
    is_large = F.col("bytes") * n_buckets > total
    large = groups.where(is_large).select("group", "bytes").collect()
    small = groups.where(~is_large).groupBy(bucket.alias("bucket")).agg(F.sum("bytes").alias("bytes")).collect()
    large.sort(), small.sort()
    part_of = difference([r.bytes for r in large] + [r.bytes for r in small], n_shards)

    own = spark.createDataFrame([(r.group, p) for r, p in zip(large, part_of)], "group long, own_shard int")
    shared = spark.createDataFrame([(r.bucket, p) for r, p in zip(small, part_of[len(large):])], "bucket long, shared_shard int")
    placed = (sized.join(F.broadcast(own), "group", "left").withColumn("bucket", bucket)
              .join(F.broadcast(shared), "bucket", "left")
              .select("doc_id", "size", "text_crc32", F.coalesce("own_shard", "shared_shard").alias("shard")))
    return gapless(placed, ["shard"], ["doc_id", "text_crc32"], "slot")
