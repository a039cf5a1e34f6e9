"""Pack token sequences into fixed windows with hardly any padding.

Documents are cut at multiples of the window size; what is left over is
packed by minimum bin slack.  A window's filling is a multiset of piece
lengths, found by dynamic programming over subset sums held in the bits of
one integer, and traced back to how many pieces of each length it takes.  The
same filling is used for as many windows as the stock of pieces allows.  The
plan depends only on how many pieces have each length, so its size is bounded
by the window size, whatever the number of documents.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearlytics.llm.common import gapless
from wearlytics.llm.tokens import encoder, text_batches

WINDOW_TOKENS = 2048


def fullest(stock: dict[int, int], capacity: int) -> dict[int, int]:
    """How many pieces of each length fill ``capacity`` with the least slack.

    The longest length in stock is always used, so that long pieces do not
    pile up at the end.
    """
    longest = max(stock)
    room = capacity - longest
    left = {n: c - (n == longest) for n, c in sorted(stock.items(), reverse=True)}
    mask = (1 << (room + 1)) - 1
    reached, steps = 1, []
    for length, count in left.items():
        unit = 1
        count = min(count, room // length)
        while count and not reached >> room & 1:
            take = min(unit, count)  # counts in powers of two: any number up to count is a sum of some
            steps.append((reached, length, take))
            reached |= reached << length * take & mask
            count, unit = count - take, unit * 2
        if reached >> room & 1:
            break
    total = reached.bit_length() - 1
    used = Counter({longest: 1})
    for before, length, take in reversed(steps):
        if not before >> total & 1:
            used[length] += take
            total -= length * take
    return dict(used)


def plan(stock: dict[int, int], capacity: int = WINDOW_TOKENS) -> list[tuple[int, int, int, int, int, int]]:
    """Rows (length, first, count, per_window, window, offset).

    Pieces of ``length`` numbered ``first`` to ``first + count - 1`` go to
    windows from ``window`` on, ``per_window`` in each, in a row from ``offset``.
    """
    stock = {n: c for n, c in stock.items() if c}
    taken, rows, window = Counter(), [], 0
    while stock:
        used = fullest(stock, capacity)
        times = min(stock[n] // k for n, k in used.items())
        offset = 0
        for length, per_window in sorted(used.items(), reverse=True):
            rows.append((length, taken[length], times * per_window, per_window, window, offset))
            taken[length] += times * per_window
            stock[length] -= times * per_window
            offset += length * per_window
            if not stock[length]:
                del stock[length]
        window += times
    return rows


def token_pieces(docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int = WINDOW_TOKENS) -> DataFrame:
    """Tokenise whole texts and cut them: (doc_id, start, length, ids, doc_tokens).

    ``end_id`` follows each document, so null and empty texts give one token.
    ``ids`` are little-endian unsigned 32-bit integers.
    """
    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        end = np.array([end_id], dtype="<u4").tobytes()
        for frame in text_batches(frames):
            rows = []
            for doc_id, ids in zip(frame["doc_id"], encoder(tokenizer_path).encode(list(frame["text"]))):
                ids += end
                n = len(ids) // 4
                doc_id = None if pd.isna(doc_id) else int(doc_id)
                rows += [(doc_id, at, min(capacity, n - at), ids[4 * at:4 * (at + capacity)], n) for at in range(0, n, capacity)]
            out = pd.DataFrame(rows, columns=["doc_id", "start", "length", "ids", "doc_tokens"])
            yield out.astype({"doc_id": "Int64"})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(
        cut, "doc_id long, start long, length long, ids binary, doc_tokens long")


def pack(pieces: DataFrame, order: list[str], capacity: int = WINDOW_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` of 1 to ``capacity``.

    ``order`` names columns that tell the pieces of one length apart; pieces
    that are equal in them may trade places.  Sequences are numbered from 0
    and filled from offset 0 without gaps.  ``pieces`` is read several times:
    pass a stored table.
    """
    stock = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # at most capacity rows
    steps = pieces.sparkSession.createDataFrame(
        plan(stock, capacity), "length long, first long, n long, per_window long, window long, at long")
    numbered = gapless(pieces, ["length"], order, "number")
    # Few rows for each length, so each piece meets few steps.
    by_length = steps.groupBy("length").agg(F.sort_array(F.collect_list(F.struct("first", "n", "per_window", "window", "at"))).alias("steps"))
    step = F.filter("steps", lambda s: (F.col("number") >= s["first"]) & (F.col("number") < s["first"] + s["n"]))[0]
    placed = numbered.join(F.broadcast(by_length), "length").withColumn("step", step)
    index = F.col("number") - F.col("step.first")
    return placed.select(
        *pieces.columns,
        (F.col("step.window") + F.floor(index / F.col("step.per_window"))).cast("long").alias("sequence_id"),
        (F.col("step.at") + index % F.col("step.per_window") * F.col("length")).cast("long").alias("offset"),
    )
