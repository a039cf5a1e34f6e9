"""Phrases whose words occur together far more often than apart, by language.

The texts are read twice.  The first pass counts the words.  A phrase is never
more frequent than its words, so words that are too rare end a phrase.

In the second pass every task indexes its texts shard by shard (``word_index``)
and lists one window for each place: the words from there on, five at most.
Spark sorts the windows of all texts.  Every phrase then is the beginning of
neighbouring windows, and is counted there.  However many phrases are frequent,
no more windows are listed than there are words.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wearlytics.llm.common import UPPER, stored
from wearlytics.llm.word_index import WordIndex
from wearlytics.operators.joins import lookup

MAX_WORDS = 5
SHARD_BYTES = 1 << 24
INDEX_BYTES = 1 << 22  # an index takes some 50 times the memory of its texts
BOUNDS_WORDS = 2_000_000  # about so many words decide how the sorting is dealt out
# Characters that end a piece of text; phrases do not reach across them.
ENDS = b".,;:!?\n\x0b\x0c\r"
# Lower-cases A-Z and makes every end a full stop.
PLAIN = bytes.maketrans(UPPER.encode() + ENDS, UPPER.lower().encode() + b"." * len(ENDS))
PHRASES = "lang string, phrase string, n_words int, n long"


class Packing:
    """Windows of words with numbers up to ``distinct`` as few longs that sort in the same order."""

    def __init__(self, distinct: int):
        self.bits = max(1, distinct.bit_length())
        self.in_long = min(MAX_WORDS, 63 // self.bits)
        self.columns = [f"words_{i}" for i in range(-(-MAX_WORDS // self.in_long))]

    def _place(self, i: int) -> tuple[str, int]:
        """Column and lowest bit of a window's word i."""
        return self.columns[i // self.in_long], self.bits * (self.in_long - 1 - i % self.in_long)

    def packed(self, windows: np.ndarray) -> dict[str, np.ndarray]:
        columns = {c: np.zeros(len(windows), dtype=np.int64) for c in self.columns}
        for i in range(windows.shape[1]):
            column, bit = self._place(i)
            columns[column] |= windows[:, i] << bit
        return columns

    def unpacked(self, frame: pd.DataFrame) -> np.ndarray:
        """The rows of word numbers, filled up with 0."""
        places = [self._place(i) for i in range(MAX_WORDS)]
        return np.column_stack([(frame[column].to_numpy() >> bit) & ((1 << self.bits) - 1) for column, bit in places])


class Vocabulary:
    """The words of all languages, numbered from 1; those of one language follow each other."""

    def __init__(self, words: DataFrame):
        found = words.select("lang", F.col("phrase").cast("binary").alias("phrase")).toArrow().sort_by("lang")
        self.words = pa.concat_arrays([pa.array([], pa.binary()), *found["phrase"].chunks])
        sizes = found.group_by("lang").aggregate([([], "count_all")]).sort_by("lang")
        self.langs = sizes["lang"].to_pylist()
        self.starts = np.cumsum([0, *sizes["count_all"].to_pylist()])

    def numbers(self, lang: str, words: list[bytes]) -> np.ndarray:
        """The number of each word; 0 for others."""
        if lang not in self.langs:
            return np.zeros(len(words), dtype=np.int64)
        start, end = self.starts[self.langs.index(lang):][:2].tolist()
        at = pc.index_in(pa.array(words, pa.binary()), self.words.slice(start, end - start))
        return pc.fill_null(pc.add(at.cast(pa.int64()), start + 1), 0).to_numpy()

    def named(self, phrases: np.ndarray, n: np.ndarray) -> pd.DataFrame:
        """Phrases of one length, in words."""
        langs = [self.langs[i] for i in np.searchsorted(self.starts, phrases[:, 0]) - 1]
        words = [self.words.take(pa.array(column - 1)).to_pylist() for column in phrases.T]
        names = [b" ".join(phrase).decode("utf-8", "surrogatepass") for phrase in zip(*words)]
        return pd.DataFrame({"lang": langs, "phrase": names, "n_words": phrases.shape[1], "n": n})


class Shard:
    """Some texts of one language as word ids; 0 is the end of a piece."""

    def __init__(self, lang: str, texts: list[bytes]):
        known: dict[bytes, int] = defaultdict(lambda: len(known))
        tokens = b".".join([b"", *texts]).replace(b".", b" . ").split()  # begins with an end, which gets id 0
        self.lang, self.ids = lang, np.fromiter(map(known.__getitem__, tokens), dtype=np.int64, count=len(tokens))
        self.names = list(known)

    def counts(self) -> pd.DataFrame:
        """Each word with its count, and a row without phrase for all of them."""
        n = np.bincount(self.ids)[1:]
        names = [w.decode("utf-8", "surrogatepass") for w in self.names[1:]]
        return pd.DataFrame({"lang": self.lang, "phrase": [None, *names], "n_words": [0] + [1] * len(n), "n": np.concatenate([[n.sum()], n])})

    def windows(self, words: Vocabulary, packing: Packing) -> Iterator[pd.DataFrame]:
        """For each place the known words from there on, if two or more; equal windows once, with their count."""
        ids = words.numbers(self.lang, self.names)[self.ids]
        ids = ids[(ids > 0) | (np.concatenate([[0], ids[:-1]]) > 0)]  # one end after each run of words
        for found, n in WordIndex(ids, MAX_WORDS).windows():
            if found.shape[1] > 1:
                yield pd.DataFrame({**packing.packed(found), "n": n})


def _by_shard(texts: DataFrame, schema: str, max_bytes: int, listed: Callable[[Shard], Iterator[pd.DataFrame]]) -> DataFrame:
    """One pass over (lang, text): what ``listed`` finds in each shard."""
    def shards(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pending, size = defaultdict(list), 0
        for frame in frames:
            for lang, text in zip(frame["lang"], frame["text"]):
                data = text.encode("utf-8", "surrogatepass").translate(PLAIN)
                pending[lang].append(data)
                size += len(data)
                if size >= max_bytes:
                    for found in pending.items():
                        yield from listed(Shard(*found))
                    pending, size = defaultdict(list), 0
        for found in pending.items():
            yield from listed(Shard(*found))

    return texts.mapInPandas(shards, schema)


def _beginnings(windows: np.ndarray, n: np.ndarray, min_count: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(phrases, counts) of the phrases that sorted windows begin with, by length, if frequent.

    The first and the last phrase of each length may go on in other windows, so they are given with any count.
    """
    changed = np.ones(len(windows), dtype=bool)
    changed[1:] = windows[1:, 0] != windows[:-1, 0]
    for length in range(2, MAX_WORDS + 1):
        changed[1:] |= windows[1:, length - 1] != windows[:-1, length - 1]
        starts = np.flatnonzero(changed)
        counts = np.add.reduceat(n, starts)
        wanted = counts >= min_count
        wanted[[0, -1]] = True
        wanted &= windows[starts, length - 1] > 0
        yield windows[starts[wanted], :length], counts[wanted]


def frequent_phrases(texts: DataFrame, words: DataFrame, min_count: int) -> DataFrame:
    """(lang, phrase, n_words, n) of all phrases of two to five known words that occur ``min_count`` times.

    ``words`` are the known words in the same columns, and the number of all words in rows with ``n_words`` 0.
    """
    spark, vocabulary = texts.sparkSession, Vocabulary(words.where("n_words = 1"))
    packing, shared = Packing(len(vocabulary.words)), spark.sparkContext.broadcast(vocabulary)
    first = packing.columns[0]

    def windows(some: DataFrame, bounds: list[float]) -> DataFrame:
        def listed(shard: Shard) -> Iterator[pd.DataFrame]:
            for found in shard.windows(shared.value, packing):
                yield found.assign(part=np.searchsorted(bounds, found[first].to_numpy().astype(float), side="right"))

        return _by_shard(some, ", ".join(f"{c} long" for c in [*packing.columns, "n", "part"]), INDEX_BYTES, listed)

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                for found, n in _beginnings(packing.unpacked(frame), frame["n"].to_numpy(), min_count):
                    if len(found):
                        yield shared.value.named(found, n)

    # Sorting with orderBy would list all windows twice, first to find where to part them.  Some texts tell that
    # well enough; a bad guess makes parts uneven and changes no count.
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    total = words.where("n_words = 0").agg(F.sum("n")).first()[0] or 1
    some = windows(texts.sample(min(1.0, BOUNDS_WORDS / total), seed=1), [])
    bounds = some.approxQuantile(first, [i / parts for i in range(1, parts)], 0.1 / parts)
    return windows(texts, bounds).repartitionById(parts, F.col("part").cast("int")).sortWithinPartitions(*packing.columns) \
        .mapInPandas(count, PHRASES).groupBy("lang", "phrase", "n_words").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def _first(phrase: str, n: F.Column) -> F.Column:
    """The first n words of a phrase; the last ones with a negative n."""
    return F.call_function("substring_index", F.col(phrase), F.lit(" "), n.cast("int"))


def score(a: F.Column, n: F.Column, left: F.Column, right: F.Column) -> F.Column:
    """1000 times how much more often the parts meet than by chance, rounded down; exact beyond 64 bits."""
    whole = [c.cast("decimal(19,0)") for c in (a, n, left, right)]
    return F.call_function("div", whole[0] * whole[1].cast("decimal(15,0)") * F.lit(1000).cast("decimal(4,0)"), whole[2] * whole[3].cast("decimal(18,0)"))


def collocations(docs: DataFrame, min_count: int = 100, cover_percent: int = 100, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of two to five words of each language in (lang, text) rows.

    Columns: lang, rank, phrase, a (its count), l and r (those of the two parts
    where it comes apart most easily), n (words of the language), score (1000 *
    a * n / (l * r)).  A phrase that lies in a longer one with at least
    ``cover_percent`` of its count is left out.  A-Z count as lower case; punctuation and
    line ends part phrases.  Repeated rows count each time.  A missing language
    is ``und``; missing texts have no words.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").where("text is not null")
    words = _by_shard(texts, PHRASES, SHARD_BYTES, lambda shard: [shard.counts()]).groupBy("lang", "phrase", "n_words").agg(F.sum("n").alias("n"))
    words = stored(words.where((F.col("n") >= min_count) | (F.col("n_words") == 0)), "words")
    longer = stored(frequent_phrases(texts, words, min_count), "phrases")
    counts = words.unionByName(longer)

    # Each phrase of k words covers its first and its last k - 1; longer phrases need no look, as counts only fall.
    n_words = F.col("n_words")
    inner = F.explode(F.array(_first("phrase", n_words - 1), _first("phrase", 1 - n_words))).alias("phrase")
    covers = longer.where("n_words > 2").select("lang", inner, "n").groupBy("lang", "phrase").agg(F.max("n").alias("longest"))
    found = counts.where("n_words > 1").withColumnRenamed("n", "a").join(covers, ["lang", "phrase"], "left") \
        .where(F.col("longest").isNull() | (100 * F.col("longest") < cover_percent * F.col("a")))

    parts = counts.where("n_words between 1 and 4")
    cut = found.select("lang", "phrase", "a", "n_words", F.explode(F.sequence(F.lit(1), n_words - 1)).alias("cut")) \
        .withColumns({"left": _first("phrase", F.col("cut")), "right": _first("phrase", F.col("cut") - n_words)})
    for side, count in (("left", "l"), ("right", "r")):
        cut = cut.join(lookup(parts.select("lang", F.col("phrase").alias(side), F.col("n").alias(count))), ["lang", side])
    totals = words.where("n_words = 0").select("lang", "n")
    scored = cut.join(lookup(totals), "lang").withColumn("score", score(F.col("a"), F.col("n"), F.col("l"), F.col("r")))
    lowest = scored.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "cut", "l", "r")).alias("at"))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return lowest.select("lang", "phrase", "a", "at.l", "at.r", "n", "at.score").withColumn("rank", F.row_number().over(best).cast("long")) \
        .where(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
