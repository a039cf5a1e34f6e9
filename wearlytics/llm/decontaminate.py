"""Find benchmark passages inside documents.

Every short window of words gets a SimHash fingerprint: 64 votes, one from
each bit of its words' hashes.  Document windows lie on a grid, with one more at the end; item windows
start at every word, so a passage that holds an item meets equal windows
whatever its place.  Fingerprints are cut into one more block than the radius
allows bits to differ; two fingerprints within the radius agree on a block, so
an equality join on blocks finds them all.  Each hit places the whole item on
the document, and the words under it are compared exactly, by five-word
shingles weighted by length.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wearlytics.llm.common import stored
from wearlytics.operators.joins import lookup

SHINGLE = 5
RADIUS = 3
# (words in a window, words between document windows, shortest item it serves)
WINDOWS = [(7, 4, 10), (3, 3, SHINGLE)]


def words(text: Column) -> Column:
    """Lower-cased words between ASCII white space; an empty array without any."""
    return F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), "[\\x20\\x09-\\x0D]+"), lambda w: w != "")


def fingerprint(hashes: Column, n: int) -> Column:
    """The SimHash of n word hashes (3 or 7): the majority of each bit.

    Votes are counted sixteen at a time, four bits each, in one long.  With 3
    or 7 votes, the count's top bit says whether they are a majority.
    """
    ones = F.lit(0x1111111111111111)

    def majority(lane: int) -> Column:
        votes = [F.shiftright(F.get(hashes, F.lit(k)), lane).bitwiseAND(ones) for k in range(n)]
        return F.shiftleft(F.shiftright(reduce(lambda a, b: a + b, votes), n.bit_length() - 1).bitwiseAND(ones), lane)
    return reduce(lambda a, b: a.bitwiseOR(b), [majority(lane) for lane in range(4)])


def windows(rows: DataFrame, n: int, step: int) -> DataFrame:
    """Explode ``words`` into windows, the last one at the end: the other columns, ``at`` and ``print``."""
    keys = [c for c in rows.columns if c != "words"]
    hashed = rows.where(F.size("words") >= n).select(*keys, F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"))
    last = F.size("hashes") - n
    starts = F.array_union(F.sequence(F.lit(0), last, F.lit(step)), F.array(last))
    cut = F.transform(starts, lambda s: F.struct(s.alias("at"), F.slice("hashes", s + 1, n).alias("hashes")))
    return hashed.select(*keys, F.explode(cut).alias("w")).select(*keys, "w.at", fingerprint(F.col("w.hashes"), n).alias("print"))


def blocks(prints: DataFrame) -> DataFrame:
    """One row for each block of a fingerprint, with its number in the low bits."""
    width = 64 // (RADIUS + 1)
    cut = [F.shiftrightunsigned("print", k * width).bitwiseAND(F.lit((1 << width) - 1)) * (RADIUS + 1) + k for k in range(RADIUS + 1)]
    return prints.withColumn("block", F.explode(F.array(*cut)))


def shingles(of: Column) -> Column:
    return F.array_distinct(F.transform(F.sequence(F.lit(1), F.size(of) - SHINGLE + 1),
                                        lambda i: F.array_join(F.slice(of, i, SHINGLE), " ")))


def similarity(a: Column, b: Column) -> Column:
    """Weight of the shared shingles over the weight of all; a shingle weighs its characters."""
    def weight(s):
        return F.aggregate(s, F.lit(0), lambda total, x: total + F.char_length(x))
    return weight(F.array_intersect(a, b)) / weight(F.array_union(a, b))


def contamination(docs: DataFrame, items: DataFrame, min_similarity: float = 0.8) -> DataFrame:
    """Return (doc_id, item_id, similarity, word) for each item found in a document.

    ``word`` is where the best match starts, counted from 0.  Items of fewer
    than five words have no shingle and match nothing, as do null and empty
    texts.  Rows without an id are left out.  Repeated rows give one result.
    """
    item_words = stored(items.where("item_id is not null").select("item_id", words(F.col("text")).alias("words")).distinct(), "items")
    texts = docs.where("doc_id is not null").select("doc_id", F.xxhash64("text").alias("version"), "text")
    doc_rows = texts.select("doc_id", "version", words(F.col("text")).alias("words"))
    hits = []
    for n, step, shortest in WINDOWS:
        longest = min([w[2] for w in WINDOWS if w[2] > shortest], default=None)
        served = item_words.where(F.size("words") >= shortest)
        served = served.where(F.size("words") < longest) if longest else served
        if served.isEmpty():
            continue
        item_prints = stored(blocks(windows(served.withColumn("n_words", F.size("words")), n, 1)), "item-prints") \
            .withColumnsRenamed({"at": "item_at", "print": "item_print"})
        near = F.bit_count(F.col("print").bitwiseXOR(F.col("item_print"))) <= RADIUS
        met = blocks(windows(doc_rows, n, step)).join(lookup(item_prints), "block").where(near)
        hits.append(met.select("doc_id", "version", "item_id", (F.col("at") - F.col("item_at")).alias("word")))
    if not hits:
        return doc_rows.select("doc_id").join(item_words.select("item_id"), F.lit(False)) \
            .select("doc_id", "item_id", F.lit(0.0).alias("similarity"), F.lit(0).alias("word"))
    placed = stored(reduce(DataFrame.union, hits).distinct(), "contamination-candidates")

    item_sets = item_words.where(F.size("words") >= SHINGLE).select(
        "item_id", F.size("words").alias("n_words"), shingles(F.col("words")).alias("item_shingles"))
    under = F.slice("words", F.greatest("word", F.lit(0)) + 1, F.col("n_words") + F.least("word", F.lit(0)))
    # Texts take less room in a shuffle than their words, so they are split again behind it, once for all their places.
    places = placed.groupBy("doc_id", "version").agg(F.collect_list(F.struct("item_id", "word")).alias("places"))
    met = texts.join(places, ["doc_id", "version"]).select("doc_id", words(F.col("text")).alias("words"), "places")
    compared = (met.select("doc_id", "words", F.inline("places")).join(lookup(item_sets), "item_id")
                .select("doc_id", "item_id", "word", "item_shingles", under.alias("passage")).where(F.size("passage") >= SHINGLE)
                .select("doc_id", "item_id", "word", similarity(shingles(F.col("passage")), F.col("item_shingles")).alias("similarity")))
    best = F.max(F.struct("similarity", (-F.col("word")).alias("back"))).alias("best")
    return compared.where(F.col("similarity") >= min_similarity).groupBy("doc_id", "item_id").agg(best) \
        .select("doc_id", "item_id", "best.similarity", F.greatest(-F.col("best.back"), F.lit(0)).alias("word"))
