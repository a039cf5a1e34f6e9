"""Find documents whose sets of word n-grams are nearly equal, and group them.

Two sets link when their Jaccard similarity reaches a percentage.  The join is
exact and runs in three steps:

1. Candidates.  Linked sets of similar sizes differ in few n-grams.  Cut both
   by the same hash into more parts than that, and at least one part is equal.  Sets that share a part's signature become candidates; documents
   that only share a popular passage do not.
2. Verification.  Each group of candidates is joined in a prefix tree: sets are
   written in one global order, common n-grams first, so that similar sets
   share a path and the overlaps along it.  A subtree is left out when even its
   longest remaining path cannot reach the similarity.
3. Links are joined to connected components.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wearlytics.llm.common import stored
from wearlytics.llm.components import components
from wearlytics.llm.repetition import MULTIPLIER, mixed
from wearlytics.llm.tokens import remembered, text_batches
from wearlytics.operators.joins import lookup

# Candidate groups above this many sets are joined part by part, every part with every other.
MAX_GROUP = 4000
# Times a set is cut at most; in the last, empty parts count like others (needed by some sets in a million).
CUTS = 5


class WordHashes(dict):
    """64-bit hashes of words, remembered."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 500_000:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


def ngrams(text: str | None, n: int) -> np.ndarray:
    """Distinct hashes of a text's word n-grams, sorted.

    A-Z are lower-cased and words are separated by ASCII white space.  A text
    with fewer than n words has one n-gram, all its words; one without words
    has none.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    hashes = np.fromiter(map(remembered("word hashes", WordHashes).__getitem__, words), dtype=np.uint64, count=len(words))
    if not words:
        return hashes
    if len(words) < n:
        return np.array([xxhash.xxh3_64_intdigest(b" ".join(words))], dtype=np.uint64)
    rolling = hashes
    for k in range(1, n):
        rolling = rolling[:-1] * MULTIPLIER + hashes[k:]
    return np.unique(mixed(rolling))


@lru_cache
def size_ranges(percent: int) -> np.ndarray:
    """First sizes of ranges such that linked sets lie in one range or in two neighbours."""
    starts = [1]
    while starts[-1] < 1 << 40:
        starts.append(starts[-1] * 100 // percent + 1)
    return np.array(starts)


def signatures(grams: np.ndarray, percent: int) -> np.ndarray:
    """Hashes of the set's parts; two linked sets that are not equal share at least one.

    A set cut into more parts than the n-grams by which it can differ from a
    linked one has some ``equal`` parts with it.  Parts of one n-gram or none
    are equal in many unrelated sets too, so they get no hash.  A set with so
    many of them that they could be all its equal parts is cut again by another
    hash, as is every set that it could miss.
    """
    starts = size_ranges(percent)
    own = int(np.searchsorted(starts, len(grams), side="right"))
    out = []
    for size_range in (own, own + 1) if len(grams) else ():
        largest = int(starts[size_range]) - 1
        most = 2 * largest * (100 - percent) // (100 + percent)
        differ = (len(grams) + min(largest, len(grams) * 100 // percent)) * (100 - percent) // (100 + percent)
        for cut in range(CUTS if most else 0):
            n_parts = most + (1 + most // 4) * max(cut, 1)
            hashes = mixed(grams + np.uint64(cut))
            part = ((hashes >> np.uint64(20)) % np.uint64(n_parts)).astype(np.int64)
            sums = np.zeros(n_parts, dtype=np.uint64)
            np.add.at(sums, part, hashes)
            names = np.arange(n_parts, dtype=np.uint64) + np.uint64((cut << 48) + (size_range << 32))
            telling = np.bincount(part, minlength=n_parts) >= (2 if cut == 0 else 1)
            equal = n_parts - differ
            done = n_parts - telling.sum() < equal
            if not done and cut == CUTS - 1:
                telling[:] = True
            out.append(mixed(sums + mixed(names))[telling])
            if done:
                break
    return np.concatenate(out).view(np.int64) if out else np.zeros(0, dtype=np.int64)


def set_key(grams: np.ndarray) -> int | None:
    """A signed 64-bit hash that stands for the whole set; None for an empty one."""
    return xxhash.xxh3_64_intdigest(grams.tobytes()) - (1 << 63) if len(grams) else None


def tree_links(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Enough links between sets (by position) to connect all that are connected."""
    m = len(sets)
    sizes = np.array([len(s) for s in sets], dtype=np.int64)
    grams, inverse, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rank = np.empty(len(grams), dtype=np.int64)
    rank[np.argsort(-counts, kind="stable")] = np.arange(len(grams))
    ranks, owner = rank[inverse], np.repeat(np.arange(m), sizes)
    shared = ranks < int((counts > 1).sum())  # an n-gram of one set alone overlaps with nothing
    ranks, owner = ranks[shared], owner[shared]
    by_rank = np.argsort(ranks, kind="stable")
    holders, first = owner[by_rank], np.concatenate([[0], np.cumsum(np.sort(counts)[::-1])])
    in_path = np.lexsort((ranks, owner))
    paths = np.split(ranks[in_path], np.cumsum(np.bincount(owner, minlength=m))[:-1])

    order = sorted(range(m), key=lambda i: paths[i].astype(">u4").tobytes())
    paths = [paths[i] for i in order]
    lengths = np.array([len(p) for p in paths])
    ordered_sizes = sizes[order]
    common = np.zeros(m, dtype=np.int64)  # length of the path shared with the set before
    for i in range(1, m):
        k = min(lengths[i - 1], lengths[i])
        differ = np.flatnonzero(paths[i - 1][:k] != paths[i][:k])
        common[i] = differ[0] if len(differ) else k

    group = np.arange(m)
    links = []
    stack = [(0, m, 0, np.zeros(m, dtype=np.int64))]
    while stack:
        lo, hi, depth, overlap = stack.pop()
        # Sets that can still reach the similarity with some set below this node.
        most = overlap + (lengths[lo:hi].max() - depth)
        near = group[(100 + percent) * most >= percent * (sizes + ordered_sizes[lo:hi].min())]
        if not len(near) or (near[0] == near).all():
            continue
        end = int(lengths[lo]) if hi - lo == 1 else int(common[lo + 1:hi].min())
        step = paths[lo][depth:end]
        if len(step):
            spans = first[step + 1] - first[step]
            at = np.repeat(first[step] - np.concatenate([[0], np.cumsum(spans)[:-1]]), spans) + np.arange(spans.sum())
            overlap = overlap + np.bincount(holders[at], minlength=m)
        if hi - lo == 1:
            own = order[lo]
            for other in np.flatnonzero((100 + percent) * overlap >= percent * (sizes + sizes[own])):
                if group[other] != group[own]:
                    links.append((own, int(other)))
                    group[group == group[other]] = group[own]
            continue
        cuts = [lo, *(lo + 1 + np.flatnonzero(common[lo + 1:hi] == end)).tolist(), hi]
        stack += [(a, b, end, overlap) for a, b in zip(cuts, cuts[1:])]
    return links


def near_duplicates(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """Return (doc_id, n_shingles, component_id) for every input row.

    Documents link when their sets of n-word shingles are ``percent`` alike.

    ``component_id`` is the smallest id that links lead to.  Texts without
    words link with nothing.  Rows without an id have no component and link
    nothing.  Rows that share an id are compared one by one, and the id joins
    what each of them links to only through their smallest id.
    """
    def described(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in text_batches(frames):
            sets = [ngrams(t, n) for t in frame["text"]]
            yield pd.DataFrame({"doc_id": frame["doc_id"].astype("Int64"), "n_shingles": [len(s) for s in sets],
                                "node": pd.array([set_key(s) for s in sets], dtype="Int64"),
                                "parts": [signatures(s, percent) for s in sets]})

    def with_sets(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in text_batches(frames):
            sets = [ngrams(t, n) for t in frame["text"]]
            same = [set_key(s) == node for s, node in zip(sets, frame["node"])]  # an id may stand for several texts
            yield frame[["node", "candidates"]].assign(grams=[s.tobytes() for s in sets])[same]

    def joined(frame: pd.DataFrame) -> pd.DataFrame:
        links = tree_links([np.frombuffer(g, dtype=np.uint64) for g in frame["grams"]], percent)
        nodes = frame["node"].to_numpy()
        return pd.DataFrame({"a": [nodes[i] for i, _ in links], "b": [nodes[j] for _, j in links]}, dtype="int64")

    docs = docs.select(F.col("doc_id").cast("long"), "text")
    all_rows = stored(docs.mapInPandas(described, "doc_id long, n_shingles long, node long, parts array<long>"), "n-gram-parts")
    usable = all_rows.where("doc_id is not null and node is not null")

    # One shuffle of the signatures gives every set its link to the smallest set with the same part.
    parts = usable.select("node", F.explode("parts").alias("part"))
    met = parts.withColumn("least", F.min("node").over(Window.partitionBy("part"))).where("node <> least")
    near = components(met.select(F.col("node").alias("a"), F.col("least").alias("b")))

    chosen = stored(usable.join(near, "node").groupBy("node").agg(F.min("doc_id").alias("doc_id"), F.first("component").alias("candidates")), "candidates")
    sets = docs.join(lookup(chosen), "doc_id").mapInPandas(with_sets, "node long, candidates long, grams binary")
    sizes = near.groupBy(F.col("component").alias("candidates")).agg(F.ceil(F.count("*") / MAX_GROUP).cast("int").alias("n_parts"))
    own = F.pmod(F.xxhash64("node"), F.col("n_parts")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("n_parts") - 1))
    blocks = (sets.join(sizes, "candidates").withColumn("own", own).withColumn("other", other)
              .withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other")))
    links = blocks.groupBy("candidates", "low", "high").applyInPandas(joined, "a long, b long")

    linked = components(links)
    placed = all_rows.select("doc_id", "n_shingles", "node").join(linked, "node", "left") \
        .withColumn("component", F.coalesce("component", "node"))
    least = placed.where("doc_id is not null").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return placed.join(least, "component", "left").select(
        "doc_id", "n_shingles", F.when(F.col("node").isNull(), F.col("doc_id"))
        .when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"))
