"""Toxicity of texts by a subsequence string kernel.

The kernel compares short windows of text by the three-letter subsequences
they share, also with gaps and across white space, each weighing less the
longer its span.  A misspelt, stretched or spaced-out insult therefore stays
close to the plain one.  A support vector machine is trained on windows of one
to ``WORDS`` words from labelled texts, in the Nystroem space of a fixed number
of landmark windows, so it also learns insults made of harmless words.  A text
is judged by its worst window and by how many of its words begin a bad one; a
logistic curve fitted on labelled texts turns that into a probability.

All landmarks fold into one weight per subsequence, so scoring a text is a
pass over its characters in numpy, whatever the number of landmarks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wearlytics.llm.common import stored
from wearlytics.llm.tokens import forget
from wearlytics.operators.joins import lookup

# Labelled texts to learn from, at most, and windows of either kind that the machine is trained on.
MAX_TEXTS = 20_000
MAX_WINDOWS = 3_000
ROUNDS = 3  # of training, each with the windows that the one before got wrong
WORDS = 3  # in a window, at most
EDGES = ".,;:!?\"'()*$%&#|"
MIN_EXCESS = 5  # standard errors by which a window must favour toxic texts
N_LANDMARKS = 300
STRANGE_SHARE = 0.15  # weight of a toxic window that was given a strange character
DECAY = 0.8  # a subsequence counts this much less for every character it spans
SPAN = 6  # characters that a subsequence may span
CODES = 64
SKIPPED = 255
SPAN_WEIGHTS = {b: DECAY ** (b + 1) for b in range(2, SPAN)}
# Squared weight of all subsequences that start with so many characters left in the window.
START_WEIGHT = np.cumsum([0, 0, 0, *[(b - 1) * w * w for b, w in SPAN_WEIGHTS.items()]])
CHUNK_WORDS = 50_000  # of a long text that are scored at once


@cache
def code_table() -> np.ndarray:
    """Codes of the first 65,536 characters: white space 0, letters and digits 1 to 63, others ``SKIPPED``."""
    out = np.full(1 << 16, SKIPPED, dtype=np.uint8)
    for point in range(len(out)):
        char = chr(point)
        if char.isspace():
            out[point] = 0
        elif char.isalnum():
            small = ord(char.lower()[0])
            out[point] = small - 96 if 97 <= small <= 122 else 27 + small % (CODES - 27)
    return out


@dataclass
class Letters:
    """The letters and digits of a text, each word after a 0.

    ``places`` has the position in the text that follows each one's own,
    ``starts`` the index of each word's 0.  Three or more single letters in a
    row are one word.
    """

    codes: np.ndarray
    places: np.ndarray
    starts: np.ndarray

    @classmethod
    def of(cls, text: str) -> Letters:
        points = np.frombuffer(f" {text}".encode("utf-32-le", "surrogatepass"), dtype="<u4")
        codes = code_table()[np.minimum(points, (1 << 16) - 1)]
        places = np.flatnonzero(codes != SKIPPED)
        codes = codes[places]
        named = (codes != 0) | np.append(codes[1:] != 0, False)  # white space that no word follows goes
        codes, places = codes[named], places[named]
        starts = np.flatnonzero(codes == 0)
        single = np.diff(starts, append=len(codes)) == 2
        near = np.pad(single, (2, 1))
        joined = single & near[1:-2] & (near[:-3] | near[3:])
        if joined.any():
            codes, places = np.delete(codes, starts[joined]), np.delete(places, starts[joined])
            starts = np.flatnonzero(codes == 0)
        return cls(codes.astype(np.int32), places, starts)


def subsequences(codes: np.ndarray) -> Iterator[tuple[int, float, np.ndarray]]:
    """(span, weight, subsequence number at each first position) for every shape of subsequence."""
    for b, weight in SPAN_WEIGHTS.items():
        n = max(len(codes) - b, 0)
        outer = codes[:n] * (CODES * CODES) + codes[b:]
        for a in range(1, b):
            yield b, weight, outer + codes[a:a + n] * CODES


def window_scores(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The normalised kernel expansion of each window; 0 for those without a subsequence."""
    by_span = {b: np.zeros(len(codes) + 1) for b in SPAN_WEIGHTS}
    for b, weight, numbers in subsequences(codes):
        by_span[b][1:len(numbers) + 1] += weight * weights[numbers]
    totals = np.zeros(ends.shape)
    for b, sums in by_span.items():
        np.cumsum(sums, out=sums)
        totals += sums[np.maximum(ends - b, starts)] - sums[starts]
    return totals / window_norms(np.maximum(ends - starts, 3))


def window_norms(lengths: np.ndarray) -> np.ndarray:
    """The size of a window's subsequence vector, which depends on its length only."""
    top = len(START_WEIGHT) - 1
    table = np.cumsum(START_WEIGHT)
    inside = np.minimum(lengths, top)
    return np.sqrt(table[inside] + (lengths - inside) * START_WEIGHT[top])


def features(window: str) -> np.ndarray:
    """A window's normalised vector over all subsequences."""
    out = np.zeros(CODES ** 3, dtype=np.float32)
    codes = Letters.of(window).codes
    for _, weight, numbers in subsequences(codes):
        np.add.at(out, numbers, weight)
    return out / window_norms(np.array([max(len(codes), 3)]))[0]


def kernel_columns(windows: list[str], others: list[str]) -> np.ndarray:
    """The kernel of each of ``windows`` with each of ``others``."""
    codes = [Letters.of(w).codes for w in windows]
    ends = np.cumsum([len(c) for c in codes])
    starts = np.concatenate([[0], ends[:-1]])
    return np.column_stack([window_scores(np.concatenate(codes), starts, ends, features(o)) for o in others])


@dataclass
class ToxicityModel:
    """``weights`` has one number for each subsequence, ``curve`` one for each of a text's figures."""

    weights: np.ndarray
    bias: float
    curve: np.ndarray

    def judge(self, text: str | None) -> tuple[str | None, float, float, int]:
        """The worst window, its decision value, the sum of values above 0 (each 1 at most), and the number of words.

        Each word's value is that of the worst window that begins with it.
        """
        letters = Letters.of(text or "")
        n = len(letters.starts)
        if not n:
            return None, self.bias, 0.0, 0
        bounds = np.append(letters.starts, len(letters.codes))
        window, worst, evidence = None, -np.inf, 0.0
        for at in range(0, n, CHUNK_WORDS):
            first = np.arange(at, min(at + CHUNK_WORDS, n))
            last = np.minimum(first[:, None] + np.arange(1, WORDS + 1), n)
            low, high = bounds[at], bounds[last[-1, -1]]
            values = self.bias + window_scores(letters.codes[low:high], bounds[first][:, None] - low, bounds[last] - low, self.weights)
            best = values.max(axis=1)
            evidence += float(np.clip(best, 0, 1).sum())
            top = int(best.argmax())
            if best[top] > worst:
                worst, end = float(best[top]), bounds[last[top, values[top].argmax()]]
                window = text[letters.places[bounds[at + top]]:letters.places[end] - 1 if end < len(letters.places) else None]
        return window, worst, evidence, n


def figures(worst, evidence, n_words) -> np.ndarray:
    """A text's figures as the logistic curve takes them."""
    return np.column_stack([np.minimum(worst, 1.0), np.log1p(evidence), np.log1p(n_words), np.ones(len(worst))])


def logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def train_windows(toxic: list[str], clean: list[str]) -> tuple[np.ndarray, float]:
    """Fit the machine on windows of both kinds: (weight of each subsequence, bias).

    Landmarks are the first windows of each list.  Each toxic window is learnt
    with a strange character in its middle, too.
    """
    half = N_LANDMARKS // 2
    landmarks = toxic[:half] + clean[:half]
    toxic = toxic + [f"{w[:len(w) // 2]}0{w[len(w) // 2:]}" for w in toxic]
    windows = toxic + clean
    labels = np.array([1.0] * len(toxic) + [-1.0] * len(clean))
    importance = np.where(labels > 0, len(windows) / (2 * len(toxic)), len(windows) / (2 * len(clean)))
    importance[len(toxic) // 2:len(toxic)] *= STRANGE_SHARE
    kernel = kernel_columns(windows, landmarks)
    gram = kernel_columns(landmarks, landmarks)
    values, vectors = np.linalg.eigh((gram + gram.T) / 2)
    good = values > 1e-6 * values[-1]
    to_space = vectors[:, good] / np.sqrt(values[good])
    x = np.column_stack([kernel @ to_space, np.ones(len(windows))])
    # Squared hinge loss, minimised by Newton steps over the windows inside the margin.
    w, ridge = np.zeros(x.shape[1]), np.full(x.shape[1], 0.05)
    ridge[-1] = 1e-6
    for _ in range(30):
        inside = labels * (x @ w) < 1
        xi, ci = x[inside], importance[inside]
        new = np.linalg.solve(xi.T @ (ci[:, None] * xi) + np.diag(ridge), xi.T @ (ci * labels[inside]))
        if np.allclose(new, w, atol=1e-9):
            break
        w = new
    return sum(features(window) * np.float32(share) for window, share in zip(landmarks, to_space @ w[:-1])), float(w[-1])


def fit_curve(x: np.ndarray, toxic: np.ndarray, penalty: float = 0.1) -> np.ndarray:
    """Logistic regression by Newton steps."""
    w = np.zeros(x.shape[1])
    for _ in range(100):
        p = logistic(x @ w)
        step = np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + penalty * np.eye(len(w)), x.T @ (toxic - p) - penalty * w)
        w += np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-8:
            break
    return w


def windows(texts: DataFrame, shortest: int, longest: int) -> DataFrame:
    """All windows of so many ``words``, each with a hash of the word before it."""
    def at_word(word: Column, i: Column) -> Column:
        sizes = F.sequence(F.lit(shortest), F.least(F.lit(longest), F.size("words") - i))
        return F.when(F.size("words") - i >= shortest, F.transform(sizes, lambda n: F.struct(
            F.array_join(F.slice("words", i + 1, n), " ").alias("window"), F.hash(F.get("words", i - 1)).alias("after"))))
    found = texts.select("toxic", F.explode(F.transform("words", at_word)).alias("found"))
    return found.select("toxic", F.explode("found").alias("found")).select("toxic", "found.*").where("char_length(window) between 3 and 40")


def window_counts(found: DataFrame) -> DataFrame:
    """How often each window is in toxic (``bad``) and clean (``good``) texts.

    It counts once for each word it follows, so that copies of a passage do not make its windows stand out.
    """
    return found.distinct().groupBy("window").agg(F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good"))


def train(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn from the texts of ``docs`` that ``labels`` (doc_id, toxic) marks 1 or 0.

    About ``MAX_TEXTS`` labelled texts are used, chosen by a hash of their id.
    An id with both labels counts as toxic; every row that has the id is learnt.
    Without both labels the model gives every text the share of toxic rows.
    """
    known = labels.where("toxic in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    keep = int(1_000_000 * min(1.0, MAX_TEXTS / max(known.count(), 1)))
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < keep)
    sample = stored(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("toxic", "text"), "labelled-texts")
    n = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    n_toxic, n_clean = n.get(1, 0), n.get(0, 0)
    usual_odds = np.array([0, 0, 0, np.log((n_toxic + 0.5) / (n_clean + 0.5))])
    model = ToxicityModel(np.zeros(CODES ** 3, dtype=np.float32), 0.0, usual_odds)
    if not n_toxic or not n_clean:
        return model

    words = F.filter(F.transform(F.split(F.lower("text"), "[\\x20\\x09-\\x0D]+"), lambda w: F.btrim(w, F.lit(EDGES))), lambda w: w != "")
    texts = stored(sample.select("toxic", words.alias("words")), "labelled-words")
    def excess(bad: Column, good: Column) -> Column:
        """How far a window's rate in toxic texts lies above that in clean ones, in standard errors."""
        share = (bad + good + 1) / (n_toxic + n_clean)
        return (bad / n_toxic - good / n_clean) / F.sqrt(share * (1 / n_toxic + 1 / n_clean))

    # Most phrases are rare: those that would not stand out even if no clean text had them need no count there.
    in_toxic = window_counts(windows(texts.where("toxic = 1"), 2, WORDS)).drop("good")
    repeated = stored(in_toxic.where(excess(F.col("bad"), F.lit(0)) > MIN_EXCESS), "toxic-phrases")
    elsewhere = windows(texts.where("toxic = 0"), 2, WORDS).join(lookup(repeated.select("window")), "window", "left_semi")
    phrases = repeated.join(window_counts(elsewhere).drop("bad"), "window", "left").fillna(0)
    counts = window_counts(windows(texts, 1, 1)).unionByName(phrases)
    counts = stored(counts.withColumn("excess", excess(F.col("bad"), F.col("good"))), "window-counts")
    bad = counts.where((F.col("excess") > MIN_EXCESS) & F.expr("bad > good")).orderBy(F.desc("excess"), "window").limit(MAX_WINDOWS)
    toxic = [r["window"] for r in bad.collect()]
    usual = counts.where("excess < 1.5 and good > 0")
    phrases = windows(texts.where("toxic = 0"), 2, WORDS).select("window").orderBy(F.xxhash64("window")).limit(MAX_WINDOWS)
    some = usual.select("window").orderBy(F.xxhash64("window")).limit(MAX_WINDOWS // 10)
    common = usual.select("window").orderBy(F.desc("good"), "window").limit(MAX_WINDOWS // 2)
    clean = [r["window"] for found in (phrases, some, common) for r in found.collect()]
    clean = [w for w in dict.fromkeys(clean) if w not in toxic]
    for left in range(ROUNDS, 0, -1) if toxic and clean else ():
        model.weights, model.bias = train_windows(toxic, clean)
        found = stored(sample.select("toxic", judged(F.col("text"), model).alias("judged")).select("toxic", "judged.*"), "judged-texts")
        if left > 1:  # learn from the windows that make clean texts look worst
            wrong = found.where("toxic = 0 and window is not null").groupBy("window").count().orderBy(F.desc("count"), "window").limit(MAX_WINDOWS)
            clean += sorted({r["window"].lower().strip(EDGES) for r in wrong.collect()} - set(toxic) - set(clean))
    if toxic and clean:
        seen = found.select("toxic", "worst", "evidence", "n_words").toPandas()
        model.curve = fit_curve(figures(seen["worst"], seen["evidence"], seen["n_words"]), seen["toxic"].to_numpy())
    return model


def judged(text: Column, model: ToxicityModel) -> Column:
    """Each text's worst window, the figures on it, and the probability that the text is toxic."""
    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        forget()
        for batch in batches:
            out = pd.DataFrame([model.judge(t) for t in batch], columns=["window", "worst", "evidence", "n_words"])
            yield out.assign(score=logistic(figures(out["worst"], out["evidence"], out["n_words"]) @ model.curve))
    return F.pandas_udf(judge, "window string, worst double, evidence double, n_words long, score double")(text)


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """The probability, 0 to 1, that each text is toxic.

    Null, empty and blank texts are judged as texts without any word.
    """
    return judged(text, model)["score"]
