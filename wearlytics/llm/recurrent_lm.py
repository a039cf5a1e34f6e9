"""Score texts by a gated recurrent language model trained on the corpus.

Words are predicted one after another by a small gated recurrent network in
numpy.  The output softmax is factored: first the class of the next word,
then the word within its class, so that a token costs two small softmaxes.
The network knows every frequent word of the corpus; all others share one
class, inside which their corpus counts decide.  Probabilities therefore sum to one over
every word of the corpus and one unseen word.

Training is one pass over all training texts: tasks start from common weights,
train on their own texts by truncated backpropagation, and their weights are
averaged.  Scoring carries the network's state from window to window, so that
a document is scored as a whole, whatever its length.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wearlytics.llm.common import stored
from wearlytics.llm.tokens import text_batches

HIDDEN = 24
END, TAIL = 0, 1  # token numbers: the end of a text, and all words without an output
STREAMS, STREAM_TOKENS, STEPS = 1024, 128, 16  # training: texts side by side, and steps of backpropagation
CACHED = 1 << 11  # tokens whose chances are worked out at a time, so that they stay in the processor's cache
SCORED_TOKENS = 1 << 15  # scored at a time, over all texts side by side
RATE = 0.008
WARM_UP_TEXTS = 2000
# A word has an output of its own if it makes up this share of all tokens; so there are at most 65,536.
FREQUENT = 1 / (1 << 16)
PART = 1 << 14  # weights averaged at a time


class Network:
    """Weights of the network, and the numbered words in their classes."""

    def __init__(self, counts: list[int]):
        """``counts``: of the end, of the tail, and of each word, most frequent first."""
        rng = np.random.default_rng(5)
        counts = np.maximum(np.array(counts, dtype=np.float64), 1)
        share = np.cumsum(counts[2:]) / max(counts[2:].sum(), 1)
        n_classes = math.isqrt(len(counts)) + 1  # classes are then as many as the words that a token meets in its own
        self.class_of = np.concatenate([[0, 1], 2 + np.minimum((share * n_classes).astype(np.int64), n_classes - 1)])
        self.class_of = np.unique(self.class_of, return_inverse=True)[1].astype(np.int16)  # short numbers sort faster
        self.first = np.concatenate([[0], np.flatnonzero(np.diff(self.class_of)) + 1, [len(counts)]])
        in_class = np.add.reduceat(counts, self.first[:-1])
        n, k, h = len(counts), len(in_class), HIDDEN

        def small(*shape):
            return (rng.standard_normal(shape) * 0.1).astype(np.float32)

        self.weights = {"inputs": small(n, 3 * h), "state": small(h, 3 * h), "class": small(h, k), "word": small(n, h) * 0.1,
                        "class_bias": np.log(in_class / in_class.sum()).astype(np.float32),
                        "word_bias": np.log(counts / in_class[self.class_of]).astype(np.float32)}

    def run(self, tokens: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, list]:
        """States (steps, texts, hidden) after reading ``tokens`` (steps, texts), and what went on inside.

        Inside, texts are columns: each part of the gates is then one stretch of memory.
        """
        w, h = self.weights, HIDDEN
        state, states, inside = state.T, np.empty((*tokens.shape, h), dtype=np.float32), []
        for t in range(len(tokens)):
            state = state * (tokens[t] != END)  # a new text starts afresh
            inputs, from_state = np.ascontiguousarray(w["inputs"][tokens[t]].T), w["state"].T @ state
            gates = inputs[:2 * h]
            gates += from_state[:2 * h]
            np.exp(np.negative(gates, out=gates), out=gates)
            gates += 1
            np.reciprocal(gates, out=gates)
            keep, reset, new = gates[:h], gates[h:], inputs[2 * h:]
            new += reset * from_state[2 * h:]
            np.tanh(new, out=new)
            inside.append((state, from_state[2 * h:], keep, reset, new))
            state = new + keep * (state - new)
            states[t] = state.T
        return states, inside

    def predict(self, states: np.ndarray, targets: np.ndarray, grads: dict | None = None) -> tuple[np.ndarray, np.ndarray | None]:
        """Log probability of each target after its state; with ``grads``, adds to them and returns the states' gradient."""
        w, classes = self.weights, self.class_of[targets]
        order = np.argsort(classes, kind="stable")
        states, classes, own = states[order], classes[order], (targets - self.first[classes])[order]
        cuts = np.searchsorted(classes, np.arange(len(self.first)))
        score, back = np.empty(len(targets), dtype=np.float32), None if grads is None else np.empty_like(states)
        for start in range(0, len(targets), CACHED):
            at = slice(start, start + CACHED)
            chances, columns = _softmax(w["class"].T @ states[at].T, w["class_bias"]), np.arange(len(states[at]))
            score[at] = np.log(chances[classes[at], columns] + 1e-30)
            if grads is not None:
                chances[classes[at], columns] -= 1
                grads["class"] += (chances @ states[at]).T
                grads["class_bias"] += chances.sum(axis=1)
                back[at] = chances.T @ w["class"].T
        for k, (a, b) in enumerate(zip(self.first, self.first[1:])):
            at = slice(cuts[k], cuts[k + 1])
            if b - a < 2 or cuts[k] == cuts[k + 1]:
                continue
            chances, columns = _softmax(w["word"][a:b] @ states[at].T, w["word_bias"][a:b]), np.arange(cuts[k + 1] - cuts[k])
            score[at] += np.log(chances[own[at], columns] + 1e-30)
            if grads is not None:
                chances[own[at], columns] -= 1
                grads["word"][a:b] += chances @ states[at]
                grads["word_bias"][a:b] += chances.sum(axis=1)
                back[at] += chances.T @ w["word"][a:b]
        place = np.empty_like(order)
        place[order] = np.arange(len(order))
        return score[place], None if back is None else back[place]

    def gradients(self, tokens: np.ndarray, targets: np.ndarray, state: np.ndarray) -> tuple[float, dict, np.ndarray]:
        """Mean log probability of a window, the gradients of its negative, and the last state."""
        w, h = self.weights, HIDDEN
        grads = {name: np.zeros_like(value) for name, value in w.items()}
        states, inside = self.run(tokens, state)
        score, back = self.predict(states.reshape(-1, h), targets.ravel(), grads)
        back = back.reshape(states.shape)
        to_inputs, to_state = np.empty((3 * h, *tokens.shape), dtype=np.float32), np.empty((3 * h, tokens.shape[1]), dtype=np.float32)
        later = np.zeros_like(state.T)
        for t in range(len(tokens) - 1, -1, -1):
            before, candidate, keep, reset, new = inside[t]
            d = back[t].T + later
            d_new = d * (1 - keep) * (1 - new * new)
            to_state[:h] = d * (before - new) * keep * (1 - keep)
            to_state[h:2 * h] = d_new * candidate * reset * (1 - reset)
            to_state[2 * h:] = d_new
            to_inputs[:, t] = to_state
            to_state[2 * h:] *= reset
            grads["state"] += before @ to_state.T
            later = (d * keep + w["state"] @ to_state) * (tokens[t] != END)
        order = np.argsort(tokens.ravel(), kind="stable")
        read = tokens.ravel()[order]
        starts = np.flatnonzero(np.concatenate([[True], read[1:] != read[:-1]]))
        grads["inputs"][read[starts]] = np.array([np.add.reduceat(part[order], starts) for part in to_inputs.reshape(3 * h, -1)]).T
        for value in grads.values():
            value /= tokens.size
        return float(score.mean()), grads, states[-1]

    def train(self, batches: Iterator[np.ndarray]) -> int:
        """Learn from batches of tokens, texts in a row with their ends; returns how many there were.

        A batch is cut into rows of equal length, which are read side by side.
        Tokens that fill no row go to the next batch, or to a last one of a single row.
        """
        mean = {name: np.zeros_like(value) for name, value in self.weights.items()}
        spread = {name: np.zeros_like(value) for name, value in self.weights.items()}
        step = n_tokens = 0
        for tokens, targets in _rows(batches):
            state = np.zeros((tokens.shape[1], HIDDEN), dtype=np.float32)
            n_tokens += targets.size
            for at in range(0, len(tokens), STEPS):
                _, grads, state = self.gradients(tokens[at:at + STEPS], targets[at:at + STEPS], state)
                step += 1
                for name, change in grads.items():  # each gradient becomes the change of its weights, in its place
                    mean[name] *= 0.9
                    mean[name] += 0.1 * change
                    spread[name] *= 0.99
                    change *= change
                    change *= 0.01
                    spread[name] += change
                    np.sqrt(spread[name], out=change)
                    change *= (1 - 0.99 ** step) ** -0.5
                    change += 1e-6
                    np.divide(mean[name], change, out=change)
                    change *= RATE / (1 - 0.9 ** step)
                    self.weights[name] -= change
        return n_tokens

    def log_probability(self, texts: list[np.ndarray]) -> np.ndarray:
        """Natural log probability of whole token lists; the state is carried from window to window."""
        sizes = np.array([len(t) for t in texts])
        order = np.argsort(-sizes, kind="stable")
        sizes, starts = sizes[order], (np.cumsum(sizes) - sizes)[order]
        tokens, total = np.concatenate(texts), np.zeros(len(texts))
        state = np.zeros((len(texts), HIDDEN), dtype=np.float32)
        at = 0
        while at < sizes[0]:
            n = int(np.searchsorted(-sizes, -at))  # texts that reach this window
            steps = at + np.arange(min(max(1, SCORED_TOKENS // n), sizes[0] - at))[:, None]
            places = np.minimum(starts[:n] + steps, len(tokens) - 1)
            inside = steps < sizes[:n]
            targets = tokens[places]
            read = tokens[places - 1] if at else np.vstack([np.full((1, n), END), targets[:-1]])
            states, _ = self.run(np.where(inside, read, TAIL), state[:n])
            state = states[-1]
            score, _ = self.predict(states[inside], targets[inside])
            total[:n] += np.bincount(np.nonzero(inside)[1], weights=score, minlength=n)
            at += len(steps)
        out = np.empty(len(texts))
        out[order] = total
        return out


def _softmax(logits: np.ndarray, bias: np.ndarray) -> np.ndarray:
    """Probabilities down each column of ``logits``, in their place."""
    logits += bias[:, None]
    logits -= logits.max(axis=0)
    np.exp(logits, out=logits)
    logits /= logits.sum(axis=0)
    return logits


def _rows(batches: Iterator[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Every token once as a target, below the token before it: two arrays with a column for each row."""
    left = np.zeros(0, dtype=np.int64)
    before = END
    for batch in chain(batches, [None]):
        tokens = left if batch is None else np.concatenate([left, batch])
        width = 1 if batch is None else max(1, min(STREAMS, len(tokens) // STEPS))
        used = len(tokens) // width * width
        if used:
            read = np.concatenate([[before], tokens[:used - 1]])
            yield read.reshape(width, -1).T, tokens[:used].reshape(width, -1).T
            before = tokens[used - 1]
        left = tokens[used:]


@dataclass
class Vocabulary:
    """The frequent words in order, what each adds to the count score, and the corpus totals."""

    places: dict[bytes, int]
    log_counts: np.ndarray  # log10(count + 1) of each frequent word
    end_log_count: float
    n_rare: int  # how often all other words occur together

    def numbers(self, text: str | None) -> tuple[list[bytes], np.ndarray]:
        """A text's words and their places among the frequent ones, -1 for others."""
        words = (text or "").encode("utf-8", "surrogatepass").lower().split()
        return words, np.fromiter(map(self.places.get, words, repeat(-1)), dtype=np.int64, count=len(words))

    def tokens(self, places: np.ndarray) -> np.ndarray:
        """Network tokens of a text, with its end."""
        return np.append(np.where(places >= 0, places + 2, TAIL), END)


def word_counts(docs: DataFrame) -> DataFrame:
    """(word, n) over all texts: A-Z lower-cased, words between ASCII white space."""
    def counted(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter = Counter()
        for frame in frames:
            for text in frame["text"]:
                if text:
                    counts.update(text.encode("utf-8", "surrogatepass").lower().split())
                if len(counts) > 500_000:
                    yield pd.DataFrame(counts.items(), columns=["word", "n"])
                    counts.clear()
        yield pd.DataFrame(counts.items(), columns=["word", "n"])
    return docs.select("text").mapInPandas(counted, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def frequent_words(counts: DataFrame, n_words: int, n_texts: int) -> tuple[Vocabulary, Network]:
    """The words of ``counts`` that are frequent among all tokens, and an untrained network that knows them all."""
    rows = counts.where(F.col("n") >= (n_words + n_texts) * FREQUENT).collect()
    rows.sort(key=lambda r: (-r["n"], r["word"]))
    own = [r["n"] for r in rows]
    vocabulary = Vocabulary({bytes(r["word"]): i for i, r in enumerate(rows)},
                            np.log10(np.array([*own, 0]) + 1.0), float(np.log10(n_texts + 1)), n_words - sum(own))
    return vocabulary, Network([n_texts, vocabulary.n_rare, *own])


def train_network(docs: DataFrame, network: Network, vocabulary: Vocabulary) -> Network:
    """Train on all texts of ``docs``, task by task, and average the weights."""
    def batches(frames: Iterator[pd.DataFrame]) -> Iterator[np.ndarray]:
        kept, size = [], 0
        for frame in frames:
            for text in frame["text"]:
                kept.append(vocabulary.tokens(vocabulary.numbers(text)[1]))
                size += len(kept[-1])
                if size >= STREAMS * STREAM_TOKENS:
                    yield np.concatenate(kept)
                    kept, size = [], 0
        if kept:
            yield np.concatenate(kept)

    def trained(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        n = network.train(batches(frames))
        if n:
            flat = np.concatenate([value.ravel() for value in network.weights.values()])
            for part, at in enumerate(range(0, len(flat), PART)):
                yield pd.DataFrame({"part": [part], "n": [n], "weights": [flat[at:at + PART].tobytes()]})

    def averaged(frame: pd.DataFrame) -> pd.DataFrame:
        mean = sum(np.frombuffer(w, dtype=np.float32) * (n / frame["n"].sum()) for w, n in zip(frame["weights"], frame["n"]))
        return pd.DataFrame({"part": [frame["part"][0]], "n": [frame["n"].sum()], "weights": [mean.astype(np.float32).tobytes()]})

    schema = "part int, n long, weights binary"
    parts = docs.select("text").mapInPandas(trained, schema).groupBy("part").applyInPandas(averaged, schema).toPandas()
    if len(parts):
        flat, at = np.frombuffer(b"".join(parts.sort_values("part")["weights"]), dtype=np.float32), 0
        for name, value in network.weights.items():
            network.weights[name] = flat[at:at + value.size].reshape(value.shape).copy()
            at += value.size
    return network


def warm_up_texts(training: DataFrame, n_texts: int) -> DataFrame:
    """About ``WARM_UP_TEXTS`` texts in one partition; all tasks look for them."""
    share = min(1.0, WARM_UP_TEXTS / max(n_texts, 1))
    return training.where(F.pmod(F.xxhash64("doc_id", "text"), F.lit(1_000_000)) < int(share * 1_000_000)).repartition(1)


def score_texts(docs: DataFrame, is_training: Column) -> DataFrame:
    """Return (doc_id, n_tokens, n_known, train_tokens, base_score, score) for every input row.

    Rows where ``is_training`` holds are learnt from.  ``score`` is the log10
    probability of the whole text under the network; ``base_score`` is that of
    its word counts with one added to each.  A token is a word or the text's
    end, so null and empty texts have one.  Without training texts every
    token is unseen.
    """
    training = docs.where(is_training).select("doc_id", "text")
    counts = stored(word_counts(training), "word-counts")
    n_texts = training.count()
    n_words, n_distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    train_tokens, distinct = n_words + n_texts, n_distinct + (n_texts > 0)
    vocabulary, network = frequent_words(counts, n_words, n_texts)
    network = train_network(warm_up_texts(training, n_texts), network, vocabulary)
    network = train_network(training, network, vocabulary)

    def scored(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in text_batches(frames, 2_500):
            tokens, rows = [], []
            for text in frame["text"]:
                words, places = vocabulary.numbers(text)
                tokens.append(vocabulary.tokens(places))
                known = places[places >= 0]
                rare = [words[i] for i in np.flatnonzero(places < 0).tolist()]
                rows.append((len(words) + 1, len(known), float(vocabulary.log_counts[known].sum()) + vocabulary.end_log_count, rare))
            out = pd.DataFrame(rows, columns=["n_tokens", "n_frequent", "log_counts", "rare"])
            yield out.assign(doc_id=frame["doc_id"].astype("Int64").to_numpy(), network=network.log_probability(tokens) / np.log(10))

    schema = "n_tokens long, n_frequent long, log_counts double, rare array<binary>, doc_id long, network double"
    texts = stored(docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(scored, schema)
                   .withColumn("row", F.monotonically_increasing_id()), "scored-texts")
    rare = texts.select("row", F.explode("rare").alias("word"))
    found = (rare.join(counts.withColumnRenamed("n", "count").where(F.col("count") < train_tokens * FREQUENT), "word")
             .groupBy("row").agg(F.count("*").alias("n_rare"), F.sum(F.log10(F.col("count") + 1)).alias("rare_log_counts")))
    both = texts.drop("rare").join(found, "row", "left").fillna(0, ["n_rare", "rare_log_counts"])
    n_tail = F.col("n_tokens") - 1 - F.col("n_frequent")
    in_tail = vocabulary.n_rare + n_distinct - len(vocabulary.places) + 1
    return both.select(
        "doc_id", "n_tokens", (F.col("n_frequent") + F.col("n_rare") + int(n_texts > 0)).alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        (F.col("log_counts") + F.col("rare_log_counts") - F.col("n_tokens") * float(np.log10(train_tokens + distinct + 1))).alias("base_score"),
        (F.col("network") + F.col("rare_log_counts") - n_tail * float(np.log10(in_tail))).alias("score"))
