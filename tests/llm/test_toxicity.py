"""The string-kernel classifier, on texts made up for these tests."""

import itertools
import random

import numpy as np
from pyspark.sql import functions as F

from wearlytics.llm import toxicity

WORDS = "river stone cloud tree of the winter light door you are a waste space go home green lamp on in".split()
INSULTS = ["idiot", "moron", "waste of space"]


def sentence(rng, *insults):
    words = [rng.choice(WORDS) + rng.choice(["", "", ",", "."]) for _ in range(40)]
    for insult in insults:
        words.insert(rng.randrange(40), insult)
    return " ".join(words)


def plain_kernel(a, b):
    """The kernel by its definition, over all triples of positions."""
    def vector(text):
        chars, out = "".join(f"^{w}" for w in text.split()), {}
        for i, j, k in itertools.combinations(range(len(chars)), 3):
            if k - i < toxicity.SPAN:
                key = chars[i] + chars[j] + chars[k]
                out[key] = out.get(key, 0) + toxicity.DECAY ** (k - i + 1)
        size = sum(toxicity.DECAY ** (2 * (k - i + 1)) for i, j, k in itertools.combinations(range(len(chars)), 3) if k - i < toxicity.SPAN)
        return out, size ** 0.5
    (x, x_size), (y, y_size) = vector(a), vector(b)
    return sum(x[key] * y.get(key, 0) for key in x) / (x_size * y_size)


def test_kernel_equals_its_definition():
    windows = ["idiot", "an idiot", "waste of space", "tea", "river"]
    found = toxicity.kernel_columns(windows, windows)
    assert np.allclose(found, [[plain_kernel(a, b) for b in windows] for a in windows], rtol=1e-5)


def test_long_texts_are_judged_in_full(monkeypatch):
    weights, bias = toxicity.train_windows(INSULTS, [*WORDS, "of the", "space of", "a waste"])
    model = toxicity.ToxicityModel(weights, bias, np.zeros(4))
    text = sentence(random.Random(1), "waste of space") * 30 + " idiot"
    whole = model.judge(text)
    for size in (1, 7, 100):
        monkeypatch.setattr(toxicity, "CHUNK_WORDS", size)
        window, *numbers = model.judge(text)
        assert window == whole[0] and np.allclose(numbers, whole[1:])


def test_finds_disguised_insults_and_phrases_of_harmless_words(spark):
    rng = random.Random(5)
    rows = [(i, sentence(rng, *rng.choices(INSULTS, k=3)) if i % 4 == 0 else sentence(rng)) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = docs.select("doc_id", (F.col("doc_id") % 4 == 0).cast("int").alias("toxic"))
    odd = [(1, None), (None, 1), (8, 0), (8, 1), (None, None), (9_999, 1)]
    model = toxicity.train(docs, labels.union(spark.createDataFrame(odd, "doc_id long, toxic int")))
    bad = [sentence(rng, *[i] * 2) for i in ("idiot", "i d i o t", "i.d.i.o.t", "idiiot", "mor0on", "waste of space", "waste  of\nspace!")]
    good = [sentence(rng) for _ in range(20)] + [None, "", " \n ", "...", "river", "space of waste"]
    texts = spark.createDataFrame([(n, t) for n, t in enumerate(bad + good)], "n int, text string")
    scores = [r["score"] for r in texts.select("n", toxicity.toxicity(F.col("text"), model).alias("score")).orderBy("n").collect()]
    assert min(scores[:len(bad)]) > 0.5 > max(scores[len(bad):])


def test_without_both_labels_all_texts_score_alike(spark):
    docs = spark.createDataFrame([(1, "some text"), (2, None)], "doc_id long, text string")
    for rows in ([], [(1, 0), (2, 0)]):
        model = toxicity.train(docs, spark.createDataFrame(rows, "doc_id long, toxic int"))
        scores = {r[0] for r in docs.select(toxicity.toxicity(F.col("text"), model)).collect()}
        assert len(scores) == 1 and 0 <= scores.pop() <= 0.5
