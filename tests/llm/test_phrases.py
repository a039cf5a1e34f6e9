"""Collocations against plain counting, over small invented texts with odd rows."""

import re
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from wearlytics.llm import phrases
from wearlytics.llm.word_index import WordIndex

RNG = np.random.default_rng(3)
VOCABULARY = ["The", "river", "über", "Ün", "ice", "cream", "new", "york", "a b", "x\x1cy"]


def text(n):
    words = RNG.choice(VOCABULARY, n, p=[.3, .2, .1, .05, .05, .05, .1, .05, .05, .05])
    return "".join(w + RNG.choice([" ", "  ", "\t", ", ", ".\n", "\r\n"], p=[.7, .1, .05, .05, .05, .05]) for w in words)


def expected(docs, min_count, cover, top):
    """The definition, counted phrase by phrase."""
    counts, totals = Counter(), Counter()
    for lang, body in docs:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), body or "")
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", lowered):
            words = re.findall("[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            counts.update((lang or "und", *words[i:i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    frequent = {p: n for p, n in counts.items() if len(p) > 2 and n >= min_count}
    rows = {}
    for p, a in frequent.items():
        inside = any(q[0] == p[0] and len(q) > len(p) and 100 * b >= cover * a
                     and any(q[i:i + len(p) - 1] == p[1:] for i in range(1, len(q))) for q, b in frequent.items())
        if not inside:
            cuts = [(1000 * a * totals[p[0]] // (counts[p[:k]] * counts[(p[0], *p[k:])]), k) for k in range(2, len(p))]
            score, k = min(cuts)
            rows.setdefault(p[0], []).append((-score, -a, " ".join(p[1:]).encode(), counts[p[:k]], counts[(p[0], *p[k:])]))
    return sorted((lang, i + 1, r[2].decode(), -r[1], r[3], r[4], totals[lang], -r[0])
                  for lang, found in rows.items() for i, r in enumerate(sorted(found)[:top]))


@pytest.mark.parametrize("min_count,cover,top", [(3, 100, 2000), (8, 60, 10)])
def test_equals_plain_counting(spark, monkeypatch, min_count, cover, top):
    docs = [("en", text(400)), ("de", text(300)), (None, text(200)), ("und", text(50)), ("en", None), ("en", ""), ("fr", " . "),
            ("en", "ice cream " * 60), ("en", "ice cream " * 60), ("en", text(3000))]
    monkeypatch.setattr(phrases, "SHARD_BYTES", 2000)
    frame = spark.createDataFrame([(*d, 1, "k") for d in docs], "lang string, text string, n int, phrase string")
    got = [tuple(r) for r in phrases.collocations(frame.repartition(3), min_count, cover, top).collect()]
    want = expected(docs, min_count, cover, top)
    assert want and sorted(got) == want


def test_no_texts(spark):
    assert phrases.collocations(spark.createDataFrame([], "lang string, text string")).collect() == []


def test_scores_are_exact_beyond_64_bits(spark):
    a, n, left, right = 3_000_000_000_001, 700_000_000_000_003, 4_000_000_000_037, 5_000_000_000_011
    got = spark.range(1).select(phrases.score(*[F.lit(v).cast("long") for v in (a, n, left, right)])).first()[0]
    assert got == 1000 * a * n // (left * right)


@pytest.mark.parametrize("size", [0, 1, 7, 2000])
def test_index_lists_every_phrase_once(size):
    words = RNG.integers(0, 4, size)
    want = Counter(tuple(words[i:i + k].tolist()) for k in range(1, 6) for i in range(size - k + 1))
    got = [(tuple(w), n) for found, counts in WordIndex(words, 5).phrases() for w, n in zip(found.tolist(), counts.tolist())]
    assert len(dict(got)) == len(got) and dict(got) == {w: n for w, n in want.items() if 0 not in w}


@pytest.mark.parametrize("size", [0, 1, 7, 2000])
def test_index_lists_one_window_for_each_word(size):
    words = RNG.integers(0, 4, size).tolist()
    want = Counter(tuple(words[i:(words + [0]).index(0, i)][:5]) for i in range(size) if words[i])
    got = [(tuple(w), n) for found, counts in WordIndex(np.array(words, dtype=np.int64), 5).windows() for w, n in zip(found.tolist(), counts.tolist())]
    assert len(dict(got)) == len(got) and dict(got) == want


@pytest.mark.parametrize("distinct", [0, 5000, 40_000, 3_000_000])
def test_packed_windows_sort_like_their_words(distinct):
    packing, windows = phrases.Packing(distinct), RNG.integers(0, distinct + 1, (500, 5))
    windows[:250, :2] = distinct
    rows = pd.DataFrame(packing.packed(windows)).sort_values(packing.columns)
    assert packing.unpacked(rows).tolist() == sorted(windows.tolist())


def test_no_pass_lists_more_rows_than_words(spark, monkeypatch):
    """Also where nearly every pair of words is frequent."""
    bodies = [("en", " ".join(f"w{i}" for i in RNG.integers(0, 12, 500))) for _ in range(16)]
    frame, listed = spark.createDataFrame(bodies, "lang string, text string").coalesce(1), []
    run = type(frame).mapInPandas

    def counted(*args):
        found = run(*args)
        listed.append(found.count())
        return found

    monkeypatch.setattr(type(frame), "mapInPandas", counted)
    assert phrases.collocations(frame, 15).count() > 0
    assert max(listed) <= 16 * 500
