"""Quality rules on repetition: how much of a text lies in repeated lines and word runs.

Words are hashed once; rolling hashes then give every n-gram of a length in
one numpy pass, and repeated hashes mark the words they cover.  Each text is
judged alone, so the work is a single pass without a shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

SYMBOLS = re.compile(r"[#*$%&|<>]")
# Largest share of a text's word characters that repeated n-grams of a length may cover.
MAX_COVERED = {5: 0.30, 6: 0.28, 7: 0.26, 8: 0.24, 9: 0.22, 10: 0.20}
# Largest share of a text's word characters on lines that repeat an earlier line.
MAX_LINE_COVERED = 0.30
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
RESULT = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
          "line_covered double, ngram_covered array<double>, base_failed boolean, kept boolean")


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that sums and products of them rarely collide."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return (values ^ (values >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)


def in_repeats(grams: np.ndarray, n: int, n_words: int) -> np.ndarray:
    """Which words lie in an n-gram found twice or more, the first one included.

    ``grams`` holds the hash of the n-gram starting at each word.
    """
    order = np.argsort(grams, kind="stable")
    ranked = grams[order]
    same = ranked[1:] == ranked[:-1]
    repeated = np.zeros(len(grams), dtype=bool)
    repeated[order[1:][same]] = True
    repeated[order[:-1][same]] = True
    starts = np.flatnonzero(repeated)
    edges = np.zeros(n_words + 1, dtype=np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + n, -1)
    return np.cumsum(edges[:-1]) > 0


def n_chars(words: list[bytes]) -> int:
    return len(b"".join(words).decode("utf-8", "surrogatepass"))


def measure(text: str | None) -> tuple:
    """The figures and verdicts of one text, in the order of ``RESULT``."""
    text = text or ""
    words = text.encode("utf-8", "surrogatepass").split()
    n_words = len(words)
    seen: set[bytes] = set()
    n_dup_lines = dup_line_chars = 0
    for line in text.split("\n"):
        raw = line.encode("utf-8", "surrogatepass")
        if raw.strip():
            if raw in seen:
                n_dup_lines += 1
                dup_line_chars += n_chars(raw.split())
            seen.add(raw)
    n_symbols = len(SYMBOLS.findall(text))
    ids: dict[bytes, int] = {}
    word_ids = np.fromiter((ids.setdefault(w, len(ids)) for w in words), dtype=np.uint64, count=n_words)
    sizes = np.fromiter(map(len, words), dtype=np.int64, count=n_words)
    word_chars = n_chars(words)
    if word_chars < sizes.sum():  # count characters, not bytes
        sizes = np.fromiter((len(w.decode("utf-8", "surrogatepass")) for w in words), dtype=np.int64, count=n_words)
    hashes = mixed(word_ids + np.uint64(1))
    rolling, covered, n_repeat_words = hashes.copy(), [], 0
    for n in range(2, max(MAX_COVERED) + 1):
        rolling = rolling[:-1] * MULTIPLIER + hashes[n - 1:] if n <= n_words else rolling[:0]
        if n == 3 or n in MAX_COVERED:
            inside = in_repeats(rolling, n, n_words) if len(rolling) > 1 else np.zeros(n_words, dtype=bool)
            if n == 3:
                n_repeat_words = int(inside.sum())
            else:
                covered.append(float(sizes[inside].sum() / word_chars) if n_words else 0.0)
    line_covered = dup_line_chars / word_chars if n_words else 0.0
    base_failed = n_words < 50 or 100 * n_repeat_words > 50 * n_words
    repetitive = line_covered > MAX_LINE_COVERED or any(c > m for c, m in zip(covered, MAX_COVERED.values()))
    return (n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, line_covered, covered, base_failed,
            not base_failed and not repetitive)


def _measured(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    names = [part.split()[0] for part in RESULT.split(", ")]
    for batch in texts:
        yield pd.DataFrame([measure(t) for t in batch], columns=names)


def repetition(text: Column) -> Column:
    """A struct of repetition figures and verdicts for a text column.

    ``base_failed``: under 50 words, or over half of the words lie in repeated
    runs of three.  ``kept``: passed that, and no longer run length and no
    repeated line covers more than its share.  Null, empty and blank texts
    have no words and fail.
    """
    return F.pandas_udf(_measured, RESULT)(text)
