"""Find credentials in text: fixed patterns, then strings too random to be words.

Candidate strings are runs of characters that keys are made of.  A window
slides over each candidate and keeps the count of every character, so the
Shannon entropy of each window follows from the one before.  The bar depends
on the characters the window uses.  Strings that are random for an innocent
reason are on an allow list.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A | re.I)
ASSIGN_WORDS = re.compile(r"passw|secret|token|api", re.A | re.I)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_-]{20,}={0,2}")
KINDS = ("assign", "access", "hex", "entropy")

WINDOW = 20
# Bits per character from which a window of 20 looks random, by the characters it uses.
MIN_ENTROPY = {"hex": 3.0, "one case": 3.6, "both cases": 3.8}
WORD = "(?:[A-Z]?[a-z]+|[A-Z]+)"  # letters in one case, or with a capital in front; other mixtures may be keys
ALLOWED = [
    re.compile(r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}"),  # a UUID
    re.compile(rf"[/_-]?{WORD}([/_-]{WORD})*[/_-]?"),  # words, paths and names without digits
    re.compile(r"[0-9/_=+-]+"),  # numbers, dates and rulers
    re.compile(rf"{WORD}[0-9]{{1,4}}"),  # a word with a number behind it
]
HEX_DIGITS = frozenset("0123456789abcdefABCDEF")


def char_class(chars) -> str:
    """The class of a window by the distinct characters in it."""
    if all(c in HEX_DIGITS for c in chars):
        return "hex"
    return "both cases" if any(c.islower() for c in chars) and any(c.isupper() for c in chars) else "one case"


def random_spans(candidate: str, window: int = WINDOW) -> list[tuple[int, int]]:
    """Merged (start, end) of the windows whose entropy reaches their bar."""
    counts = Counter(candidate[:window])
    total = sum(n * math.log2(n) for n in counts.values())
    out: list[tuple[int, int]] = []
    for end in range(window, len(candidate) + 1):
        if end > window:
            for char, step in ((candidate[end - 1], 1), (candidate[end - 1 - window], -1)):
                n = counts[char]
                total += (n + step) * math.log2(n + step) if n + step else 0.0
                total -= n * math.log2(n) if n else 0.0
                counts[char] = n + step
                if not counts[char]:
                    del counts[char]
        if math.log2(window) - total / window >= MIN_ENTROPY[char_class(counts)]:
            start = end - window
            if out and start <= out[-1][1]:
                out[-1] = (out[-1][0], end)
            else:
                out.append((start, end))
    return out


def scan(text: str | None) -> list[tuple[str, int, int]]:
    """All (kind, start, end) of a text, by start and then kind."""
    if not text:
        return []
    spans = []
    if ASSIGN_WORDS.search(text):
        spans = [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    spans += [("access", *m.span()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 20]
    spans += [("hex", *m.span()) for m in HEX.finditer(text)]
    for m in CANDIDATE.finditer(text):
        if not any(a.fullmatch(m[0]) for a in ALLOWED):
            spans += [("entropy", m.start() + a, m.start() + b) for a, b in random_spans(m[0])]
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def _scanned(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for batch in texts:
        yield pd.Series([[{"kind": k, "start": a, "end": b} for k, a, b in scan(t)] for t in batch], dtype=object)


def secrets(text: Column) -> Column:
    """The secrets of a text column as an array of (kind, start, end).

    Positions count code points and ``end`` is exclusive.  Kinds: ``assign``
    (a named credential), ``access`` (a cloud access key id), ``hex`` (a long
    run of hex digits) and ``entropy`` (a random-looking string, which may
    overlap the others).  Null and empty texts give an empty array.
    """
    return F.pandas_udf(_scanned, "array<struct<kind:string,start:int,end:int>>")(text)
