"""Encode whole texts with a public tokenizer file, fast on repeated words."""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd

ODD_SPACE = re.compile(r" (?=\s|\Z)")
WORD_START = re.compile(r"(?= \S)")
STOPS = ".,;:!?"
MARK = " |"  # a word with one id of its own
# What byte-level tokenizers never join: Latin words, digits, signs (each with the space before it) and single line ends.
PARTS = re.compile(r" ?[A-Za-zÀ-ÖØ-öø-ɏ]+| ?[0-9]+| ?[!-&(-/:-@\[-`{-~]+|\n(?=\S)")
PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
# How these tokenizers spell bytes: printable ones as they are, the others as characters from 256.
SPELLING = dict(zip([b for b in range(256) if b not in PRINTABLE], range(256, 512)))
FOREIGN = re.compile(r"[^\x00-\x7f]+")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file, by default in the folder TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def spelled(text: str) -> str:
    """How byte-level tokenizers spell a text of visible characters, spaces and line ends."""
    foreign = FOREIGN.sub(lambda found: found[0].encode().decode("latin-1").translate(SPELLING), text)
    return foreign.replace(" ", chr(SPELLING[32])).replace("\n", chr(SPELLING[10]))


class TextEncoder:
    """Token ids of whole texts as little-endian unsigned 32-bit bytes.

    The tokenizers served here never join characters across the start of a
    word, that is before a space that a visible character follows.  A text's
    ids are therefore its pieces' ids in a row, and each distinct piece is
    encoded once while it stays in the cache.  Nor do they join a letter with
    a stop behind it, so a word is the same with and without one.  Where a
    tokenizer parts texts as ``PARTS`` does, its model gets new parts directly.
    Special-token strings in a text are ordinary text.  Null is taken as an
    empty text.
    """

    def __init__(self, path: str, cache_size: int = 1_500_000):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.model = self.tokenizer.model
        self.mark_id, = self.tokenizer.encode(MARK, add_special_tokens=False).ids
        self.stops = {stop: self._ids(stop) for stop in STOPS}
        normalizer = self.tokenizer.normalizer
        self.folds = normalizer is not None and normalizer.normalize_str("A\nB") == "a b"  # capitals and line ends make no difference
        splitter, added = self.tokenizer.pre_tokenizer, self.tokenizer.get_added_tokens_decoder().values()
        self.direct = normalizer is None and splitter is not None and all(token.special for token in added) \
            and [p for p, _ in splitter.pre_tokenize_str("Ab cÉ12 3.\nD")] == ["Ab", spelled(" cÉ"), "12", "Ġ3", ".", "Ċ", "D"]
        self.cache: dict[str, bytes] = {}
        self.cache_size = cache_size

    def _ids(self, piece: str) -> bytes:
        return np.array(self.tokenizer.encode(piece, add_special_tokens=False).ids, dtype="<u4").tobytes()

    def _learn(self, pieces: set[str]) -> None:
        parted = {}
        if self.direct:
            parted = {p: parts for p in pieces if sum(map(len, parts := PARTS.findall(p))) == len(p)}
        parts = {part for found in parted.values() for part in found}
        if len(self.cache) + len(parts) + 2 * len(pieces) > self.cache_size:
            self.cache.clear()
        new = [part for part in parts if part not in self.cache]
        if new:
            self._encode_parts(new)
        for piece, found in parted.items():
            if len(found) != 1:
                self.cache[piece] = b"".join([self.cache[part] for part in found])
        if len(parted) < len(pieces):
            self._learn_others(pieces.difference(parted))

    def _encode_parts(self, parts: list[str]) -> None:
        found = [[token.id for token in self.model.tokenize(part)] for part in spelled("\t".join(parts)).split("\t")]
        data, at = np.array([i for ids in found for i in ids], dtype="<u4").tobytes(), 0
        for part, ids in zip(parts, found):
            self.cache[part] = data[at:at + 4 * len(ids)]
            at += 4 * len(ids)

    def _learn_others(self, pieces: set[str]) -> None:
        stopped = [p for p in pieces if p[-1:] in self.stops and "a" <= p[-2:-1].lower() <= "z"]
        self._encode_new(pieces.difference(stopped) | {p[:-1] for p in stopped if p[:-1] not in self.cache})
        for piece in stopped:
            self.cache[piece] = self.cache[piece[:-1]] + self.stops[piece[-1]]

    def _encode_new(self, pieces: set[str]) -> None:
        words = [p for p in pieces if p[:1] == " " and "|" not in p]
        if words:  # encoded together, with a word between them that none of them holds
            ids = np.array(self.tokenizer.encode_batch_fast([MARK.join(words)], add_special_tokens=False)[0].ids, dtype="<u4")
            data, at = ids.tobytes(), 0
            for word, end in zip(words, [*(4 * np.flatnonzero(ids == self.mark_id)).tolist(), len(data)]):
                self.cache[word] = data[at:end]
                at = end + 4
        for piece in pieces if len(words) < len(pieces) else []:
            if piece[:1] != " " or "|" in piece:
                self.cache[piece] = self._ids(piece)

    def encode(self, texts: list[str | None]) -> Iterator[bytes]:
        for text in texts:
            if not text:
                yield b""
                continue
            if self.folds and text.isascii():
                text = text.lower().replace("\n", " ")
            if ODD_SPACE.search(text) or "\0" in text:
                pieces = WORD_START.split(text)
            else:
                pieces = text.replace(" ", "\0 ").split("\0")
            found = list(map(self.cache.get, pieces))
            if None in found:
                self._learn({p for p, ids in zip(pieces, found) if ids is None})
                found = [self.cache[p] if ids is None else ids for p, ids in zip(pieces, found)]
            yield b"".join(found)


MEMORY: dict = {}


def forget() -> None:
    """Free what this worker process keeps from earlier tasks."""
    MEMORY.clear()


def remembered(what: tuple | str, make: Callable):
    """Something that this worker process keeps for the tasks that follow.

    It keeps one thing at a time: Spark reuses its processes for all stages of
    a long job, and their caches would add up.
    """
    if what not in MEMORY:
        forget()
        MEMORY[what] = make()
    return MEMORY[what]


def encoder(path: str) -> TextEncoder:
    """This process's encoder for a tokenizer file; tasks that follow reuse it."""
    return remembered(("encoder", path), lambda: TextEncoder(path))


def text_batches(frames: Iterator[pd.DataFrame], rows: int = 500) -> Iterator[pd.DataFrame]:
    """Cut incoming frames into smaller ones, so that results stay small in memory."""
    for frame in frames:
        for at in range(0, len(frame), rows):
            yield frame.iloc[at:at + rows]
