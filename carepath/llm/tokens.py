"""Tokenizing whole texts in Arrow batches.

A tokenizer never looks across certain boundaries, so each text is split there
and every distinct piece is encoded once per worker; a text's ids are its
pieces' ids in a row. That also keeps long texts from being encoded whole.
Pieces not seen before are encoded in batches of near equal bytes. Null and
empty texts have no tokens.

``byte_pieces`` suits byte-level tokenizers that keep white space and begin a
new token where white space begins. ``word_pieces`` suits tokenizers that drop
white space and split letters from punctuation.
"""

from __future__ import annotations

import functools
import os
import re
from collections.abc import Callable, Iterable, Iterator

import numpy as np

BATCH_BYTES = 1 << 18
CACHED_CHARACTERS = 1 << 25

# Python's \s holds these four separators; Unicode's white space doesn't.
_SEPARATORS = "\x1c\x1d\x1e\x1f"
_BYTE_PIECE = re.compile(r"\s*\S+|\s+")


def has_separator(text: str) -> bool:
    return any(s in text for s in _SEPARATORS)


def byte_pieces(text: str) -> list[str]:
    return [text] if has_separator(text) else _BYTE_PIECE.findall(text)


def word_pieces(text: str) -> list[str]:
    """What white space parts, in lower case where the text is plain ASCII.

    A text with "<" keeps its case: special tokens begin with it and are told apart by case.
    """
    return [text] if has_separator(text) else (text.lower() if text.isascii() and "<" not in text else text).split()


def balanced(pieces: Iterable[str], size: int = BATCH_BYTES) -> Iterator[list[str]]:
    """Batches of about ``size`` characters."""
    batch, held = [], 0
    for p in pieces:
        batch.append(p)
        held += len(p) + 16
        if held >= size:
            yield batch
            batch, held = [], 0
    if batch:
        yield batch


class Encoder:
    """Values of texts' pieces, each computed once: ``value`` makes one of an encoding's ids."""

    def __init__(self, path: str, pieces: Callable[[str], list[str]], value: Callable[[list[int]], object]):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark gives each task one core
        from tokenizers import Tokenizer

        self.tokenizer, self.pieces, self.value = Tokenizer.from_file(path), pieces, value
        self.known: dict[str, object] = {}
        self.held = 0  # characters of the known pieces, with a few more for each

    def learn(self, new: Iterable[str]) -> None:
        for batch in balanced(new):
            for piece, encoding in zip(batch, self.tokenizer.encode_batch_fast(batch, add_special_tokens=False)):
                self.known[piece] = self.value(encoding.ids)

    def __call__(self, texts: list[str | None]) -> Iterator[Iterator]:
        """For each text the values of its pieces."""
        split = [self.pieces(t) if t else [] for t in texts]
        if self.held > CACHED_CHARACTERS:
            self.known.clear()
            self.held = 0
        new = set().union(*split).difference(self.known)
        self.held += sum(map(len, new)) + 16 * len(new)
        self.learn(new)
        return (map(self.known.__getitem__, s) for s in split)


class WordEncoder(Encoder):
    """Encodes plain words, and a stop or comma after them, by the tokenizer's model alone.

    The whole pipeline does no more to them than to lower their case.
    """

    def learn(self, new: Iterable[str]) -> None:
        model, rest = self.tokenizer.model, []
        stops = {"": [], **{s: [t.id for t in model.tokenize(s)] for s in ".,"}}
        for piece in new:
            stop = piece[-1] if piece[-1] in stops else ""
            word = piece[:-1] if stop else piece
            if word.isascii() and word.isalpha():
                self.known[piece] = self.value([t.id for t in model.tokenize(word.lower())] + stops[stop])
            else:
                rest.append(piece)
        super().learn(rest)


def id_bytes(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


@functools.cache
def length_encoder(path: str) -> Encoder:
    """A worker's encoder of lengths, for byte-level tokenizers."""
    return Encoder(path, byte_pieces, len)


@functools.cache
def word_encoder(path: str) -> Encoder:
    """A worker's encoder of little-endian 32-bit ids, for word tokenizers."""
    return WordEncoder(path, word_pieces, id_bytes)


def text_ids(path: str, texts: list[str | None], end: int) -> Iterator[np.ndarray]:
    """Each text's ids, followed by the id ``end``."""
    last = id_bytes([end])
    return (np.frombuffer(b"".join([*ids, last]), "<u4") for ids in word_encoder(path)(texts))


def slices(batches: Iterable, size: int = 1 << 22) -> Iterator:
    """Arrow batches cut into runs of rows whose ``text`` holds about ``size`` bytes."""
    for batch in batches:
        rows = max(1, int(batch.num_rows * size / max(size, batch.nbytes)))
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)
