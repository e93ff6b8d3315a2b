"""Splitting whole texts into the pre-tokens of byte-level BPE, each distinct one encoded once.

Natural text repeats its words, so a task encodes every distinct chunk between two
spaces once and then assembles texts by array lookups.  That is exact because the split
pattern never joins a non-blank character with the blank after it: every place where a
run of white space begins is a border between pre-tokens.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import regex

# How byte-level BPE splits text before merging: contractions, words, numbers, other
# signs (each with at most one leading space) and white space.
PATTERN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
    .replace(r"[^\s", r"[^\p{White_Space}").replace(r"\s", r"\p{White_Space}")
    .replace(r"\S", r"\P{White_Space}"))

# Python counts the separators U+001C to U+001F as white space, Unicode does not.
_BLANK, _INK = r"[^\S\x1c-\x1f]", r"[\S\x1c-\x1f]"
_UNITS = re.compile(f"{_BLANK}*{_INK}+|{_BLANK}+")
_BORDER = re.compile(f"(?<={_INK})(?={_BLANK})")
_SEPARATORS = "\x1c\x1d\x1e\x1f"


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves, the other bytes in ascending
    order for the characters from U+0100 on.
    """
    own = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in own else next(spare)) for b in range(256)]


def slices(text: str, size: int = 1 << 22) -> Iterator[str]:
    """The text in parts of about ``size`` characters, cut only between pre-tokens."""
    start = 0
    while len(text) - start > size:
        cut = _BORDER.search(text, start + size)
        if cut is None:
            break
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:] if start else text


def gather(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The runs ``values[start:start + length]`` one after the other."""
    ends = np.cumsum(lengths)
    if not len(ends) or not ends[-1]:
        return values[:0]
    return values[np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1])]


class _Index(dict):
    """Numbers its keys in the order in which they are first asked for."""

    def __missing__(self, key):
        self[key] = number = len(self)
        return number


class Encoder:
    """Encodes texts chunk by chunk and remembers the chunks.

    ``encode`` takes a list of strings and returns their token ids one after the other
    and the number of ids of each.  ``special`` maps strings that the tokenizer treats
    as one token wherever they occur in a text to their ids.  Once more than ``memory``
    chunks are remembered, only the quarter of ``memory`` used most is kept.
    """

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]],
                 special: dict[str, int] | None = None, memory: int = 500_000):
        self._encode, self._memory = encode, memory
        self._special = special or {}
        self._cut = (re.compile("(" + "|".join(map(re.escape, sorted(
            self._special, key=len, reverse=True))) + ")") if self._special else None)
        self._index = _Index()
        self._known = 0
        self._ids = np.empty(0, np.int32)
        self._starts = np.empty(0, np.int64)
        self._lengths = np.empty(0, np.int64)
        self._open = np.empty(0, bool)
        self._uses = np.empty(0, np.int64)

    def _forget(self) -> None:
        """Keep the chunks used most; older uses count half."""
        share = self._memory // 4
        kept = np.sort(np.argpartition(-self._uses, share)[:share])
        keys = list(self._index)
        self._index = _Index(zip((keys[k] for k in kept), range(share)))
        self._known = share
        self._ids = gather(self._ids, self._starts[kept], self._lengths[kept])
        self._lengths, self._open, self._uses = self._lengths[kept], self._open[kept], self._uses[kept] // 2
        self._starts = np.cumsum(self._lengths) - self._lengths

    def _learn(self) -> None:
        """Encode the chunks that were asked for since the last call."""
        new = list(self._index)[self._known:]
        if not new:
            return
        # A chunk in a tuple stands for itself, others follow a space or begin a line.
        whole = [k[0] if type(k) is tuple else k if k[:1] == "\n" else " " + k for k in new]
        ids, lengths = self._encode(whole)
        ends = np.cumsum(lengths)
        self._starts = np.concatenate([self._starts, ends - lengths + len(self._ids)])
        self._lengths = np.concatenate([self._lengths, lengths])
        self._ids = np.concatenate([self._ids, ids.astype(np.int32)])
        self._open = np.concatenate([self._open, np.fromiter(
            (w[-1:].isspace() and w[-1] not in _SEPARATORS for w in whole), bool, len(whole))])
        self._uses = np.concatenate([self._uses, np.zeros(len(new), np.int64)])
        self._known = len(self._index)

    def _chunks(self, text: str) -> np.ndarray:
        parts = text.replace("\n", " \n").split(" ")
        parts[0] = (parts[0],)
        return np.fromiter(map(self._index.__getitem__, parts), np.int32, len(parts))

    def _pieces(self, text: str | None) -> Iterator[str | int]:
        """Ordinary stretches of the text and the ids of special strings, in order."""
        if self._cut is None or not any(s in text for s in self._special):
            yield from slices(text)
            return
        for part in self._cut.split(text):
            if part in self._special:
                yield self._special[part]
            elif part:
                yield from slices(part)

    def _lookups(self, texts: list[str | None]) -> list[list[np.ndarray | int]]:
        """For each text the numbers of its chunks, all of them encoded."""
        if len(self._index) > self._memory:
            self._forget()
        pieces = [[*self._pieces(t or "")] for t in texts]
        found = [[p if type(p) is int else self._chunks(p) for p in row] for row in pieces]
        self._learn()
        for row, strings in zip(found, pieces):
            for k, chunks in enumerate(row):
                # A chunk that ends in white space is only right at the end: elsewhere
                # the blanks after it belong to the same run.
                if type(chunks) is not int and self._open[chunks[:-1]].any():
                    units = [(u,) for u in _UNITS.findall(strings[k])]
                    row[k] = np.fromiter(map(self._index.__getitem__, units), np.int32, len(units))
        self._learn()
        used = [p for row in found for p in row if type(p) is not int]
        if used:
            self._uses += np.bincount(np.concatenate(used), minlength=self._known)
        return found

    def counts(self, texts: list[str | None]) -> np.ndarray:
        """Number of tokens of each text; a null counts as empty."""
        return np.array([sum(1 if type(p) is int else int(self._lengths[p].sum()) for p in row)
                         for row in self._lookups(texts)], np.int64)

    def ids(self, texts: list[str | None]) -> Iterator[np.ndarray]:
        """Token ids of each text; a null counts as empty."""
        for row in self._lookups(texts):
            parts = [np.array([p], np.int32) if type(p) is int
                     else gather(self._ids, self._starts[p], self._lengths[p]) for p in row]
            yield parts[0] if len(parts) == 1 else np.concatenate([*parts, self._ids[:0]])
