"""Byte-pair merging of many short sequences at once, in ragged NumPy arrays."""

from __future__ import annotations

import json

import numpy as np

from tidemark.llm.pretokens import PATTERN, byte_characters

_NONE = np.iinfo(np.int32).max


class RankMerger:
    """Applies a vocabulary's merges in rank order to all sequences together.

    In every step each sequence merges all places of its lowest-ranked pair; sequences
    without a pair left leave the arrays.  ``vocabulary`` is the text of a ``tokenizers``
    file with a byte-level BPE model.
    """

    def __init__(self, vocabulary: str):
        spec = json.loads(vocabulary)
        model, split = spec["model"], spec.get("pre_tokenizer") or {}
        if (model["type"] != "BPE" or split.get("type") != "ByteLevel" or spec.get("normalizer")
                or split.get("add_prefix_space") or not split.get("use_regex", True)
                or model.get("ignore_merges")):
            raise ValueError("only plain byte-level BPE vocabularies can be merged by rank")
        ids = model["vocab"]
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        left = np.array([ids[a] for a, _ in pairs], np.int64)
        right = np.array([ids[b] for _, b in pairs], np.int64)
        order = np.argsort(key := left << 32 | right, kind="stable")
        self._keys, self._ranks = key[order], order.astype(np.int32)
        self._merged = np.array([ids[a + b] for a, b in pairs], np.int32)
        self._bytes = np.array([ids[c] for c in byte_characters()], np.int32)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self._keys, key), len(self._keys) - 1)
        return np.where(self._keys[at] == key, self._ranks[at], _NONE)

    def merge(self, data: bytes, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of consecutive byte sequences and the number of ids of each."""
        symbols = self._bytes[np.frombuffer(data, np.uint8)]
        owner = np.repeat(np.arange(len(lengths)), lengths)
        place = np.arange(len(symbols))
        kept_symbols, kept_places = [], []
        rank = np.full(len(symbols), _NONE, np.int32)
        inner = np.flatnonzero(owner[1:] == owner[:-1])
        rank[inner] = self._rank(symbols[inner], symbols[inner + 1])
        while len(symbols):
            heads = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
            sizes = np.diff(np.r_[heads, len(owner)])
            lowest = np.minimum.reduceat(rank, heads)
            busy = np.repeat(lowest != _NONE, sizes)
            if not busy.all():
                kept_symbols.append(symbols[~busy])
                kept_places.append(place[~busy])
                lowest = np.repeat(lowest, sizes)[busy]
                symbols, owner, place, rank = symbols[busy], owner[busy], place[busy], rank[busy]
                if not len(symbols):
                    break
            else:
                lowest = np.repeat(lowest, sizes)
            chosen = np.flatnonzero(rank == lowest)
            # Of overlapping places (as in "aaa") every second one merges, from the left.
            first = np.r_[True, np.diff(chosen) != 1]
            run = np.maximum.accumulate(np.where(first, np.arange(len(chosen)), 0))
            chosen = chosen[(np.arange(len(chosen)) - run) % 2 == 0]
            symbols[chosen] = self._merged[rank[chosen]]
            stay = np.ones(len(symbols), bool)
            stay[chosen + 1] = False
            at = chosen - np.arange(len(chosen))
            symbols, owner, place, rank = symbols[stay], owner[stay], place[stay], rank[stay]
            touched = np.r_[at, at[at > 0] - 1]
            rank[touched] = _NONE
            touched = touched[touched < len(symbols) - 1]
            touched = touched[owner[touched] == owner[touched + 1]]
            rank[touched] = self._rank(symbols[touched], symbols[touched + 1])
        if not kept_places:
            return np.empty(0, np.int32), np.zeros(len(lengths), np.int64)
        places = np.concatenate(kept_places)
        order = np.argsort(places, kind="stable")
        starts = np.r_[0, np.cumsum(lengths)]
        inside = np.searchsorted(places[order], starts)
        return np.concatenate(kept_symbols)[order], np.diff(inside)

    def encode(self, units: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of strings that begin and end between pre-tokens."""
        split = [[p.encode() for p in PATTERN.findall(u)] for u in units]
        pieces = [p for row in split for p in row]
        ids, sizes = self.merge(b"".join(pieces), np.fromiter(map(len, pieces), np.int64, len(pieces)))
        rows = np.fromiter(map(len, split), np.int64, len(split))
        totals = np.r_[0, np.cumsum(sizes)]
        ends = np.cumsum(rows)
        return ids, totals[ends] - totals[ends - rows]
