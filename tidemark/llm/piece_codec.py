"""SentencePiece BPE by prefix tables: encode whole texts and decode ids.

In BPE the last token of a text's prefix is unique, whatever follows the prefix: it is the
one piece that ends there and is compatible with the last token of the prefix before it.
An automaton finds the pieces that end at each position, a table keeps the one that is
compatible, and the ids are read off the table from the end of the text to its start.

Two neighbouring tokens are compatible if merging their text yields just these two.  That
can be told from how each is merged: a pair of parts that lie at the border, one of each
token, must not be mergeable while both exist.
"""

from __future__ import annotations

import codecs
import re
from array import array
from bisect import bisect_left
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from tidemark.llm.batches import bounded, vocabulary_text

BLANK = "▁"  # stands for a space inside pieces
_LETTER = "A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f"  # Latin
# No piece goes on after a letter with a sign, before a blank with anything else, or over a line's end.
_WORDS = re.compile(f"{BLANK}*[^{BLANK}\n{_LETTER}]*[{_LETTER}]+|{BLANK}*[^{BLANK}\n{_LETTER}]+|{BLANK}+|\n+")
_BORDER = re.compile(f"(?<=[^ {BLANK}])(?=[ {BLANK}])")
_NEVER = 1 << 60
_UNKNOWN = -1  # a character that no piece holds; it is written as bytes


def _each_byte(error: UnicodeDecodeError) -> tuple[str, int]:
    return "�" * (error.end - error.start), error.end


def _parts(text: str, size: int = 1 << 20) -> Iterator[str]:
    """The text in parts of about ``size`` characters, cut only where no piece can span."""
    start = 0
    while len(text) - start > size:
        cut = _BORDER.search(text, start + size)
        if cut is None:
            break
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:]


class _Remembered(dict):
    """Results of a function by argument."""

    def __init__(self, function):
        self._function = function

    def __missing__(self, key):
        self[key] = value = self._function(key)
        return value


class PieceCodec:
    """Encodes and decodes with a serialised sentencepiece BPE model, as that library does.

    The model must add a space before a text, leave texts otherwise as they are, spell
    unknown characters as bytes, and have no piece that spans the beginning of a word.
    At most ``memory`` words are remembered between texts.
    """

    def __init__(self, model: bytes, memory: int = 400_000):
        library = sentencepiece.SentencePieceProcessor(model_proto=model)
        if library.normalize("ℌ  b ") != f"{BLANK}ℌ{BLANK}{BLANK}b{BLANK}":
            raise ValueError("the model changes texts before it encodes them")
        codecs.register_error("tidemark-each-byte", _each_byte)
        self._bytes, self._surfaces, self._pieces, self._silent = {}, [], {}, set()
        for i in range(library.vocab_size()):
            piece = library.id_to_piece(i)
            if library.is_byte(i):
                self._bytes[int(piece[1:-1], 16)] = i
                self._surfaces.append(bytes([int(piece[1:-1], 16)]))
            elif library.is_unknown(i):
                self._surfaces.append(" ⁇ ".encode())
            elif library.is_control(i):
                self._surfaces.append(b"")
                self._silent.add(i)
            else:
                self._pieces[piece] = i
                self._surfaces.append(piece.replace(BLANK, " ").encode())
        if len(self._bytes) < 256 or any(_WORDS.match(p).end() < len(p) for p in self._pieces):
            raise ValueError("the model lacks bytes, or has pieces that span words")
        scores = sorted({-library.get_score(i) for i in self._pieces.values()})
        # When a piece is merged: 0 for characters, later for lower scores.
        self._time = {p: bisect_left(scores, -library.get_score(i)) + 1 if len(p) > 1 else 0
                      for p, i in self._pieces.items()}
        self._plan_merges()
        self._compatible: dict[int, bool] = {}
        self._words = _Remembered(self.encode_word)
        self._memory = memory

    def _plan_merges(self) -> None:
        """For each piece the parts at its two ends, and the automaton of all pieces.

        An edge is a list of (part, time at which it is merged into the next one).
        """
        self._left: dict[int, list[tuple[str, int]]] = {}
        self._right: dict[int, list[tuple[str, int]]] = {}
        self._text = {i: p for p, i in self._pieces.items()}
        self._length = {i: len(p) for p, i in self._pieces.items()}
        self._finder = ahocorasick.Automaton()
        for piece in sorted(self._pieces, key=lambda p: (len(p), p)):
            number, time = self._pieces[piece], self._time[piece]
            if len(piece) == 1:
                self._left[number] = self._right[number] = [(piece, _NEVER)]
            else:
                halves = ((self._pieces.get(piece[:k]), self._pieces.get(piece[k:])) for k in range(1, len(piece)))
                found = next(((a, b) for a, b in halves if a in self._left and b in self._left
                              and self._meet(a, b)), None)
                if found is None:
                    continue  # merging its text never yields this piece
                first, second = found
                self._left[number] = [*self._left[first][:-1], (self._left[first][-1][0], time), (piece, _NEVER)]
                self._right[number] = [*self._right[second][:-1], (self._right[second][-1][0], time), (piece, _NEVER)]
            self._finder.add_word(piece, number)
        self._finder.make_automaton()

    def _meet(self, first: int, second: int) -> bool:
        """Whether two tokens side by side are both completed before any merge across their border."""
        left, right = self._right[first], self._left[second]
        i = j = 0
        while True:
            (a, a_ends), (b, b_ends) = left[i], right[j]
            if a_ends == b_ends == _NEVER:
                return True
            # Of equal times the merge further left comes first.
            joined = self._time.get(a + b, _NEVER)
            if joined < a_ends and joined <= b_ends:
                return False
            if a_ends <= b_ends:
                i += 1
            else:
                j += 1

    def _fits(self, before: int, token: int) -> bool:
        """Whether a text can have these two tokens side by side."""
        return self._text[before] + self._text[token] not in self._time and self._meet(before, token)

    def encode_word(self, word: str) -> bytes:
        """The ids, 32 bits each, of one word, a text that no piece spans at either end."""
        last, done = [_UNKNOWN] * (len(word) + 1), 0
        length, compatible = self._length, self._compatible
        for end, token in self._finder.iter(word):
            if end < done:
                continue  # this prefix has its last token
            before = last[end + 1 - length[token]]
            if before >= 0:
                pair = before << 32 | token
                fits = compatible.get(pair)
                if fits is None:
                    fits = compatible[pair] = self._fits(before, token)
                if not fits:
                    continue
            done = end + 1
            last[done] = token
        ids, end = [], len(word)
        while end:
            if (token := last[end]) >= 0:
                ids.append(token)
                end -= length[token]
            else:
                end -= 1
                ids.extend(self._bytes[b] for b in reversed(word[end].encode()))
        ids.reverse()
        return array("i", ids).tobytes()

    def encode(self, text: str) -> np.ndarray:
        """The ids of a whole text, equal to the library's without begin and end ids."""
        if len(self._words) > self._memory:
            self._words.clear()
            self._compatible.clear()
        words = (_WORDS.findall(part.replace(" ", BLANK)) for part in _parts(f" {text}" if text else ""))
        return np.frombuffer(b"".join(b"".join(map(self._words.__getitem__, w)) for w in words), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The text that the ids stand for, without the space that encoding adds.

        Bytes that aren't UTF-8 become U+FFFD each.
        """
        ids = ids.tolist()
        text = b"".join(map(self._surfaces.__getitem__, ids)).decode("utf-8", "tidemark-each-byte")
        first = next((i for i in ids if i not in self._silent), None)
        return text[1:] if first in self._length and text[:1] == " " else text


def encode_documents(docs: DataFrame, model: str) -> DataFrame:
    """Token ids of every whole document under a sentencepiece BPE model.

    ``model`` is the file's path.  Returns one row per input row with doc_id and ids
    (array of int), without begin and end ids.  A null or empty text gives no ids;
    repeated rows are kept; other columns are ignored.  No rows are shuffled.
    """
    spec = vocabulary_text(model)
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def encode(batches):
        codec = PieceCodec(spec)
        for batch in bounded(batches, "text"):
            ids = [codec.encode(text or "") for text in batch.column("text").to_pylist()]
            offsets = np.r_[0, np.cumsum([len(x) for x in ids])].astype(np.int32)
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"),
                pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(ids))),
            ], ["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {id_type}, ids array<int>")


def decode_documents(encoded: DataFrame, model: str) -> DataFrame:
    """Adds ``text``, decoded from a row's ``ids``, to doc_id and ids.

    Null ids give a null text; repeated rows are kept.
    """
    spec = vocabulary_text(model)
    id_type = encoded.schema["doc_id"].dataType.simpleString()

    def decode(batches):
        codec = PieceCodec(spec)
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                texts = [codec.decode(row.values.to_numpy()) if row.is_valid else None for row in part.column("ids")]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("ids"), pa.array(texts, pa.string())],
                                                 ["doc_id", "ids", "text"])

    return (encoded.select("doc_id", "ids")
            .mapInArrow(decode, f"doc_id {id_type}, ids array<int>, text string"))
