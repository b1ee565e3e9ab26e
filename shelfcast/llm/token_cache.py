"""Tokenizer ids of whole texts, encoding every distinct word of a chunk only once.

Both tokenizers split a text before merging, and a split part never reaches
across the places where ``piece_starts`` cuts, so the ids of a text are the ids
of its pieces in a row.  Words of Latin letters go straight to the tokenizer's
merge model; any other piece goes through the whole tokenizer.
"""

from __future__ import annotations

import os
from array import array
from functools import lru_cache

import numpy as np

from shelfcast.llm.text_arrays import hash_spans

TOKENIZED_BYTES = 2_000_000  # text encoded at once; repeated words are encoded once in it
MAX_PIECES = 400_000  # distinct pieces kept per worker, about 70 MB

_LETTER = np.zeros(256, dtype=bool)
_LETTER[65:91] = _LETTER[97:123] = True
_VISIBLE = np.zeros(256, dtype=bool)  # printable ASCII but the space
_VISIBLE[33:127] = True
_MARK = _VISIBLE & ~_LETTER  # ASCII punctuation; an apostrophe or digit may belong to the part before it
_MARK[48:58] = _MARK[39] = False
_LATIN_LEAD = 0xC3  # first byte of the letters from À to ÿ, and of × and ÷


def _byte_alphabet() -> dict[int, str]:
    """The printable character that byte-level tokenizers use for each byte."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = (b for b in range(256) if b not in shown)
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


_ALPHABET = _byte_alphabet()


def piece_starts(data: np.ndarray) -> np.ndarray:
    """Mark the bytes where a piece may start: before a space or a line break after a visible
    character, after such a line break, and where punctuation follows a letter."""
    start = np.zeros(len(data), dtype=bool)
    accented = np.zeros(len(data), dtype=bool)
    accented[1:] = (data[:-1] == _LATIN_LEAD) & (data[1:] != 0x97) & (data[1:] != 0xB7)
    letter = _LETTER[data] | accented
    visible = _VISIBLE[data] | accented
    start[1:] = (visible[:-1] & (data[1:] == 32)) | (letter[:-1] & _MARK[data[1:]])
    if len(data) > 2:
        opens = _VISIBLE[data[2:]] | (data[2:] == _LATIN_LEAD)
        lone_break = visible[:-2] & (data[1:-1] == 10) & opens
        start[1:-1] |= lone_break
        start[2:] |= lone_break
    return start


@lru_cache(maxsize=1)
def worker_tokenizer(path: str, keeps_space: bool) -> TextTokenizer:
    """The tokenizer of this worker process, which keeps its known pieces from task to task."""
    return TextTokenizer(path, keeps_space)


class TextTokenizer:
    """Encodes many texts at once with a tokenizer file of the ``tokenizers`` library.

    ``keeps_space`` says that the tokenizer joins one space to the next word and
    keeps case; otherwise it drops white space and lower-cases.  Names of special
    tokens inside a text are plain text.
    """

    def __init__(self, path: str, keeps_space: bool):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.merge = self.tokenizer.model.tokenize
        self.keeps_space = keeps_space
        self.known: dict[int, bytes] = {}

    def _encode(self, piece: str) -> bytes:
        word = piece[1:] if piece[:1] == " " else piece
        if word.isalpha() and (word.isascii() or max(word) <= "ÿ" and "ª" not in word and "º" not in word
                               and "µ" not in word):
            shown = piece if self.keeps_space else word.lower()
            return array("I", [t.id for t in self.merge(shown.encode().decode("latin-1").translate(_ALPHABET))]).tobytes()
        return array("I", self.tokenizer.encode(piece, add_special_tokens=False).ids).tobytes()

    def encode(self, texts: list, end_id: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all ``texts`` (UTF-8 bytes or None) in a row, and where each text's ids start.

        With ``end_id``, every text is followed by that id.
        """
        texts = [t or b"" for t in texts]
        data = np.frombuffer(b"".join(texts), dtype=np.uint8)
        sizes = np.fromiter(map(len, texts), dtype=np.int64, count=len(texts))
        bounds = np.concatenate([[0], np.cumsum(sizes)])
        marks = piece_starts(data)
        marks[bounds[:-1][sizes > 0]] = True
        starts = np.flatnonzero(marks)
        ends = np.append(starts[1:], len(data))
        hashes, index, inverse = np.unique(hash_spans(data, starts, ends), return_index=True, return_inverse=True)
        raw = data.tobytes()
        if len(self.known) > MAX_PIECES:
            self.known.clear()
        found = []
        for h, s, e in zip(hashes.tolist(), starts[index].tolist(), ends[index].tolist(), strict=True):
            ids = self.known.get(h)
            if ids is None:
                ids = self._encode(raw[s:e].decode())
                if e - s <= 64:
                    self.known[h] = ids
            found.append(ids)
        n_docs = len(texts)
        lengths = np.fromiter(map(len, found), dtype=np.int64, count=len(found)) // 4
        flat = np.frombuffer(b"".join(found), dtype=np.uint32)
        begin = np.cumsum(lengths) - lengths
        piece_length = lengths[inverse]
        done = np.concatenate([[0], np.cumsum(piece_length)])
        ids = flat[np.repeat(begin[inverse] - done[:-1], piece_length) + np.arange(done[-1])]
        offsets = done[np.searchsorted(starts, bounds)]
        if end_id is None:
            return ids, offsets
        out = np.full(len(ids) + n_docs, end_id, dtype=np.uint32)
        shift = np.repeat(np.arange(n_docs), np.diff(offsets))
        out[np.arange(len(ids)) + shift] = ids
        return out, offsets + np.arange(n_docs + 1)
