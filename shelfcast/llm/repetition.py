"""Quality rules on repeated passages inside a document, found with a suffix array of its words.

Suffixes that start with the same ``MIN_REPEAT`` words are neighbours in the
array; the longest common prefix of neighbours gives the longest repeat at each
place, and the union of these spans is the repeated part of the document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from shelfcast.llm.suffixes import suffix_ranks
from shelfcast.llm.text_arrays import (
    Words, combine, covered, read_documents, split_words, text_chunks, window_hashes, word_hashes)

MIN_WORDS = 20          # shorter documents are rejected
MIN_REPEAT = 8          # words that must recur to count as a repeat
MAX_COVERED = 30        # largest part of the words inside repeats, in percent
MAX_LONGEST = 25        # longest repeat, in percent of the words
SYMBOLS = b"#*$%&|<>"

SCHEMA = ("doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
          "longest_repeat long, base_failed boolean, kept boolean")


def _common_prefix(hashes: np.ndarray, left: np.ndarray, right: np.ndarray, end: np.ndarray, known: int) -> np.ndarray:
    """Number of equal entries from ``left`` and ``right`` on, at least ``known``, both ending by ``end``."""
    length = np.full(len(left), known)
    longest = end - np.maximum(left, right)
    steps = [window_hashes(hashes, 1)]
    while 2 ** len(steps) <= (longest.max() if len(longest) else 0):
        width = 2 ** (len(steps) - 1)
        steps.append(combine(steps[-1][:-width], steps[-1][width:]))
    for level in range(len(steps) - 1, -1, -1):
        width, table = 2 ** level, steps[level]
        for _ in range(2):
            fits = length + width <= longest
            a, b = (np.minimum(x + length, len(table) - 1) for x in (left, right))
            length = length + width * (fits & (table[a] == table[b]))
    return length


def repeated_words(words: Words, min_repeat: int = MIN_REPEAT) -> tuple[np.ndarray, np.ndarray]:
    """Per document: words inside repeats of at least ``min_repeat`` words, and the longest repeat."""
    n_docs = len(words.counts)
    none = np.zeros(n_docs, dtype=np.int64)
    hashes = combine(word_hashes(words), words.doc.astype(np.uint64))
    if len(hashes) < min_repeat:
        return none, none
    windows = window_hashes(hashes, min_repeat)
    end = words.first[words.doc + 1]
    whole = np.arange(len(windows)) + min_repeat <= end[:len(windows)]
    place = np.flatnonzero(whole)
    # Only suffixes whose first words recur can lie in a repeat.
    order = np.argsort(windows[place])
    same = np.diff(windows[place][order]) == 0
    recurs = np.zeros(len(place), dtype=bool)
    recurs[order[1:][same]] = recurs[order[:-1][same]] = True
    if not recurs.any():
        return none, none
    keys = np.zeros(len(hashes), dtype=np.uint64)
    keys[:len(windows)] = windows
    alone = np.ones(len(hashes), dtype=bool)
    alone[place[recurs]] = False
    keys[alone] = np.arange(alone.sum(), dtype=np.uint64)  # singles: any distinct keys
    rank = suffix_ranks(keys, min_repeat, end)
    found = place[recurs]
    found = found[np.argsort(rank[found])]
    left, right = found[:-1], found[1:]
    pair = windows[left] == windows[right]
    left, right = left[pair], right[pair]
    length = _common_prefix(hashes, left, right, end[left], min_repeat)
    inside = covered(len(hashes), np.concatenate([left, right]), np.concatenate([left + length, right + length]))
    longest = none.copy()
    np.maximum.at(longest, words.doc[left], length)
    return np.bincount(words.doc[inside], minlength=n_docs), longest


def _per_document(flags: np.ndarray, texts: list) -> np.ndarray:
    """Number of marked bytes in each text of the joined buffer of ``split_words``."""
    sizes = np.fromiter((len(t or b"") + 1 for t in texts), dtype=np.int64, count=len(texts))
    upto = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    return np.diff(upto[bounds])


def judge_quality(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    symbols = np.zeros(256, dtype=bool)
    symbols[list(SYMBOLS)] = True
    character = np.ones(256, dtype=bool)  # bytes that start a character
    character[128:192] = False
    character[[32, 9, 10, 11, 12, 13]] = False
    for keys, texts in text_chunks(batches):
        words = split_words(texts, lower=False)
        repeated, longest = repeated_words(words)
        n_words = words.counts
        failed = (n_words < MIN_WORDS) | (100 * repeated > MAX_COVERED * n_words)
        kept = ~failed & (100 * longest <= MAX_LONGEST * n_words)
        copies = []
        for text in texts:
            lines = [x for x in (text or b"").split(b"\n") if x and not x.isspace()]
            copies.append(len(lines) - len(set(lines)))
        yield pa.RecordBatch.from_arrays([
            pa.array(keys, pa.int64()), pa.array(n_words, pa.int64()),
            pa.array(_per_document(character[words.data], texts)), pa.array(_per_document(symbols[words.data], texts)),
            pa.array(copies, pa.int64()), pa.array(repeated, pa.int64()), pa.array(longest, pa.int64()),
            pa.array(failed), pa.array(kept)],
            names=[c.split()[0] for c in SCHEMA.split(", ")])


def measure_quality(docs: DataFrame) -> DataFrame:
    """Word, symbol, line and repetition counts of every document, and the verdict ``kept``.

    A null or empty text has no words and is rejected as too short.  Repeated
    rows are judged one by one.  Other columns of ``docs`` are not read.
    """
    return docs.select("doc_id", "text").mapInArrow(judge_quality, SCHEMA)


def quality_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which documents are long enough and do not repeat themselves."""
    return measure_quality(read_documents(spark, base_dir)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "longest_repeat")
