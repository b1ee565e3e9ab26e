"""Texts as numpy arrays: word boundaries and 64-bit word hashes for many documents at once.

Documents of an Arrow batch are joined into one byte buffer with a separator
between them, and every step works on whole arrays.  Buffers hold
``CHUNK_BYTES`` of text (or one longer document), so memory per task does not
grow with the partition.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from shelfcast.session import ship_package

CHUNK_BYTES = 1_000_000
ROW_BYTES = 50  # counted for every text, so a chunk of CHUNK_BYTES has fewer than 65,536 texts

# Lower-cases A-Z and leaves every other byte.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

# Words separated by ASCII white space (space and the control characters 9 to 13).
NON_SPACE = np.ones(256, dtype=bool)
NON_SPACE[[32, 9, 10, 11, 12, 13]] = False

# Words of ASCII digits, lower-case letters and all non-ASCII characters.
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[48:58] = ALPHANUMERIC[97:123] = ALPHANUMERIC[128:] = True

_MIX = np.uint64(0x9E3779B97F4A7C15)


def read_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The documents table of ``base_dir``; also makes this package importable on executors."""
    ship_package(spark)
    return spark.read.parquet(f"{base_dir}/documents.parquet")


@dataclass
class Words:
    """Words of several documents: byte spans, document index per word, first word per document."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    doc: np.ndarray
    first: np.ndarray  # one entry more than documents

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def return_memory() -> None:
    """Give freed memory back to the system: Python workers stay for later tasks, their buffers need not."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries have it
    if trim:
        trim(0)


def text_chunks(batches: Iterator[pa.RecordBatch], key: str = "doc_id", text: str = "text",
                max_bytes: int = CHUNK_BYTES) -> Iterator[tuple[list, list]]:
    """(keys, UTF-8 texts) of consecutive rows, about ``max_bytes`` at a time; null texts stay None."""
    return_memory()  # what the task before has left
    keys: list = []
    texts: list = []
    size = 0
    for batch in batches:
        for k, t in zip(batch.column(key), batch.column(text).cast(pa.large_binary()), strict=True):
            keys.append(k.as_py())
            texts.append(t.as_py())
            size += len(texts[-1] or b"") + ROW_BYTES
            if size >= max_bytes:
                yield keys, texts
                keys, texts, size = [], [], 0
    if keys:
        yield keys, texts
    return_memory()


def keep_rows(docs: DataFrame, judge: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
              verdict: str, wanted: bool) -> DataFrame:
    """The rows of ``docs``, with all their columns, for which ``judge`` gives ``verdict == wanted``.

    ``judge`` turns batches with doc_id and text into one result row per text, in order.
    """

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                found = pa.Table.from_batches(judge(iter([batch])))[verdict].combine_chunks()
                yield batch.filter(found if wanted else pc.invert(found))

    return docs.mapInArrow(keep, docs.schema)


def split_words(texts: list, is_word: np.ndarray = NON_SPACE, lower: bool = True) -> Words:
    """Find the words of ``texts``; ``is_word`` marks the bytes that belong to words."""
    data = np.frombuffer(b"\n".join([b"", *(t or b"" for t in texts), b""]), dtype=np.uint8)
    if lower:
        data = LOWER[data]
    mask = is_word[data].view(np.int8)
    change = np.diff(mask)
    starts = np.flatnonzero(change == 1) + 1
    ends = np.flatnonzero(change == -1) + 1
    sizes = np.fromiter((len(t or b"") + 1 for t in texts), dtype=np.int64, count=len(texts))
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    first = np.searchsorted(starts, bounds)
    doc = np.repeat(np.arange(len(texts)), np.diff(first))
    return Words(data, starts, ends, doc, first)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


@lru_cache(maxsize=1)
def _byte_values() -> np.ndarray:
    return mix(np.arange(1, 257, dtype=np.uint64) * _MIX)


def _make_powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    base = 0xD6E8FEB86659FD93
    made = []
    for b in (base, pow(base, -1, 1 << 64)):
        p = np.full(n, b, dtype=np.uint64)
        p[0] = 1
        made.append(np.cumprod(p, dtype=np.uint64))
    return made[0], made[1]


_chunk_powers = lru_cache(maxsize=1)(_make_powers)


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse modulo 2**64, at least ``n`` of each.

    Those for an ordinary chunk stay in memory; longer rows, for a very long text, do not.
    """
    usual = CHUNK_BYTES + CHUNK_BYTES // 4
    return _chunk_powers(usual) if n <= usual else _make_powers(n)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of every byte span, from one running polynomial sum over the buffer."""
    up, down = _powers(len(data) + 1)
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    terms = _byte_values()[data]
    terms *= up[: len(data)]
    np.cumsum(terms, out=total[1:])
    return mix((total[ends] - total[starts]) * down[starts])


def word_hashes(words: Words) -> np.ndarray:
    return hash_spans(words.data, words.starts, words.ends)


def combine(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hash of ordered pairs of hashes."""
    return mix(left * _MIX + right)


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of ``width`` consecutive entries (fewer results than entries)."""
    n = max(0, len(hashes) - width + 1)
    out = hashes[:n]
    for j in range(1, width):
        out = combine(out, hashes[j:j + n])
    return out


def covered(n: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Mark positions 0..n-1 that lie in any of the half-open spans."""
    edges = np.bincount(starts, minlength=n + 1).astype(np.int64)
    edges -= np.bincount(ends, minlength=n + 1)
    return np.cumsum(edges[:n]) > 0
