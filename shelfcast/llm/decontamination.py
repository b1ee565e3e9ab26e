"""Find benchmark passages inside training documents.

Each shard of documents gets a full-text index of its words; every window of 13
words of the benchmark is searched in it backwards, and the places found are
merged into spans.  Only runs of words that occur in the benchmark can hold a
window, so only those runs are indexed.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.phrase_index import PhraseIndex
from shelfcast.llm.text_arrays import (
    ALPHANUMERIC, Words, covered, read_documents, split_words, text_chunks, window_hashes, word_hashes)

WINDOW_WORDS = 13
MAX_BENCHMARK_BYTES = 256_000_000  # the benchmark goes to every task

SCHEMA = ("doc_id long, n_words long, n_hit long, item_ids array<string>, "
          "spans array<struct<start:long, end:long>>, contaminated boolean")


@dataclass
class Phrases:
    """Distinct benchmark windows by length, as word numbers, with the items that hold each."""

    vocabulary: np.ndarray              # sorted word hashes; word i has number i + 1
    windows: dict[int, np.ndarray]      # length -> one row of word numbers per window
    items: dict[int, list[list[str]]]   # length -> item ids of each window


def benchmark_phrases(texts: list, item_ids: list, width: int = WINDOW_WORDS) -> Phrases:
    """Windows of ``width`` words; an item with fewer words, but not none, is one window."""
    words = split_words(texts, ALPHANUMERIC)
    hashes = word_hashes(words)
    vocabulary, numbers = np.unique(hashes, return_inverse=True)
    numbers = numbers + 1
    places: dict[int, dict[int, int]] = defaultdict(dict)
    owners: dict[int, dict[int, set]] = defaultdict(lambda: defaultdict(set))
    for item, first, last in zip(item_ids, words.first[:-1].tolist(), words.first[1:].tolist(), strict=True):
        length = min(width, last - first)
        if length:
            for place, key in enumerate(window_hashes(hashes[first:last], length).tolist(), first):
                places[length].setdefault(key, place)
                owners[length][key].add(str(item))
    return Phrases(
        vocabulary,
        {n: numbers[np.array(list(found.values()))[:, None] + np.arange(n)] for n, found in places.items()},
        {n: [sorted(owners[n][key]) for key in found] for n, found in places.items()})


def find_phrases(words: Words, phrases: Phrases) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Per window length: (length, window numbers, first word of each occurrence)."""
    if not phrases.windows or not len(words.starts):
        return
    hashes = word_hashes(words)
    at = np.minimum(np.searchsorted(phrases.vocabulary, hashes), len(phrases.vocabulary) - 1)
    number = np.where(phrases.vocabulary[at] == hashes, at + 1, 0)
    # Runs of benchmark words inside one document, each followed by a 0.
    new_run = np.ones(len(number), dtype=bool)
    new_run[1:] = ((number[1:] == 0) != (number[:-1] == 0)) | (words.doc[1:] != words.doc[:-1])
    begin = np.flatnonzero(new_run)
    size = np.diff(np.append(begin, len(number)))
    kept = (number[begin] > 0) & (size >= min(phrases.windows))
    begin, size = begin[kept], size[kept]
    if not len(begin):
        return
    total = int(size.sum()) + len(size)
    run = np.repeat(np.arange(len(size)), size + 1)
    within = np.arange(total) - (np.cumsum(size + 1) - size - 1)[run]
    word = begin[run] + within
    text = np.where(within < size[run], number[np.minimum(word, len(number) - 1)], 0)
    index = PhraseIndex(text, len(phrases.vocabulary))
    for length, windows in phrases.windows.items():
        which, place = index.search(windows)
        yield length, which, word[place]


def read_phrases(benchmark: DataFrame, width: int = WINDOW_WORDS) -> Phrases:
    """The benchmark's windows; raises if its texts have more than ``MAX_BENCHMARK_BYTES``."""
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    if size > MAX_BENCHMARK_BYTES:
        raise ValueError(f"the benchmark has {size} bytes of text; at most {MAX_BENCHMARK_BYTES} go to every task")
    rows = benchmark.select("item_id", F.encode("text", "UTF-8").alias("text")).toArrow()
    return benchmark_phrases(rows["text"].to_pylist(), rows["item_id"].to_pylist(), width)


def contamination_judge(phrases: Phrases) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Searches batches of texts; see ``contamination``."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, texts in text_chunks(batches):
            words = split_words(texts, ALPHANUMERIC)
            items: dict[int, set] = defaultdict(set)
            starts, ends = [np.zeros(0, dtype=np.int64)], [np.zeros(0, dtype=np.int64)]
            for length, which, first in find_phrases(words, phrases):
                starts.append(first)
                ends.append(first + length)
                pairs = np.unique(words.doc[first] * len(phrases.items[length]) + which)
                for doc, window in zip(*(x.tolist() for x in np.divmod(pairs, len(phrases.items[length]))), strict=True):
                    items[doc].update(phrases.items[length][window])
            hit = covered(len(words.starts), np.concatenate(starts), np.concatenate(ends))
            n_hit = np.bincount(words.doc[hit], minlength=len(texts))
            spans = _byte_spans(words, hit, texts)
            yield pa.RecordBatch.from_arrays([
                pa.array(keys, pa.int64()), pa.array(words.counts, pa.int64()), pa.array(n_hit, pa.int64()),
                pa.array([sorted(items.get(i, ())) for i in range(len(texts))], pa.list_(pa.string())),
                pa.array([spans.get(i, []) for i in range(len(texts))],
                         pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                pa.array((n_hit > 0) & (20 * n_hit >= words.counts))],
                names=["doc_id", "n_words", "n_hit", "item_ids", "spans", "contaminated"])

    return search


def contamination(docs: DataFrame, phrases: Phrases) -> DataFrame:
    """Per document: words, words inside benchmark windows, the items found, the merged spans, and the verdict.

    A document is contaminated if at least a twentieth of its words lie inside
    windows.  Spans are UTF-8 byte offsets into the text.  Null and empty texts
    have no words and no hits; repeated rows are searched each; other columns
    are not read.
    """
    return docs.select("doc_id", "text").mapInArrow(contamination_judge(phrases), SCHEMA)


def _byte_spans(words: Words, hit: np.ndarray, texts: list) -> dict[int, list[dict]]:
    """Merged spans of hit words per document, as byte offsets into its text."""
    place = np.flatnonzero(hit)
    if not len(place):
        return {}
    new = np.ones(len(place), dtype=bool)
    new[1:] = (np.diff(place) > 1) | (np.diff(words.doc[place]) > 0)
    first = place[new]
    last = place[np.append(np.flatnonzero(new)[1:], len(place)) - 1]
    sizes = np.fromiter((len(t or b"") + 1 for t in texts), dtype=np.int64, count=len(texts))
    base = 1 + np.cumsum(sizes) - sizes  # where each text starts in the joined buffer
    out: dict[int, list[dict]] = defaultdict(list)
    doc = words.doc[first]
    for d, s, e in zip(doc.tolist(), (words.starts[first] - base[doc]).tolist(), (words.ends[last] - base[doc]).tolist(),
                       strict=True):
        out[d].append({"start": s, "end": e})
    return out


def contamination_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which documents hold benchmark passages, and how much of them."""
    found = contamination(read_documents(spark, base_dir),
                          read_phrases(spark.read.parquet(f"{base_dir}/benchmark.parquet")))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), "contaminated")
