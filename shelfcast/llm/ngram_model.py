"""Interpolated modified Kneser-Ney trigram model over a whole corpus.

A first pass counts the words and numbers them, frequent ones first, so that
n-grams travel as small numbers.  A second pass counts the word triples.  The
counts are merged by ranges of the hash of the whole n-gram, so n-grams that
share a frequent word are spread over all ranges; each range then sends what its
n-grams say about their first and last words to the ranges of the next shorter
n-grams.  All lengths are saved as sorted hash arrays.  Counting and scoring tasks
map these arrays into memory and look up only what their texts need, so no worker
holds the model.  A text is followed by one end token and preceded by a start
context.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.shared_arrays import map_array, save_array
from shelfcast.llm.text_arrays import combine, read_documents, split_words, text_chunks, word_hashes
from shelfcast.session import new_output_path

ORDER = 3
END, START = np.uint64(1), np.uint64(2)     # stand for hashes of words
UNKNOWN = 1 << 60                           # stands for the number of a word that was not counted
PLACE = np.uint64((1 << 48) - 1)            # an n-gram is known by its range and these bits of its hash
BLOCK_TOKENS = 3_000_000                    # tokens counted together
SCORE_TOKENS = 500_000                      # tokens looked up together
BYTES_PER_RANGE = 8_000_000                 # text for each hash range

# What is known of an n-gram: its count (of the longest n-grams) or the number of words seen before it (of
# shorter ones); the sum of the counts of its continuations, and how many of these are 1, 2 and more.  The
# longest n-grams have their count alone.
COUNT, TOTAL, ONCE, TWICE, MORE = range(5)

PIECES = "range int, grams binary, stats binary"
PIECE_SCHEMA = pa.schema([("range", pa.int32()), ("grams", pa.binary()), ("stats", pa.binary())])
SCORES = "doc_id long, n_tokens long, n_known long, base_score double, score double"


def _pack(values: np.ndarray) -> bytes:
    """Compressed bytes of integers from 0 on, all first bytes first, so that equal high bytes vanish."""
    top = int(values.max(initial=0))
    width = next(w for w in (1, 2, 4, 8) if top < 1 << 8 * w)
    planes = np.ascontiguousarray(values.ravel().astype(f"<u{width}").view(np.uint8).reshape(-1, width).T)
    return values.size.to_bytes(8, "little") + bytes([width]) + pa.Codec("zstd").compress(planes, asbytes=True)


def _unpack(data: bytes) -> np.ndarray:
    n, width = int.from_bytes(data[:8], "little"), data[8]
    if not n:
        return np.zeros(0, dtype=np.uint64)
    planes = np.frombuffer(pa.Codec("zstd").decompress(data[9:], n * width), dtype=np.uint8).reshape(width, n)
    return np.ascontiguousarray(planes.T).view(f"<u{width}").ravel().astype(np.uint64)


def token_blocks(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[list, np.ndarray, np.ndarray]]:
    """(keys, hashes of all tokens, their text numbers) of consecutive texts with at least ``size`` tokens
    together, but for the last."""
    keys, parts, held = [], [], 0
    for more, texts in text_chunks(batches):
        tokens, doc = text_tokens(texts)
        parts.append((tokens, doc + len(keys)))
        keys += more
        held += len(doc)
        if held >= size:
            yield keys, np.concatenate([t for t, _ in parts]), np.concatenate([d for _, d in parts])
            keys, parts, held = [], [], 0
    if parts:
        yield keys, np.concatenate([t for t, _ in parts]), np.concatenate([d for _, d in parts])


def text_tokens(texts: list) -> tuple[np.ndarray, np.ndarray]:
    """(hash of every token, its text number), end tokens included."""
    words = split_words(texts)
    tokens = np.full(len(words.starts) + len(texts), END)
    tokens[np.arange(len(words.starts)) + words.doc] = np.maximum(word_hashes(words), 3)
    return tokens, np.repeat(np.arange(len(texts)), words.counts + 1)


def token_grams(numbers: np.ndarray, doc: np.ndarray, start: np.uint64) -> np.ndarray:
    """The words up to every token, one column each."""
    grams = np.empty((ORDER, len(numbers)), dtype=np.uint64)
    grams[-1] = numbers
    first = np.flatnonzero(np.diff(doc, prepend=-1))
    for k in range(ORDER - 1, 0, -1):
        grams[k - 1, 1:] = grams[k, :-1]
        grams[k - 1, first] = start
    return grams


# A key has the hash range in its upper 16 bits and the place in the range in the others.

def _hash_keys(parts: Iterable[np.ndarray], ranges: int) -> np.ndarray:
    hashes = np.uint64(0)
    for part in parts:
        hashes = combine(hashes, part)
    return (hashes >> np.uint64(48)) * np.uint64(ranges) >> np.uint64(16) << np.uint64(48) | hashes & PLACE


def gram_keys(grams: np.ndarray, ranges: int) -> np.ndarray:
    """Keys of n-grams of word numbers; a single word's number tells its range and place."""
    if len(grams) > 1:
        return _hash_keys(grams, ranges)
    place, number = np.divmod(grams[0], np.uint64(ranges))
    return number << np.uint64(48) | place


def _slices(keys: np.ndarray) -> Iterator[tuple[int, slice]]:
    """The ranges that sorted ``keys`` fall into, and where."""
    used, begin = np.unique(keys >> np.uint64(48), return_index=True)
    ends = np.append(begin, len(keys))[1:]
    for number, first, last in zip(used.tolist(), begin.tolist(), ends.tolist(), strict=True):
        yield number, slice(first, last)


def _distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order that sorts ``keys``, and where in it each distinct one begins."""
    order = np.argsort(keys)
    found = keys[order]
    return order, np.flatnonzero(np.append(True, found[1:] != found[:-1])) if len(found) else order


def _look_up(keys: np.ndarray, rows: int, find: Callable[[int, np.ndarray], np.ndarray]) -> np.ndarray:
    """What ``find`` tells of each key, given a range and the sorted places wanted in it."""
    order, begin = _distinct(keys)
    wanted = keys[order[begin]]
    found = np.zeros((rows, len(wanted)), dtype=np.int64)
    for number, part in _slices(wanted):
        found[:, part] = find(number, wanted[part] & PLACE)
    out = np.empty((rows, len(keys)), dtype=np.int64)
    out[:, order] = np.repeat(found, np.diff(np.append(begin, len(order))), axis=1)
    return out


def save_places(folder: str, name: str, places: np.ndarray) -> None:
    """The lower four bytes of sorted places, and where each value of the upper two begins."""
    save_array(folder, f"low-{name}", places.astype("<u4"))
    save_array(folder, f"begin-{name}", np.searchsorted(places, np.arange(65537, dtype=np.uint64) << np.uint64(32)).astype("<u4"))


def find_places(folder: str, name: str, places: np.ndarray) -> np.ndarray:
    """Where ``places`` stand among the saved ones; -1 for those that do not."""
    low, begin = map_array(folder, f"low-{name}", "<u4"), map_array(folder, f"begin-{name}", "<u4")
    if not len(low):
        return np.full(len(places), -1)
    high, want = (places >> np.uint64(32)).astype(np.int64), places.astype(np.uint32)
    first, end = begin[high].astype(np.int64), begin[high + 1].astype(np.int64)
    last = end.copy()
    while (first < last).any():  # halves all searches at once
        middle = (first + last) >> 1
        right = (first < last) & (low[np.minimum(middle, len(low) - 1)] < want)
        last = np.where(right, last, middle)
        first = np.where(right, middle + 1, first)
    return np.where((first < end) & (low[np.minimum(first, len(low) - 1)] == want), first, -1)


def save_stats(folder: str, name: str, stats: np.ndarray) -> None:
    """The distinct combinations of statistics, frequent ones first, and the number of each n-gram's own."""
    order, begin = _distinct(_hash_keys(stats.astype(np.uint64), 1 << 16))
    times = np.diff(np.append(begin, len(order)))
    by_times = np.argsort(-times, kind="stable")
    code = np.empty(len(begin), dtype=_code_type(len(begin)))
    code[by_times] = np.arange(len(begin))
    codes = np.empty(len(order), dtype=code.dtype)
    codes[order] = np.repeat(code, times)
    save_array(folder, f"codes-{name}", codes)
    save_array(folder, f"stats-{name}", stats[:, order[begin[by_times]]].astype("<i8"))


def _code_type(n: int) -> str:
    return "<u1" if n <= 1 << 8 else "<u2" if n <= 1 << 16 else "<u4"


def map_stats(folder: str, length: int, number: int) -> tuple[np.ndarray, np.ndarray]:
    """(combinations of statistics, the number of each n-gram's own) of a range."""
    stats = map_array(folder, f"stats-{length}-{number}", "<i8").reshape(1 if length == ORDER else MORE + 1, -1)
    return stats, map_array(folder, f"codes-{length}-{number}", _code_type(stats.shape[1]))


def count_words(docs: DataFrame, ranges: int) -> DataFrame:
    """How often each word occurs in blocks of text, cut by hash range; the start context occurs 0 times."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _keys, tokens, _doc in token_blocks(batches, BLOCK_TOKENS):
            keys, seen = np.unique(_hash_keys([np.append(tokens, START)], ranges), return_counts=True)
            seen[keys == _hash_keys([np.array([START])], ranges)] = 0
            for number, part in _slices(keys):
                yield pa.RecordBatch.from_pydict({"range": [number], "grams": [_pack(np.diff(keys[part] & PLACE, prepend=np.uint64(0)))],
                                                  "stats": [_pack(seen[part])]}, schema=PIECE_SCHEMA)

    return docs.select("doc_id", "text").mapInArrow(count, PIECES)


def save_words(folder: str) -> Callable[[pa.Table], pa.Table]:
    """Saves the words of a range by place, with their rank by frequency, and returns their occurrences."""

    def save(table: pa.Table) -> pa.Table:
        number = table["range"][0].as_py()
        rows = table.to_pylist()
        places = np.concatenate([np.cumsum(_unpack(row["grams"]), dtype=np.uint64) for row in rows])
        seen = np.concatenate([_unpack(row["stats"]) for row in rows]).astype("<i8")
        order, begin = _distinct(places)
        places, seen = places[order[begin]], np.add.reduceat(seen[order], begin)
        by_rank = np.argsort(-seen, kind="stable")
        rank = np.empty(len(seen), dtype="<u4")
        rank[by_rank] = np.arange(len(seen))
        save_places(folder, f"words-{number}", places)
        save_array(folder, f"rank-{number}", rank)
        save_array(folder, f"seen-{number}", seen[by_rank])
        return pa.table({"tokens": [int(seen.sum())]})

    return save


def number_words(tokens: np.ndarray, folder: str, ranges: int) -> tuple[np.ndarray, np.uint64, np.ndarray]:
    """(number of every token, number of the start context, occurrences of every token)."""

    def find(number: int, places: np.ndarray) -> np.ndarray:
        at = find_places(folder, f"words-{number}", places)
        out = np.stack([np.full(len(at), UNKNOWN), np.zeros(len(at), dtype=np.int64)])
        rank = map_array(folder, f"rank-{number}", "<u4")[at[at >= 0]].astype(np.int64)
        out[:, at >= 0] = rank * ranges + number, map_array(folder, f"seen-{number}", "<i8")[rank]
        return out

    numbers, seen = _look_up(_hash_keys([np.append(tokens, START)], ranges), 2, find)
    numbers = numbers.astype(np.uint64)
    return numbers[:-1], numbers[-1], seen[:-1]


def _pieces(grams: np.ndarray, stats: np.ndarray, ranges: int) -> Iterator[pa.RecordBatch]:
    """Sum the statistics of equal n-grams and cut them by range."""
    keys = gram_keys(grams, ranges)
    order, begin = _distinct(keys)
    stats = np.add.reduceat(stats[:, order], begin, axis=1) if len(begin) else stats
    at = order[begin]
    for number, part in _slices(keys[at]):
        found = grams[:, at[part]]
        # Sorted by the first words, which makes the pieces small.
        second = np.minimum(found[min(1, len(found) - 1)], np.uint64((1 << 24) - 1))
        near = np.argsort(found[0] << np.uint64(24) | second)
        found = found[:, near]
        found[0] = np.diff(found[0], prepend=np.uint64(0))
        yield pa.RecordBatch.from_pydict({"range": [number], "grams": [_pack(found)], "stats": [_pack(stats[:, part][:, near])]},
                                         schema=PIECE_SCHEMA)


def count_tokens(docs: DataFrame, folder: str, ranges: int) -> DataFrame:
    """Counts of the longest n-grams in blocks of text, cut by hash range; ``folder`` has the words."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _keys, tokens, doc in token_blocks(batches, BLOCK_TOKENS):
            numbers, start, _seen = number_words(tokens, folder, ranges)
            yield from _pieces(token_grams(numbers, doc, start), np.ones((1, len(doc)), dtype=np.uint32), ranges)

    return docs.select("doc_id", "text").mapInArrow(count, PIECES)


def _merge(table: pa.Table, length: int, ranges: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(place, words, summed statistics) of the distinct n-grams of a range, by place."""
    grams, stats = [], []
    for row in table.to_pylist():
        grams.append(_unpack(row["grams"]).reshape(length, -1))
        grams[-1][0] = np.cumsum(grams[-1][0])
        stats.append(_unpack(row["stats"]).astype(np.int64).reshape(-1, grams[-1].shape[1]))
    grams, stats = np.concatenate(grams, axis=1), np.concatenate(stats, axis=1)
    places = gram_keys(grams, ranges) & PLACE
    order, begin = _distinct(places)
    return places[order[begin]], grams[:, order[begin]], np.add.reduceat(stats[:, order], begin, axis=1)


def merge_grams(length: int, folder: str, ranges: int) -> Callable[[pa.Table], pa.Table]:
    """Saves the n-grams of a range and returns what they add to those one word shorter."""

    def merge(table: pa.Table) -> pa.Table:
        places, grams, stats = _merge(table, length, ranges)
        name = f"{length}-{table['range'][0].as_py()}"
        save_places(folder, name, places)
        save_stats(folder, name, stats)
        used = stats[COUNT] > 0  # others only begin a text
        grams, count = grams[:, used], stats[COUNT, used]
        del places, stats
        none = np.zeros_like(count)
        out = list(_pieces(grams[:-1], np.stack([none, count, count == 1, count == 2, count > 2]), ranges))
        out += _pieces(grams[1:], np.stack([none + 1, none, none, none, none]), ranges)
        return pa.Table.from_batches(out, schema=PIECE_SCHEMA)

    return merge


def merge_words(folder: str, ranges: int) -> Callable[[pa.Table], pa.Table]:
    """Saves what n-grams say of the words of a range, by rank, and returns the sum of the words before them."""

    def merge(table: pa.Table) -> pa.Table:
        _places, _, stats = _merge(table, 1, ranges)  # every word has a place from 0 on
        save_stats(folder, f"1-{table['range'][0].as_py()}", stats)
        return pa.table({"histories": [int(stats[COUNT].sum())]})

    return merge


def counts_of_counts(spark: SparkSession, folder: str, ranges: int) -> dict[int, list[int]]:
    """By length: how many saved n-grams have a count of 1, 2, 3, 4, and more than 4."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number in batch.column(0).to_pylist():
                for length in range(1, ORDER + 1):
                    stats, codes = map_stats(folder, length, number)
                    found = np.zeros(6, dtype=np.int64)
                    np.add.at(found, np.minimum(stats[COUNT], 5), np.bincount(codes, minlength=stats.shape[1]))
                    yield pa.RecordBatch.from_pydict({"length": [length], **{f"n{k}": [int(found[k])] for k in range(1, 6)}})

    columns = [f"n{k}" for k in range(1, 6)]
    found = spark.range(ranges).mapInArrow(count, ", ".join(f"{c} long" for c in ("length", *columns)))
    return {r[0]: list(r[1:]) for r in found.groupBy("length").agg(*(F.sum(c) for c in columns)).collect()}


def discounts(n: list[int]) -> np.ndarray:
    """What is taken from counts of 0, 1, 2 and more, from how many counts are 1, 2, 3 and 4."""
    n1, n2, n3, n4 = (max(1, x) for x in n)
    y = n1 / (n1 + 2 * n2)
    found = np.array([0, 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3])
    return np.clip(found, [0, 0.1, 0.1, 0.1], [0, 0.9, 1.9, 2.9])


@dataclass
class NgramModel:
    """Where the arrays are, and the totals that every probability needs."""

    folder: str
    ranges: int
    tokens: int
    vocabulary: int
    histories: int                      # distinct pairs
    discounts: dict[int, np.ndarray]    # by length of the n-gram
    word_rest: float                    # part of the word distribution left for unknown words

    def find(self, grams: np.ndarray, rows: list[int]) -> np.ndarray:
        """The wanted ``rows`` of the statistics of every n-gram; unknown ones have zeros."""

        def find(number: int, places: np.ndarray) -> np.ndarray:
            stats, codes = map_stats(self.folder, len(grams), number)
            if len(grams) > 1:
                at = find_places(self.folder, f"{len(grams)}-{number}", places)
            else:
                at = np.where(places < len(codes), places.astype(np.int64), -1)
            out = np.zeros((len(rows), len(at)), dtype=np.int64)
            out[:, at >= 0] = stats[rows][:, codes[at[at >= 0]]]
            return out

        return _look_up(gram_keys(grams, self.ranges), len(rows), find)

    def score_tokens(self, tokens: np.ndarray, doc: np.ndarray, n_texts: int) -> tuple[np.ndarray, ...]:
        """Tokens, known tokens, log10 probability by word counts alone, and by the model, of every text."""
        numbers, start, seen = number_words(tokens, self.folder, self.ranges)
        grams = token_grams(numbers, doc, start)
        count, = self.find(grams[-1:], [COUNT])
        base = np.log10((seen + 1) / (self.tokens + self.vocabulary + 1))
        chance = (count - self.discounts[1][np.minimum(count, 3)]) / max(1, self.histories) + self.word_rest / (self.vocabulary + 1)
        for length in range(2, ORDER + 1):
            total, *followers = self.find(grams[-length:-1], list(range(TOTAL, MORE + 1)))
            count, = self.find(grams[-length:], [COUNT])
            taken = self.discounts[length]
            rest = np.where(total > 0, taken[1:] @ np.stack(followers) / np.maximum(1, total), 1.0)
            chance = (count - taken[np.minimum(count, 3)]) / np.maximum(1, total) + rest * chance
        return (np.bincount(doc, minlength=n_texts), np.bincount(doc, seen > 0, minlength=n_texts).astype(np.int64),
                np.bincount(doc, base, minlength=n_texts), np.bincount(doc, np.log10(chance), minlength=n_texts))

    def score(self, texts: list) -> tuple[np.ndarray, ...]:
        """``score_tokens`` of UTF-8 texts."""
        return self.score_tokens(*text_tokens(texts), len(texts))


def train_ngram_model(docs: DataFrame) -> NgramModel:
    """Count every text of ``docs`` and save the model in the shared folder.

    Null and empty texts are an end token each; repeated rows count each.
    Without rows the model is empty and gives every word the same chance.
    """
    folder = new_output_path(docs.sparkSession, "ngram_model")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ranges = min(1 << 15, max(8, size // BYTES_PER_RANGE))
    words = count_words(docs, ranges).groupBy("range").applyInArrow(save_words(folder), "tokens long")
    tokens = words.agg(F.sum("tokens")).first()[0] or 0
    merged = count_tokens(docs, folder, ranges)
    for length in range(ORDER, 1, -1):
        merged = merged.groupBy("range").applyInArrow(merge_grams(length, folder, ranges), PIECES)
    totals = merged.groupBy("range").applyInArrow(merge_words(folder, ranges), "histories long")
    histories = totals.agg(F.sum("histories")).first()[0] or 0
    found = counts_of_counts(docs.sparkSession, folder, ranges) if tokens else {k: [0] * 5 for k in range(1, ORDER + 1)}
    taken = {length: discounts(n[:4]) for length, n in found.items()}
    n1, n2, *more = found[1]
    left = (taken[1][1:] * [n1, n2, sum(more)]).sum() / histories if histories else 1.0
    return NgramModel(folder, ranges, tokens, sum(found[1]), histories, taken, float(left))


def score_texts(docs: DataFrame, model: NgramModel) -> DataFrame:
    """Log10 probability of every whole text; a null or empty text is its end token alone."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, tokens, doc in token_blocks(batches, SCORE_TOKENS):
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), *map(pa.array, model.score_tokens(tokens, doc, len(keys)))],
                                             names=[c.split()[0] for c in SCORES.split(", ")])

    return docs.select("doc_id", "text").mapInArrow(score, SCORES)


def document_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score all documents with a model of six sevenths of them; the rest is held out."""
    docs = read_documents(spark, base_dir)
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    model = train_ngram_model(docs.where(~held_out))
    return score_texts(docs, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score", "score")
