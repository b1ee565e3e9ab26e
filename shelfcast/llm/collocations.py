"""Phrases of two to four words that occur together more often than their parts suggest.

Each word opens one window of up to ``LONGEST`` words: itself and the next ones
as lead columns, null after the end of its piece of text.  Only these windows are
counted; a ROLLUP over their columns then sums the counts of all shorter
phrases, since every phrase is the beginning of the windows that start with it.

Most long windows are unique and cannot matter.  Two passes before count hashed
runs of two and of three words; a window ends before a run that is too rare to be
in any candidate.  Frequent runs are marked in a bitmap of bounded size: when it
is too small for the data, more rare windows are shuffled, and the results stay
the same.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfcast.llm.text_arrays import combine, read_documents, split_words, text_chunks, window_hashes, word_hashes
from shelfcast.session import write_table

LONGEST = 4
LEAST_COUNT = 30
CONTAINED_PERCENT = 80  # a phrase is dropped if a longer one has this share of its occurrences
PER_LANGUAGE = 2000
UNKNOWN = "und"
MOST_BITS = 1 << 29     # size of the largest bitmap of frequent runs: 64 MB
SALTS = 64
WORDS = [f"w{i}" for i in range(1, LONGEST + 1)]

ENDS_PIECE = np.zeros(256, dtype=bool)
ENDS_PIECE[[*b".,;:!?", 10, 11, 12, 13]] = True
IN_WORD = ~ENDS_PIECE
IN_WORD[[32, 9]] = False


def is_marked(bitmap: np.ndarray, slots: np.ndarray) -> np.ndarray:
    place = slots & np.uint32(8 * len(bitmap) - 1)
    return (bitmap[place >> np.uint32(3)] >> (place & np.uint32(7)).astype(np.uint8) & 1).astype(bool)


class PieceWords:
    """Words of several texts and the pieces of text that they stand in."""

    def __init__(self, languages: list[str], texts: list) -> None:
        self.words = split_words(texts, IN_WORD)
        self.piece = np.cumsum(ENDS_PIECE[self.words.data])[self.words.starts]
        self.hashes = word_hashes(self.words)
        self.language = np.array([zlib.crc32(name.encode()) for name in languages], dtype=np.uint64)[self.words.doc]

    def spelled(self) -> pa.DictionaryArray:
        """The words themselves, equal ones under one number."""
        words = self.words
        letters = words.data[IN_WORD[words.data]]
        offsets = np.concatenate([[0], np.cumsum(words.ends - words.starts)])
        return pa.LargeStringArray.from_buffers(
            len(words.starts), pa.py_buffer(offsets), pa.py_buffer(letters)).dictionary_encode()

    def runs(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """A slot for the run of ``length`` words from each word on, and whether one piece holds all of it."""
        hashes = window_hashes(self.hashes, length)
        slots = combine(hashes, self.language[:len(hashes)]) >> np.uint64(32)
        return slots.astype(np.uint32), self.piece[length - 1:] == self.piece[:len(hashes)]

    def frequent_runs(self, length: int, bitmap: np.ndarray) -> np.ndarray:
        slots, inside = self.runs(length)
        return inside & is_marked(bitmap, slots)


def count_runs(docs: DataFrame, length: int, marked: Broadcast | None = None) -> DataFrame:
    """Occurrences of all runs of ``length`` words by slot; only runs whose own parts are ``marked``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for languages, texts in text_chunks(batches, key="lang"):
            words = PieceWords(languages, texts)
            slots, wanted = words.runs(length)
            if marked:
                parts = words.frequent_runs(length - 1, marked.value)
                wanted &= parts[:-1] & parts[1:]
            slots, n = np.unique(slots[wanted].view(np.int32), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(n)], names=["slot", "n"])

    return docs.mapInArrow(count, "slot int, n long").groupBy("slot").agg(F.sum("n").alias("n"))


def mark_frequent(runs: DataFrame) -> np.ndarray:
    """A bitmap with a bit for every frequent slot; its size is a power of two up to ``MOST_BITS``."""
    slots = write_table(runs.where(F.col("n") >= LEAST_COUNT).select("slot"), "frequent_runs")
    bits = 1 << 16
    while bits < min(MOST_BITS, 16 * slots.count()):
        bits *= 2
    place = F.pmod(F.col("slot").cast("long"), F.lit(bits)) + 1  # Spark's bitmaps number their bits from 1
    parts = slots.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    marked = np.zeros(bits // 8, dtype=np.uint8)
    for part, found in parts.toLocalIterator():
        at = (part - 1) * len(found)
        marked[at:at + len(found)] = np.frombuffer(found, dtype=np.uint8)[:len(marked)]
    return marked


def longest_windows(docs: DataFrame, pairs: Broadcast, triples: Broadcast) -> DataFrame:
    """The window that starts at each word, as lang, w1 to w4 and the number of its occurrences."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for languages, texts in text_chunks(batches, key="lang"):
            words = PieceWords(languages, texts)
            spelled = words.spelled()
            codes = np.append(spelled.indices.to_numpy(), np.zeros(LONGEST, dtype=np.int32))
            n = len(codes) - LONGEST
            names = pa.array(languages).dictionary_encode()
            goes_on = np.zeros((LONGEST, n), dtype=bool)  # whether the window from each word on has a word at this lead
            goes_on[0] = True
            two, three = words.frequent_runs(2, pairs.value), words.frequent_runs(3, triples.value)
            goes_on[1, :len(two)] = two
            for lead in range(2, LONGEST):
                goes_on[lead, :max(0, n - lead)] = three[lead - 2:]
            goes_on = np.logical_and.accumulate(goes_on)
            columns = {"lang": pa.array(names.indices.to_numpy()[words.words.doc])} | {
                name: pa.array(codes[lead:n + lead], mask=~goes_on[lead]) for lead, name in enumerate(WORDS)}
            counted = pa.table(columns).group_by(list(columns), use_threads=False).aggregate([([], "count_all")])
            texts_of = [names.dictionary.take(counted["lang"])] + [spelled.dictionary.take(counted[name]) for name in WORDS]
            yield from pa.table([*(t.cast(pa.string()) for t in texts_of), counted["count_all"]],
                                names=["lang", *WORDS, "n"]).to_batches()

    return docs.mapInArrow(count, f"lang string, {', '.join(f'{w} string' for w in WORDS)}, n long")


def count_phrases(docs: DataFrame) -> DataFrame:
    """lang, words and occurrences of every phrase with ``LEAST_COUNT`` or more; no words: all words of the language."""
    share = docs.sparkSession.sparkContext.broadcast
    pairs = share(mark_frequent(count_runs(docs, 2)))
    triples = share(mark_frequent(count_runs(docs, 3, pairs)))
    windows = longest_windows(docs, pairs, triples).groupBy("lang", *WORDS).agg(F.sum("n").alias("n"))
    sums = windows.rollup("lang", *WORDS).agg(F.sum("n").alias("f"), F.grouping_id().alias("summed"))
    # ``summed`` has a bit for every column that ROLLUP left out, the last column's first.
    length = LONGEST - F.length(F.regexp_replace(F.bin("summed"), "0", ""))
    words = F.array_compact(F.array(*WORDS))
    whole = sums.where("lang IS NOT NULL").select("lang", words.alias("words"), "f", length.alias("length"))
    return whole.where((F.size("words") == F.col("length")) & ((F.col("f") >= LEAST_COUNT) | (F.col("length") == 0)))


def _phrase(start: str, length: str) -> F.Column:
    return F.expr(f"array_join(slice(words, {start}, {length}), ' ')")


def score_cuts(phrases: DataFrame) -> DataFrame:
    """Each phrase of two or more words with the counts l and r of its weakest cut, and its score."""
    counts = phrases.select("lang", _phrase("1", "length").alias("phrase"), "f")
    cuts = phrases.where("length > 1").withColumn("k", F.explode(F.expr("sequence(1, length - 1)"))).select(
        "lang", _phrase("1", "length").alias("phrase"), F.col("f").alias("a"), "k",
        _phrase("1", "k").alias("left"), _phrase("k + 1", "length - k").alias("right"))
    scored = (cuts.join(counts.toDF("lang", "left", "l"), ["lang", "left"])
              .join(counts.toDF("lang", "right", "r"), ["lang", "right"])
              .withColumn("score", F.expr("2000000 * CAST(a AS DECIMAL(20, 0)) DIV (l + r)")))
    return scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")).select(
        "lang", "phrase", "a", "cut.l", "cut.r", "cut.score")


def inner_phrases(phrases: DataFrame) -> DataFrame:
    """For each phrase inside longer ones, the count of the most frequent of these."""
    inside = phrases.where("length > 2").withColumn("size", F.explode(F.expr("sequence(2, length - 1)"))).withColumn(
        "start", F.explode(F.expr("sequence(1, length - size + 1)")))
    return inside.groupBy("lang", _phrase("start", "size").alias("phrase")).agg(F.max("f").alias("longer"))


def best_per_language(scored: DataFrame, limit: int) -> DataFrame:
    """The ``limit`` best phrases of each language with their rank.

    A share of the phrases is ranked first, so that no task sorts a whole language.
    """
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    share = scored.withColumn("share", F.pmod(F.xxhash64("phrase"), F.lit(SALTS)))
    for keys in (["lang", "share"], ["lang"]):
        share = share.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).where(
            F.col("rank") <= limit)
    return share.drop("share")


def mine_collocations(docs: DataFrame, limit: int = PER_LANGUAGE) -> DataFrame:
    """The best phrases of each language, by the score of their weakest cut.

    Phrases that occur mostly inside one longer phrase are left out.  A null
    language counts as ``und``; null and empty texts have no words; repeated rows
    count each; other columns are not read.  An empty table gives an empty result.
    """
    docs = docs.select(F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"), "text")
    phrases = write_table(count_phrases(docs), "phrase_counts")
    totals = phrases.where("length = 0").select("lang", F.col("f").alias("n"))
    kept = score_cuts(phrases).join(inner_phrases(phrases), ["lang", "phrase"], "left").where(
        F.coalesce(100 * F.col("longer") < CONTAINED_PERCENT * F.col("a"), F.lit(True)))
    return best_per_language(kept, limit).join(totals, "lang").select(
        "lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The best phrases of each language among all documents."""
    return mine_collocations(read_documents(spark, base_dir))
