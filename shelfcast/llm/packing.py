"""Best-fit packing of tokenized documents into fixed-length training sequences.

The plan is made on the histogram of piece lengths, which has at most one entry
per possible length however many documents there are.  Pieces then take the
planned slots by their rank among pieces of the same length.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfcast.llm.text_arrays import read_documents, text_chunks
from shelfcast.llm.token_cache import TOKENIZED_BYTES, worker_tokenizer
from shelfcast.session import write_table

SEQUENCE_TOKENS = 4096
END_ID = 1
TOKENIZER_FILE = "word_bpe_49k.json"

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, part int, nth long"
PLACED = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"


def plan_slots(histogram: dict[int, int], capacity: int) -> np.ndarray:
    """Place lengths, longest first, each into the fullest open sequences it fits.

    Returns rows (length, first rank, first sequence, offset): pieces of that
    length from that rank on go to consecutive sequences at that offset.  Equal
    placements are handled as one group, so the work depends on the number of
    different lengths, not on the number of pieces.
    """
    free: dict[int, list[tuple[int, int]]] = defaultdict(list)  # room left -> (first sequence, sequences)
    rooms: list[int] = []
    rows = []
    sequences = 0
    for length in sorted(histogram, reverse=True):
        rank, left = 0, histogram[length]
        while left:
            i = bisect_left(rooms, length)
            if i == len(rooms):
                opened = -(-left // (capacity // length))
                free[capacity].append((sequences, opened))
                insort(rooms, capacity)
                sequences += opened
                continue
            room = rooms[i]
            first, count = free[room].pop()
            used = min(count, left)
            if used < count:
                free[room].append((first + used, count - used))
            elif not free[room]:
                rooms.pop(i)
            rows.append((length, rank, first, capacity - room))
            if room > length:
                if not free[room - length]:
                    insort(rooms, room - length)
                free[room - length].append((first, used))
            rank += used
            left -= used
    return np.array(sorted(rows), dtype=np.int64).reshape(-1, 4)


def tokenize_pieces(docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int) -> DataFrame:
    """Cut every document's ids (with the end id) into pieces of at most ``capacity``.

    ``nth`` counts earlier pieces of the same length in the same task, ``part``.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = worker_tokenizer(tokenizer_path, keeps_space=False)
        part = TaskContext.get().partitionId()
        seen: Counter[int] = Counter()
        for keys, texts in text_chunks(batches, max_bytes=TOKENIZED_BYTES):
            ids, offsets = tokenizer.encode(texts, end_id)
            rows = []
            for key, begin, end in zip(keys, offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
                for piece, at in enumerate(range(begin, end, capacity)):
                    length = min(capacity, end - at)
                    rows.append((key, piece, at - begin, length, zlib.crc32(ids[at:at + length]), part, seen[length]))
                    seen[length] += 1
            columns = zip(*rows, strict=True)
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                                             names=[c.split()[0] for c in PIECES.split(", ")])

    return docs.select("doc_id", "text").mapInArrow(cut, PIECES)


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = SEQUENCE_TOKENS,
                   end_id: int = END_ID) -> DataFrame:
    """Pack all documents into sequences of at most ``capacity`` tokens; one row per piece.

    A null or empty text is its end id alone.  Repeated rows are packed each.
    An empty table gives an empty table.  Only documents longer than a sequence
    are cut.
    """
    pieces = write_table(tokenize_pieces(docs, tokenizer_path, capacity, end_id), "pieces")
    counts = write_table(pieces.groupBy("part", "length").agg(F.count("*").alias("n")), "piece_counts")
    histogram = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = plan_slots(histogram, capacity)
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("part", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    ranked = pieces.join(before, ["part", "length"]).select(
        "doc_id", "piece", "start", "length", "ids_crc32", (F.col("before") + F.col("nth")).alias("rank"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = {length: i for i, length in reversed(list(enumerate(plan[:, 0].tolist())))}
        sizes = Counter(plan[:, 0].tolist())
        for batch in batches:
            length, rank = (batch.column(c).to_numpy() for c in ("length", "rank"))
            row = np.empty(len(length), dtype=np.int64)
            for value in np.unique(length).tolist():
                mine = length == value
                begin = first[value]
                ranks = plan[begin:begin + sizes[value], 1]
                row[mine] = begin + np.searchsorted(ranks, rank[mine], side="right") - 1
            slot = plan[row]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:5], pa.array(slot[:, 2] + rank - slot[:, 1]), pa.array(slot[:, 3])],
                names=[c.split()[0] for c in PLACED.split(", ")])

    return ranked.mapInArrow(place, PLACED)


def packed_documents(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into sequences of 4096 tokens; ``tokenizer_dir`` defaults to TOKENIZER_DIR."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return pack_documents(read_documents(spark, base_dir), path)
