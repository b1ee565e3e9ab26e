"""Token ids of a corpus as compressed blocks, in document order.

A token folder holds ``frequencies`` (the shared coding table) and ``blocks``.
Each block row carries a self-contained binary block: whole documents, coded
with a range asymmetric numeral system, with lane checkpoints and a checksum,
so blocks and the parts of a block decode independently.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfcast.llm.range_coding import SymbolTable, scale_frequencies
from shelfcast.llm.text_arrays import read_documents, text_chunks
from shelfcast.llm.token_cache import TOKENIZED_BYTES, worker_tokenizer
from shelfcast.session import checkpoint_root, new_output_path

TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 2
BLOCK_TOKENS = 1 << 20
MAGIC = b"TOKB"
BLOCKS = "part int, before long, n_tokens long, data binary"  # before: ids earlier in the same part
_HEAD = struct.Struct("<4sIQQII")  # magic, crc32 of the rest, documents, tokens, checkpoints, lanes


def pack_block(doc_ids: np.ndarray, counts: np.ndarray, ids: np.ndarray, table: SymbolTable) -> bytes:
    """One block: header, document ids and token counts, checkpoints, coded words."""
    words, positions, states = table.encode(ids)
    body = b"".join(a.tobytes() for a in (doc_ids.astype("<i8"), counts.astype("<i8"), positions.astype("<i8"),
                                          states.astype("<u8"), words.astype("<u4")))
    return _HEAD.pack(MAGIC, zlib.crc32(body), len(doc_ids), len(ids), *states.shape) + body


def unpack_block(block: bytes, table: SymbolTable, checkpoint: int = 0) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(document ids, token counts, token ids from ``checkpoint`` on); raises on a damaged block."""
    magic, crc, docs, tokens, checkpoints, lanes = _HEAD.unpack_from(block)
    if magic != MAGIC or zlib.crc32(memoryview(block)[_HEAD.size:]) != crc:
        raise ValueError("damaged token block")
    at = _HEAD.size
    parts = []
    for kind, n in (("<i8", docs), ("<i8", docs), ("<i8", checkpoints), ("<u8", checkpoints * lanes)):
        parts.append(np.frombuffer(block, dtype=kind, count=n, offset=at))
        at += 8 * n
    words = np.frombuffer(block, dtype="<u4", offset=at)
    ids = table.decode(tokens, words, parts[2], parts[3].reshape(checkpoints, lanes), checkpoint)
    return parts[0], parts[1], ids


def _tokenize(docs: DataFrame, tokenizer_path: str, end_id: int) -> DataFrame:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = worker_tokenizer(tokenizer_path, keeps_space=True)
        for keys, texts in text_chunks(batches, max_bytes=TOKENIZED_BYTES):
            ids, offsets = tokenizer.encode(texts, end_id)
            data = ids.astype("<u2" if ids.max() < 1 << 16 else "<u4")
            wide = data.itemsize
            binary = pa.Array.from_buffers(pa.binary(), len(keys), [
                None, pa.py_buffer((offsets * wide).astype(np.int32)), pa.py_buffer(data)])
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys, pa.int64()), pa.array(np.full(len(keys), wide, dtype=np.int32)), binary],
                names=["doc_id", "width", "ids"])

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, width int, ids binary")


def _row_ids(batch: pa.RecordBatch) -> list[np.ndarray]:
    return [np.frombuffer(b, dtype=f"<u{w}") for w, b in
            zip(batch.column("width").to_pylist(), batch.column("ids").to_pylist(), strict=True)]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(1, dtype=np.int64)
    for batch in batches:
        if batch.num_rows:
            new = np.bincount(np.concatenate(_row_ids(batch)))
            counts = np.pad(counts, (0, max(0, len(new) - len(counts))))
            counts[:len(new)] += new
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], names=["id", "n"])


def write_token_files(docs: DataFrame, tokenizer_path: str, folder: str, end_id: int = END_ID) -> None:
    """Tokenize all documents and write their ids to ``folder`` in ascending ``doc_id`` order.

    A null or empty text is its end id alone; repeated rows are written each;
    documents without an id come first; an empty table gives a folder without blocks.
    """
    spark = docs.sparkSession
    tokens_path = new_output_path(spark, "token_ids")
    _tokenize(docs, tokenizer_path, end_id).write.option("compression", "zstd").parquet(tokens_path)
    tokens = spark.read.parquet(tokens_path)
    counted = tokens.select("width", "ids").mapInArrow(_count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
    used = counted.toPandas()  # one row per id of the vocabulary
    counts = np.zeros(int(used["id"].max()) + 1 if len(used) else 1, dtype=np.int64)
    counts[used["id"]] = used["n"]
    frequencies = scale_frequencies(counts)
    spark.createDataFrame([(frequencies.astype("<i8").tobytes(),)], "frequencies binary").coalesce(1).write.parquet(
        f"{folder}/frequencies")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = SymbolTable(frequencies)
        part, before = TaskContext.get().partitionId(), 0
        keys: list[int | None] = []
        rows: list[np.ndarray] = []
        size = 0

        def close() -> pa.RecordBatch:
            doc_ids = np.array([np.iinfo(np.int64).min if k is None else k for k in keys], dtype=np.int64)
            lengths = np.fromiter(map(len, rows), dtype=np.int64, count=len(rows))
            packed = pack_block(doc_ids, lengths, np.concatenate(rows), table)
            return pa.RecordBatch.from_arrays(
                [pa.array([part], pa.int32()), pa.array([before], pa.int64()), pa.array([size], pa.int64()),
                 pa.array([packed], pa.binary())], names=["part", "before", "n_tokens", "data"])

        for batch in batches:
            for key, ids in zip(batch.column("doc_id").to_pylist(), _row_ids(batch), strict=True):
                keys.append(key)
                rows.append(ids)
                size += len(ids)
                if size >= BLOCK_TOKENS:
                    yield close()
                    keys, rows, size, before = [], [], 0, before + size
        if keys:
            yield close()

    ordered = tokens.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(encode, BLOCKS).write.option(
        "compression", "none").parquet(f"{folder}/blocks")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Decode a token folder: one row per document with its ids (little-endian uint32) and where they start."""
    frequencies = np.frombuffer(spark.read.parquet(f"{folder}/frequencies").first()[0], dtype="<i8")
    blocks = spark.read.schema(BLOCKS).parquet(f"{folder}/blocks")
    parts = blocks.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("part_start"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = SymbolTable(frequencies)
        for batch in batches:
            for start, data in zip(batch.column("start"), batch.column("data"), strict=True):
                doc_ids, counts, ids = unpack_block(data.as_py(), table)
                ends = np.cumsum(counts)
                binary = pa.Array.from_buffers(pa.large_binary(), len(counts), [
                    None, pa.py_buffer(np.concatenate([[0], ends * 4]).astype(np.int64)), pa.py_buffer(ids)])
                keys = pa.array(doc_ids, mask=doc_ids == np.iinfo(np.int64).min)
                yield pa.RecordBatch.from_arrays(
                    [keys, pa.array(start.as_py() + ends - counts), pa.array(counts), binary.cast(pa.binary())],
                    names=["doc_id", "start", "n_tokens", "ids"])

    # One row per part is small enough for every task.
    return blocks.join(F.broadcast(starts), "part").select((F.col("part_start") + F.col("before")).alias("start"),
                                                           "data").mapInArrow(decode, "doc_id long, start long, n_tokens long, ids binary")


def token_file_report(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the token files of all documents, read them back, and report each document's place and checksum.

    ``tokenizer_dir`` defaults to TOKENIZER_DIR.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    docs = read_documents(spark, base_dir)
    checkpoint_root(spark)
    folder = new_output_path(spark, "token_files")
    write_token_files(docs, path, folder)
    return read_token_files(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
