"""Near-duplicate texts by circulant MinHash, checked on full shingle sets.

Two permutations make the whole signature: the first scatters a text's shingles,
the second, shifted by one more place for each coordinate, gives the minimum of
that coordinate.  Texts that agree on a band of coordinates meet in a bucket.
Texts with equal shingle sets count once.  In every bucket each text is compared
with one centre; only where that leaves a bucket in several components are its
texts compared with each other, in blocks of bounded size.  Every link is
confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.components import connected_components
from shelfcast.llm.text_arrays import (
    combine, mix, read_documents, split_words, text_chunks, window_hashes, word_hashes)
from shelfcast.session import broadcast_if_small, write_table

PERCENT = 80          # texts with at least this Jaccard similarity are linked
BANDS, ROWS = 40, 6   # a pair at 80 % misses all bands with probability 5e-6
# Of 240 coordinates a pair at 80 % shares 192 on average, with a deviation of 6.2; fewer than 155 rules it out.
LEAST_SHARED = 155
BLOCK = 2000          # texts of a bucket compared with each other in one step

PROFILE = "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>, sketch binary"
_SHINGLE_BITS = np.uint64(16)  # a chunk has fewer than 2**16 texts; shingles keep 48 bits


def shingle_sets(texts: list, width: int) -> tuple[np.ndarray, np.ndarray]:
    """(text number, shingle) of every distinct shingle, sorted; a shorter text is one shingle."""
    words = split_words(texts)
    hashes = word_hashes(words)
    counts, first = words.counts, words.first[:-1]
    windows = window_hashes(hashes, width)
    whole = np.arange(len(windows)) + width <= words.first[words.doc[:len(windows)] + 1]
    doc, shingle = [words.doc[:len(windows)][whole]], [windows[whole]]
    for length in range(1, width):
        short = np.flatnonzero(counts == length)
        if len(short):
            doc.append(short)
            shingle.append(combine(window_hashes(hashes, length)[first[short]], np.uint64(length)))
    low = np.uint64(64) - _SHINGLE_BITS
    keys = np.concatenate(doc).astype(np.uint64) << low | np.concatenate(shingle) >> _SHINGLE_BITS
    keys.sort()
    keys = keys[np.append(True, keys[1:] != keys[:-1])] if len(keys) else keys
    return (keys >> low).astype(np.int64), keys & ((np.uint64(1) << low) - np.uint64(1))


def signatures(shingles: np.ndarray, begin: np.ndarray, size: int) -> np.ndarray:
    """Circulant MinHash: one row of ``size`` minima for each text, whose shingles start at ``begin``."""
    scattered = (mix(shingles) >> np.uint64(32)).astype(np.uint32)
    out = np.empty((len(begin), size), dtype=np.uint32)
    x, y = np.empty_like(scattered), np.empty_like(scattered)
    for k in range(size):
        np.add(scattered, np.uint32(k + 1), out=x)
        for shift, factor in ((16, 0x7FEB352D), (15, 0x846CA68B)):
            np.right_shift(x, shift, out=y)
            np.bitwise_xor(x, y, out=x)
            np.multiply(x, np.uint32(factor), out=x)
        out[:, k] = np.minimum.reduceat(x, begin)
    return out


def profile_texts(docs: DataFrame, width: int) -> DataFrame:
    """Set size, set fingerprint, band keys and one-byte sketch of every text."""

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, texts in text_chunks(batches):
            doc, shingles = shingle_sets(texts, width)
            used, begin, sizes = np.unique(doc, return_index=True, return_counts=True)
            n = np.zeros(len(texts), dtype=np.int64)
            set_a, set_b = np.zeros((2, len(texts)), dtype=np.uint64)
            bands = np.zeros((len(texts), BANDS), dtype=np.uint64)
            sketch = np.zeros((len(texts), BANDS * ROWS), dtype=np.uint8)
            if len(used):
                n[used] = sizes
                set_a[used] = np.add.reduceat(mix(shingles + np.uint64(1)), begin)
                set_b[used] = np.add.reduceat(mix(~shingles), begin)
                found = signatures(shingles, begin, BANDS * ROWS)
                sketch[used] = found & 255
                band = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (len(used), BANDS))
                for row in range(ROWS):
                    band = combine(band, found[:, row::ROWS].astype(np.uint64))
                bands[used] = band
            yield pa.RecordBatch.from_arrays([
                pa.array(keys, pa.int64()), pa.array(n), pa.array(set_a.view(np.int64)), pa.array(set_b.view(np.int64)),
                pa.ListArray.from_arrays(pa.array(np.arange(len(texts) + 1) * BANDS, pa.int32()),
                                         pa.array(bands.view(np.int64).ravel())),
                pa.array([s.tobytes() for s in sketch], pa.binary())],
                names=[c.split()[0] for c in PROFILE.split(", ")])

    return docs.select("doc_id", "text").mapInArrow(profile, PROFILE)


def _sketches(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype=np.uint8).reshape(-1, BANDS * ROWS)


def _bands(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(-1, BANDS)


def _alike_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        shared = (_sketches(batch.column("sketch_a")) == _sketches(batch.column("sketch_b"))).sum(axis=1)
        yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), pa.array(shared.astype(np.int64))],
                                         names=["a", "b", "shared"])


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows of one bucket at a time, from rows sorted by ``bucket``."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        bucket = batch.column("bucket").to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(bucket)) + 1).tolist(), len(bucket)]
        for begin, end in zip(cuts[:-1], cuts[1:], strict=True):
            if end > begin:
                if held and held[0].column("bucket")[0].as_py() != bucket[begin]:
                    yield pa.Table.from_batches(held)
                    held = []
                held.append(batch.slice(begin, end - begin))
    if held:
        yield pa.Table.from_batches(held)


def _with_open_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of every bucket, the texts whose sketch is close to one of another component.

    A pair that shares several buckets counts in the first of them only.
    """
    for table in _groups(batches):
        rows = table.combine_chunks().to_batches()[0]
        component, size = (rows.column(c).to_numpy() for c in ("component", "n_shingles"))
        sketch, bands, band = _sketches(rows.column("sketch")), _bands(rows.column("bands")), rows.column("band")[0].as_py()
        found = np.zeros(len(size), dtype=bool)
        for i in range(len(size) - 1):
            other = i + 1 + np.flatnonzero((component[i + 1:] != component[i]) & (
                100 * np.minimum(size[i + 1:], size[i]) >= PERCENT * np.maximum(size[i + 1:], size[i])))
            other = other[(sketch[other] == sketch[i]).sum(axis=1) >= LEAST_SHARED]
            other = other[(bands[other] == bands[i]).argmax(axis=1) == band]
            found[other] = True
            found[i] |= len(other) > 0
        if found.any():
            yield rows.select(["bucket", "doc_id", "component"]).filter(pa.array(found))


def _link_buckets(width: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Links between components, from the full shingle sets of a bucket's texts; one for each joined pair."""

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _groups(batches):
            ids, component = table["doc_id"].to_numpy(), table["component"].to_numpy().copy()
            doc, shingles = shingle_sets([t.encode() for t in table["text"].to_pylist()], width)
            _, shingles = np.unique(shingles, return_inverse=True)
            begin = np.searchsorted(doc, np.arange(len(ids) + 1))
            size = np.diff(begin)
            inside = np.zeros(len(doc), dtype=bool)
            links = []
            for i in range(len(ids)):
                mine = shingles[begin[i]:begin[i + 1]]
                inside[mine] = True
                both = np.add.reduceat(inside[shingles], begin[:-1], dtype=np.int64)
                inside[mine] = False
                linked = np.flatnonzero((100 * both >= PERCENT * (size + size[i] - both)) & (component != component[i]))
                for other in linked:
                    if component[other] != component[i]:
                        links.append((min(ids[i], ids[other]), max(ids[i], ids[other])))
                        component[component == component[other]] = component[i]
            if links:
                a, b = zip(*links, strict=True)
                yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

    return link


def texts_of(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """One row for each of ``ids`` with its text."""
    wanted = write_table(ids.distinct(), "wanted")
    return write_table(docs.join(broadcast_if_small(wanted), "doc_id", "left_semi").dropDuplicates(["doc_id"]), "compared")


def confirm_links(pairs: DataFrame, docs: DataFrame, width: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are at least ``PERCENT`` similar."""

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size = np.cumsum([len(x.as_py()) + len(y.as_py()) for x, y in zip(batch["text_a"], batch["text_b"], strict=True)])
            cuts = np.unique(np.searchsorted(size, np.arange(0, size[-1] + 1, 2_000_000))) if len(size) else []
            for begin, end in zip(cuts, [*cuts[1:], len(size)], strict=True):
                part = batch.slice(begin, end - begin)
                sets = []
                for side in ("text_a", "text_b"):
                    doc, shingle = shingle_sets([t.encode() for t in part[side].to_pylist()], width)
                    sets.append(doc.astype(np.uint64) << np.uint64(48) | shingle)
                n_a, n_b, both = (np.bincount((x >> np.uint64(48)).astype(np.int64), minlength=part.num_rows)
                                  for x in (*sets, np.intersect1d(*sets, assume_unique=True)))
                linked = 100 * both >= PERCENT * (n_a + n_b - both)
                yield part.select(["a", "b"]).filter(pa.array(linked))

    texts = texts_of(docs, pairs.select(F.explode(F.array("a", "b")).alias("doc_id")))
    both = pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
    return write_table(both.select("a", "b", "text_a", "text_b").mapInArrow(confirm, "a long, b long"), "links")


def near_duplicates(docs: DataFrame, width: int) -> DataFrame:
    """Per text: its number of distinct ``width``-word shingles and the smallest id it is linked to, however far.

    Null texts and texts without words have no shingles and stay alone.  Copies
    and repeated rows share a component.  Other columns are not read; rows
    without an id are left out.
    """
    docs = docs.select("doc_id", "text").where("doc_id IS NOT NULL")
    profiles = write_table(profile_texts(docs, width), "profiles")
    same_set = ["set_a", "set_b", "n_shingles"]
    classes = write_table(profiles.where("n_shingles > 0").groupBy(*same_set).agg(F.min("doc_id").alias("first")), "classes")
    firsts = profiles.join(classes.select(F.col("first").alias("doc_id")), "doc_id", "left_semi")
    sketches = firsts.select("doc_id", "n_shingles", "sketch")
    members = firsts.select(F.posexplode("bands").alias("band", "bucket"), "doc_id")

    centres = members.groupBy("bucket").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("last")).where("a <> last")
    pairs = members.join(centres, "bucket").where("doc_id <> a").select("a", F.col("doc_id").alias("b")).distinct()
    sized = pairs.join(sketches.toDF("a", "n_a", "sketch_a"), "a").join(sketches.toDF("b", "n_b", "sketch_b"), "b").where(
        100 * F.least("n_a", "n_b") >= PERCENT * F.greatest("n_a", "n_b"))
    likely = sized.select("a", "b", "sketch_a", "sketch_b").mapInArrow(_alike_sketches, "a long, b long, shared long")
    nearest = likely.where(F.col("shared") >= LEAST_SHARED).groupBy("b").agg(
        F.max(F.struct("shared", "a")).alias("best")).select(F.col("best.a").alias("a"), "b")
    links = confirm_links(write_table(nearest, "nearest"), docs, width)
    components = connected_components(links)

    placed = members.join(components.toDF("doc_id", "component"), "doc_id", "left").withColumn(
        "component", F.coalesce("component", "doc_id"))
    unsettled = placed.groupBy("bucket").agg(
        F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("n")).where("low <> high")
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    block = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    compared = (placed.join(unsettled.select("bucket", blocks.alias("blocks")), "bucket")
                .withColumn("block", block).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
                .select(F.xxhash64("bucket", F.least("block", "other"), F.greatest("block", "other")).alias("bucket"),
                        "band", "doc_id", "component")
                .join(firsts.select("doc_id", "n_shingles", "sketch", "bands"), "doc_id"))
    close = write_table(
        compared.repartition("bucket").sortWithinPartitions("bucket")
        .select("bucket", "band", "doc_id", "component", "n_shingles", "sketch", "bands")
        .mapInArrow(_with_open_pairs, "bucket long, doc_id long, component long"), "open_buckets")
    rest = write_table(
        close.join(texts_of(docs, close.select("doc_id")), "doc_id").repartition("bucket").sortWithinPartitions("bucket")
        .select("bucket", "doc_id", "component", "text").mapInArrow(_link_buckets(width), "a long, b long"), "links")
    components = connected_components(links.unionByName(rest))

    found = classes.join(components.toDF("first", "component"), "first", "left").select(
        *same_set, F.coalesce("component", "first").alias("component"))
    return profiles.select("doc_id", *same_set).join(found, same_set, "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def drop_near_duplicates(docs: DataFrame, width: int) -> DataFrame:
    """One row of each near-duplicate group, with all its columns; rows without an id stay."""
    groups = near_duplicates(docs, width).groupBy("doc_id").agg(
        F.min("component_id").alias("component_id"), F.count("*").alias("n"))
    groups = write_table(groups, "groups")
    copies = broadcast_if_small(groups.where("component_id <> doc_id").select("doc_id"))
    repeated = broadcast_if_small(groups.where("component_id = doc_id AND n > 1").select("doc_id"))
    single = docs.join(copies, "doc_id", "left_anti")
    return single.join(repeated, "doc_id", "left_anti").unionByName(
        single.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"])).select(docs.columns)


def duplicate_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents on two-word shingles; the first document of each group is kept."""
    return near_duplicates(read_documents(spark, base_dir), width=2).withColumn(
        "kept", F.col("doc_id") == F.col("component_id"))
