"""Vectors in shards of bounded size, each with a search tree, searched by blocks of queries.

Components become ``floor(256 * x)``, so inner products are integers: they do
not depend on the order of summation, and equal scores are equal everywhere.
Every shard is saved once in the shared folder; a search task takes a block of
queries from shard to shard and carries each query's results along, so what one
shard has found lets the next ones skip more of their nodes.

Rows without an id or vector, or with a null, infinite or NaN component, take no
part.  Missing components of shorter vectors count as 0.  Of rows with the same
id one counts: the first by label, then by vector.
"""

from __future__ import annotations

import heapq
import io
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.shared_arrays import save_array
from shelfcast.session import cpu_partitions, new_output_path, ship_package, write_table

SCALE = 256
QUERY_BLOCK = 2048  # queries searched together at most
LEAST_BLOCK = 32    # fewer queries are not worth reading all shards for
NONE = -(2 ** 63 - 1)  # below every score
EXACT_FLOAT = 2.0 ** 53

Shard = dict[str, np.ndarray]


def _to_matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Integer vectors as rows of floats, shorter ones filled up with zeros."""
    lists = column.combine_chunks()
    size = np.diff(lists.offsets.to_numpy())
    out = np.zeros((len(size), size.max(initial=1)))
    values = np.floor(SCALE * lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64))
    out[np.arange(out.shape[1]) < size[:, None]] = values
    return out


def _one_row_per_id(shard: Shard) -> Shard:
    order = np.lexsort((shard["labels"], shard["ids"]))
    if (np.diff(shard["ids"][order]) == 0).any():
        order = np.lexsort((*shard["vectors"].T[::-1], shard["labels"], shard["ids"]))
    order = order[np.append(True, np.diff(shard["ids"][order]) != 0)]
    return {name: values[order] for name, values in shard.items()}


def fit_width(vectors: np.ndarray, width: int) -> np.ndarray:
    """Cut or fill up with zeros; either leaves inner products with vectors of that width as they are."""
    missing = max(0, width - vectors.shape[1])
    return np.pad(vectors[:, :width], ((0, 0), (0, missing)))


def inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact integer inner products of all rows of ``a`` with all rows of ``b``."""
    limit = np.sqrt((a ** 2).sum(axis=1).max(initial=0) * (b ** 2).sum(axis=1).max(initial=0))
    if limit < EXACT_FLOAT:
        return (a @ b.T).astype(np.int64)
    if limit < 2.0 ** 62:
        return a.astype(np.int64) @ b.T.astype(np.int64)
    raise OverflowError("inner products of these vectors do not fit 64-bit integers")


class BestMatches:
    """The ``k`` best candidates of every query: higher scores first, then smaller ids."""

    def __init__(self, queries: int, k: int, least: np.ndarray | None = None) -> None:
        self.scores = np.full((queries, k), NONE)
        self.ids = np.full((queries, k), 2 ** 63 - 1)
        self.least = np.full(queries, NONE) if least is None else least

    def wanted(self, rows: np.ndarray) -> np.ndarray:
        """Scores below these cannot change the result any more."""
        return np.maximum(self.scores[rows, -1], self.least[rows])

    def offer(self, rows: np.ndarray, ids: np.ndarray, scores: np.ndarray, allowed: np.ndarray) -> None:
        """Take in a matrix of scores, one row for each of the queries ``rows`` and one column per candidate."""
        at, column = np.nonzero(allowed & (scores >= self.wanted(rows)[:, None]))
        if not len(at):
            return
        k = self.scores.shape[1]
        changed = np.unique(at)
        query = np.concatenate([np.repeat(changed, k), at])
        score = np.concatenate([self.scores[rows[changed]].ravel(), scores[at, column]])
        found = np.concatenate([self.ids[rows[changed]].ravel(), ids[column]])
        order = np.lexsort((found, -score, query))
        top = order[np.searchsorted(query[order], changed)[:, None] + np.arange(k)]
        self.scores[rows[changed]], self.ids[rows[changed]] = score[top], found[top]

    def found(self) -> tuple[np.ndarray, np.ndarray]:
        """Query and place of every result."""
        return np.nonzero(self.scores != NONE)


class TreeNodes:
    """Nodes of a search tree, children side by side, and the order in which leaves list the shard's rows."""

    def __init__(self) -> None:
        self.centres: list[np.ndarray] = []
        self.numbers: list[list] = []
        self.rows: list[np.ndarray] = []
        self.placed = 0

    def add(self, centre: np.ndarray, radius: float) -> int:
        self.centres.append(centre)
        self.numbers.append([radius, 0, 0, 0, 0])
        return len(self.numbers) - 1

    def set_children(self, node: int, begin: int) -> None:
        self.numbers[node][1:3] = begin, len(self.numbers)

    def set_rows(self, node: int, rows: np.ndarray) -> None:
        self.numbers[node][3:5] = self.placed, self.placed + len(rows)
        self.rows.append(rows)
        self.placed += len(rows)

    def arrays(self, shard: Shard) -> Shard:
        """The shard with its rows in leaf order and the nodes beside them."""
        order = np.concatenate(self.rows)
        numbers = np.array(self.numbers)
        return {name: values[order] for name, values in shard.items()} | {
            "centres": np.array(self.centres), "radii": numbers[:, 0], "spans": numbers[:, 1:].astype(np.int64)}


def search_best_first(shard: Shard, queries: int, reach: Callable[[int, np.ndarray], np.ndarray], best: BestMatches,
                      verify: Callable[[slice, np.ndarray], None]) -> None:
    """Visit nodes by falling upper bound of the score; each node only with queries that it can still serve.

    ``reach(node, rows)`` bounds the scores of the queries ``rows`` inside a node;
    ``verify(span, rows)`` compares them with a leaf's rows.
    """
    everyone = np.arange(queries)
    waiting = [(0.0, 0, everyone, reach(0, everyone))]
    while waiting:
        _, node, rows, bound = heapq.heappop(waiting)
        rows = rows[bound >= best.wanted(rows)]
        if not len(rows):
            continue
        first_child, last_child, begin, end = shard["spans"][node]
        if end > begin:
            verify(slice(begin, end), rows)
        for child in range(first_child, last_child):
            bound = reach(child, rows)
            heapq.heappush(waiting, (-bound.max(), child, rows, bound))


def save_shards(rows: DataFrame, is_query: Column, build: Callable[[Shard], Shard],
                shard_bytes: int) -> tuple[str, int, DataFrame]:
    """Save all rows in shards of about ``shard_bytes``; returns their folder, their number and the query rows.

    ``rows`` has vec_id, embedding and label (a constant where labels do not matter).
    """
    ship_package(rows.sparkSession)
    x = F.col("embedding")
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    usable = rows.select(F.col("vec_id").cast("long"), x.cast("array<double>").alias("embedding"),
                         F.col("label").cast("long"), F.coalesce(is_query, F.lit(False)).alias("is_query")).where(
        F.col("vec_id").isNotNull() & F.col("label").isNotNull() & x.isNotNull() & finite)
    n, width = usable.agg(F.count("*"), F.max(F.size("embedding"))).first()
    shards = -(-n * 8 * max(1, width or 1) // shard_bytes)
    folder = new_output_path(rows.sparkSession, "vector_shards")

    def save(table: pa.Table) -> pa.Table:
        shard = _one_row_per_id({
            "ids": table["vec_id"].to_numpy(), "labels": table["label"].to_numpy(),
            "vectors": _to_matrix(table["embedding"]), "is_query": table["is_query"].to_numpy().astype(bool)})
        chosen = {name: values[shard["is_query"]] for name, values in shard.items()}
        packed = io.BytesIO()
        np.savez(packed, **build({name: shard[name] for name in ("ids", "labels", "vectors")}))
        save_array(folder, str(table["shard"][0].as_py()), np.frombuffer(packed.getbuffer(), dtype=np.uint8))
        return pa.table({"vec_id": chosen["ids"], "label": chosen["labels"],
                         "vector": pa.array(list(chosen["vectors"]), pa.list_(pa.float64()))})

    queries = usable.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(max(1, shards)))).groupBy("shard").applyInArrow(
        save, "vec_id long, label long, vector array<double>")
    return folder, shards, write_table(queries, "vector_queries")


def load_shards(folder: str, shards: int, first: int) -> Iterator[Shard]:
    """All shards one after the other, from ``first`` on, so that tasks do not read the same file at once."""
    for i in range(shards):
        store, path = fs.FileSystem.from_uri(f"{folder}/{(first + i) % shards}")
        with store.open_input_stream(path) as source:
            yield dict(np.load(io.BytesIO(source.read())))


def search_blocks(queries: DataFrame, search: Callable[[np.ndarray, np.ndarray, np.ndarray], dict], schema: str) -> DataFrame:
    """Run ``search(ids, labels, vectors)`` on blocks of at most ``QUERY_BLOCK`` queries."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [b for b in batches if b.num_rows]
        table = pa.Table.from_batches(held) if held else None
        for at in range(0, table.num_rows if table else 0, QUERY_BLOCK):
            block = table.slice(at, QUERY_BLOCK)
            lists = block["vector"].combine_chunks()
            vectors = np.zeros((len(lists), max(1, max(map(len, lists)))))
            for i, vector in enumerate(lists):
                vectors[i, :len(vector)] = vector.values
            yield pa.RecordBatch.from_pydict(search(block["vec_id"].to_numpy(), block["label"].to_numpy(), vectors))

    n = queries.count()
    blocks = max(-(-n // QUERY_BLOCK), min(cpu_partitions(queries.sparkSession), -(-n // LEAST_BLOCK)), 1)
    return queries.repartition(blocks, "vec_id").mapInArrow(run, schema)
