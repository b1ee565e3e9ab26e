"""Exact search for the highest inner products, by ball trees.

A ball holds the rows of a node, so ``q . centre + |q| * radius`` bounds every
score inside.  Nodes are visited by falling bound and skipped once a query has
``k`` better results, those of earlier shards included.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.vector_shards import (
    BestMatches, Shard, TreeNodes, fit_width, inner_products, load_shards, save_shards, search_best_first, search_blocks)

SHARD_BYTES = 8_000_000
LEAF_ROWS = 256


def build_ball_tree(shard: Shard) -> Shard:
    """Halve the rows along the line between two far ones until ``LEAF_ROWS`` are left or all are equal."""
    vectors, nodes = shard["vectors"], TreeNodes()

    def add(rows: np.ndarray) -> tuple[int, np.ndarray, np.ndarray]:
        centre = vectors[rows].mean(axis=0)
        distance = np.sqrt(((vectors[rows] - centre) ** 2).sum(axis=1))
        return nodes.add(centre, distance.max()), rows, distance

    growing = [add(np.arange(len(vectors)))]
    while growing:
        node, rows, distance = growing.pop()
        if len(rows) <= LEAF_ROWS or distance.max() == 0:
            nodes.set_rows(node, rows)
            continue
        far = vectors[rows[distance.argmax()]]
        opposite = vectors[rows[((vectors[rows] - far) ** 2).sum(axis=1).argmax()]]
        halves = np.split(rows[np.argsort(vectors[rows] @ (far - opposite), kind="stable")], [len(rows) // 2])
        children = [add(half) for half in halves]
        nodes.set_children(node, children[0][0])
        growing += children
    return nodes.arrays(shard)


def search_ball_tree(shard: Shard, ids: np.ndarray, vectors: np.ndarray, best: BestMatches) -> None:
    """Take the shard's best candidates for each query into ``best``; a query never finds its own row."""
    vectors = fit_width(vectors, shard["vectors"].shape[1])
    length = np.sqrt((vectors ** 2).sum(axis=1))
    margin = 1 + 1e-9 * length * np.sqrt((shard["vectors"] ** 2).sum(axis=1).max())  # above all rounding errors

    def reach(node: int, rows: np.ndarray) -> np.ndarray:
        return vectors[rows] @ shard["centres"][node] + length[rows] * shard["radii"][node] + margin[rows]

    def verify(span: slice, rows: np.ndarray) -> None:
        others = shard["ids"][span]
        best.offer(rows, others, inner_products(vectors[rows], shard["vectors"][span]), others != ids[rows, None])

    search_best_first(shard, len(ids), reach, best, verify)


def top_matches(rows: DataFrame, is_query: Column, k: int) -> DataFrame:
    """The ``k`` highest inner products of every query row with all other rows, ties to the smaller id.

    Fewer than ``k`` other rows are all returned; an empty table gives an empty
    result.  Which rows take part is said in ``vector_shards``; columns besides
    vec_id and embedding are only read by ``is_query``.
    """
    rows = rows.select("vec_id", "embedding", F.lit(0).alias("label"), is_query.alias("is_query"))
    folder, shards, queries = save_shards(rows, F.col("is_query"), build_ball_tree, SHARD_BYTES)

    def search(ids: np.ndarray, _labels: np.ndarray, vectors: np.ndarray) -> dict:
        best = BestMatches(len(ids), k)
        for shard in load_shards(folder, shards, int(ids[0] % shards)):
            search_ball_tree(shard, ids, vectors, best)
        query, place = best.found()
        return {"query_id": ids[query], "rank": (place + 1).astype(np.int32),
                "vec_id": best.ids[query, place], "score": best.scores[query, place]}

    return search_blocks(queries, search, "query_id long, rank int, vec_id long, score long")


def nearest_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    return top_matches(spark.read.parquet(f"{base_dir}/embeddings.parquet"), F.col("vec_id") % 50 == 0, 5)
