"""Hard negatives: rows of another label that score almost as high as an anchor's positives.

An extra component brings all candidates to the same length, so the inner
product with an anchor falls as their distance grows.  A cover tree over these
points, whose balls halve in radius from level to level, then bounds the scores
inside a node from both sides; nodes outside a wanted window of scores are
skipped and the rows of the others compared exactly.
"""

from __future__ import annotations

from collections import deque

import numpy as np
from pyspark.sql import Column, DataFrame

from shelfcast.llm.vector_shards import (
    BestMatches, Shard, TreeNodes, fit_width, inner_products, load_shards, save_shards, search_best_first,
    search_blocks)

SHARD_BYTES = 2_000_000
LEAF_ROWS = 64
LEAST_PERCENT = 80  # a negative scores at least this share of the positive's score


def equal_lengths(vectors: np.ndarray) -> tuple[np.ndarray, float]:
    """Vectors with one more component that brings them to a common length, and that length."""
    square = (vectors ** 2).sum(axis=1)
    longest = max(square.max(), 1.0)
    return np.column_stack([vectors, np.sqrt(longest - square)]), float(np.sqrt(longest))


def build_cover_tree(shard: Shard) -> Shard:
    """Cover each ball by balls of half its radius around own points, until they hold few or equal points.

    Points that are alone in such a ball, or nearly so, stay together in one leaf.
    """
    points, _ = equal_lengths(shard["vectors"])
    nodes = TreeNodes()

    def distances(rows: np.ndarray, centre: np.ndarray) -> np.ndarray:
        return np.sqrt(((points[rows] - centre) ** 2).sum(axis=1))

    def add(rows: np.ndarray, centre: np.ndarray) -> tuple[int, np.ndarray, np.ndarray, float]:
        radius = distances(rows, centre).max()
        return nodes.add(centre, radius), rows, centre, radius

    growing = deque([add(np.arange(len(points)), points[0])])
    while growing:
        node, rows, centre, radius = growing.popleft()
        if len(rows) <= LEAF_ROWS or radius == 0:
            nodes.set_rows(node, rows)
            continue
        balls, scattered, left, inner = [], [], rows, centre
        while len(left):
            near = distances(left, inner) <= radius / 2
            (balls if near.sum() > LEAF_ROWS // 4 else scattered).append((left[near], inner))
            left = left[~near]
            inner = points[left[0]] if len(left) else centre
        children = [add(*ball) for ball in balls]
        first = children[0][0] if children else len(nodes.numbers)
        growing.extend(children)
        if scattered:
            alone = np.concatenate([members for members, _ in scattered])
            nodes.set_rows(add(alone, centre)[0], alone)
        nodes.set_children(node, first)
    return nodes.arrays(shard)


def search_cover_tree(shard: Shard, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, highest: np.ndarray,
                      same_label: bool, best: BestMatches) -> None:
    """Take the shard's best candidates with scores up to ``highest`` into ``best``.

    Candidates have the query's label, or all have another; a query never finds its own row.
    """
    vectors = fit_width(vectors, shard["vectors"].shape[1])
    length = np.sqrt((vectors ** 2).sum(axis=1))
    common = np.sqrt(max((shard["vectors"] ** 2).sum(axis=1).max(), 1.0))
    points = np.column_stack([vectors * (common / np.maximum(length, 1e-300))[:, None], np.zeros(len(vectors))])
    margin = 1 + 1e-9 * length * common  # above all rounding errors

    def reach(node: int, rows: np.ndarray) -> np.ndarray:
        distance = np.sqrt(((points[rows] - shard["centres"][node]) ** 2).sum(axis=1))
        nearest = np.maximum(0, distance - shard["radii"][node])
        farthest = distance + shard["radii"][node]
        scale = length[rows] / common
        upper = scale * (common ** 2 - nearest ** 2 / 2) + margin[rows]
        lower = scale * (common ** 2 - farthest ** 2 / 2) - margin[rows]
        return np.where(lower <= highest[rows], upper, -np.inf)

    def verify(span: slice, rows: np.ndarray) -> None:
        scores = inner_products(vectors[rows], shard["vectors"][span])
        fits = (shard["labels"][span] == labels[rows, None]) == same_label
        fits &= (shard["ids"][span] != ids[rows, None]) & (scores <= highest[rows, None])
        best.offer(rows, shard["ids"][span], scores, fits)

    search_best_first(shard, len(ids), reach, best, verify)


def mine_hard_negatives(rows: DataFrame, is_anchor: Column, positives: int, negatives: int) -> DataFrame:
    """For each anchor and each of its ``positives`` best rows of the same label, the best ``negatives`` of other labels.

    A negative scores at most as high as the positive and at least
    ``LEAST_PERCENT`` of it; ties go to the smaller id.  Pairs without such a
    row have no result, and neither has an empty table.  Rows without a label
    take no part; which others do not is said in ``vector_shards``.
    """
    folder, shards, anchors = save_shards(rows, is_anchor, build_cover_tree, SHARD_BYTES)

    def search(ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> dict:
        first = int(ids[0] % shards)
        alike = BestMatches(len(ids), positives)
        for shard in load_shards(folder, shards, first):
            search_cover_tree(shard, ids, labels, vectors, np.full(len(ids), 2 ** 63 - 1), True, alike)
        anchor, place = alike.found()
        score = alike.scores[anchor, place]
        least = -(-LEAST_PERCENT * score // 100)
        hard = BestMatches(len(anchor), negatives, least)
        for shard in load_shards(folder, shards, first):
            search_cover_tree(shard, ids[anchor], labels[anchor], vectors[anchor], score, False, hard)
        pair, rank = hard.found()
        return {"anchor_id": ids[anchor[pair]], "positive_id": alike.ids[anchor, place][pair],
                "rank": (rank + 1).astype(np.int32), "negative_id": hard.ids[pair, rank],
                "positive_score": score[pair], "negative_score": hard.scores[pair, rank]}

    return search_blocks(anchors, search, "anchor_id long, positive_id long, rank int, negative_id long, "
                                          "positive_score long, negative_score long")
