"""Toxicity grades by ordinal regression on words and word beginnings.

Labels only tell toxic from clean texts.  A first fit orders the toxic ones by
how strongly they are worded, and thirds of that order become grades 1 to 3.
The final model has one weight per feature, shared by all grades, and one
threshold per grade; it gives the chance of reaching each grade.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.text_arrays import ALPHANUMERIC, Words, hash_spans, read_documents, split_words, text_chunks

SAMPLE_TOXIC = 3000   # labelled texts read for training, at most
SAMPLE_CLEAN = 6000
BEGINNINGS = (4, 5, 6)  # bytes of a word that also count as features; endings vary more than stems
MIN_TEXTS = 5         # toxic sample texts that must hold a feature
FEATURES = 4096
GRADES = 3

SCHEMA = "doc_id long, severity int, expected_severity double, toxic_probability double, toxic boolean"


def _features(words: Words) -> Iterator[np.ndarray]:
    """Hash of every word, then of its beginnings (whole words and beginnings differ in hash)."""
    yield hash_spans(words.data, words.starts, words.ends) ^ np.uint64(1)
    for n in BEGINNINGS:
        yield hash_spans(words.data, words.starts, np.minimum(words.starts + n, words.ends))


class FeatureFinder:
    """Looks features up in a fixed list; most words are ruled out by a bit table first."""

    def __init__(self, hashes: np.ndarray):
        self.hashes = np.sort(hashes)
        self.maybe = np.zeros(1 << 22, dtype=bool)
        self.maybe[self.hashes >> np.uint64(42)] = True

    def find(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Distinct (text number, feature number) pairs."""
        n = max(1, len(self.hashes))
        pairs = [np.zeros(0, dtype=np.int64)]
        for hashes in _features(words):
            some = np.flatnonzero(self.maybe[hashes >> np.uint64(42)])
            at = np.minimum(np.searchsorted(self.hashes, hashes[some]), n - 1)
            hit = self.hashes[at] == hashes[some] if len(some) else np.zeros(0, dtype=bool)
            pairs.append(words.doc[some[hit]] * n + at[hit])
        return np.divmod(np.unique(np.concatenate(pairs)), n)


class OrdinalModel:
    """Cumulative-link regression: P(grade >= k) = logistic(weights . features - threshold k)."""

    def __init__(self, finder: FeatureFinder, grades: int):
        self.finder = finder
        self.weights = np.zeros(len(finder.hashes))
        self.thresholds = np.linspace(1, 3, grades)

    def scores(self, text: np.ndarray, feature: np.ndarray, n: int) -> np.ndarray:
        return np.bincount(text, self.weights[feature], minlength=n)

    def reach(self, scores: np.ndarray) -> np.ndarray:
        """Chance of reaching each grade from 1 on, one column per grade."""
        return 1 / (1 + np.exp(np.clip(self.thresholds - scores[:, None], -500, 500)))

    def fit(self, text: np.ndarray, feature: np.ndarray, grade: np.ndarray, steps: int = 400,
            penalty: float = 1e-4) -> None:
        """Maximize the likelihood with Adam over the whole sample; weights are shrunk a little."""
        n, mean, square = len(grade), 0.0, 0.0
        for step in range(1, steps + 1):
            reach = np.concatenate([np.ones((n, 1)), self.reach(self.scores(text, feature, n)), np.zeros((n, 1))], axis=1)
            at = np.arange(n)
            chance = np.maximum(reach[at, grade] - reach[at, grade + 1], 1e-9)
            slope = reach * (1 - reach)
            by_score = (slope[at, grade] - slope[at, grade + 1]) / chance
            by_threshold = np.zeros((n, reach.shape[1]))
            by_threshold[at, grade] -= slope[at, grade] / chance
            by_threshold[at, grade + 1] += slope[at, grade + 1] / chance
            gradient = np.concatenate([
                np.bincount(feature, by_score[text], minlength=len(self.weights)) / n - penalty * self.weights,
                by_threshold[:, 1:-1].mean(axis=0)])
            mean = 0.9 * mean + 0.1 * gradient
            square = 0.99 * square + 0.01 * gradient ** 2
            move = 0.05 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
            self.weights += move[:len(self.weights)]
            self.thresholds = np.maximum.accumulate(self.thresholds + move[len(self.weights):])


def _sample_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Texts and labels of a bounded sample of labelled texts, the same on every run."""
    order = [F.xxhash64("doc_id"), "doc_id"]
    known = labels.where("toxic IS NOT NULL AND doc_id IS NOT NULL").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    chosen = (known.where("toxic > 0").orderBy(*order).limit(SAMPLE_TOXIC)
              .unionByName(known.where("toxic = 0").orderBy(*order).limit(SAMPLE_CLEAN)))
    return docs.where("text IS NOT NULL").select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def train_toxicity_model(docs: DataFrame, labels: DataFrame) -> OrdinalModel | None:
    """Fit on at most ``SAMPLE_TOXIC`` toxic and ``SAMPLE_CLEAN`` clean texts; None without toxic ones.

    Only feature numbers leave the tasks, never texts.
    """
    sample = _sample_texts(docs, labels)

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _keys, texts in text_chunks(batches):
            words = split_words(texts, ALPHANUMERIC)
            found = [np.unique(np.stack([words.doc.astype(np.uint64), h]), axis=1)[1] for h in _features(words)]
            hashes, n = np.unique(np.concatenate(found), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(n)], names=["feature", "n"])

    counted = (sample.where("toxic > 0").select("doc_id", "text").mapInArrow(count_features, "feature long, n long")
               .groupBy("feature").agg(F.sum("n").alias("n")).where(F.col("n") >= MIN_TEXTS).select("feature"))
    candidates = counted.toPandas()["feature"].to_numpy(dtype=np.int64).view(np.uint64)
    if not len(candidates):
        return None

    def find(finder: FeatureFinder) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for keys, texts in text_chunks(batches, key="toxic"):
                text, feature = finder.find(split_words(texts, ALPHANUMERIC))
                ends = np.searchsorted(text, np.arange(len(keys) + 1))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys, pa.int32()),
                     pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(feature, pa.int32()))],
                    names=["toxic", "features"])

        rows = sample.select("toxic", "text").mapInArrow(search, "toxic int, features array<int>").toArrow()
        lists = rows["features"].combine_chunks()
        sizes = np.diff(lists.offsets.to_numpy())
        return np.repeat(np.arange(len(sizes)), sizes), lists.flatten().to_numpy(), (rows["toxic"].to_numpy() > 0).astype(int)

    finder = FeatureFinder(candidates)
    text, feature, toxic = find(finder)
    n_toxic, n_clean = max(1, toxic.sum()), max(1, (1 - toxic).sum())
    in_toxic = np.bincount(feature, toxic[text], minlength=len(candidates)) / n_toxic
    in_clean = np.bincount(feature, 1 - toxic[text], minlength=len(candidates)) / n_clean
    common = (in_toxic * n_toxic + in_clean * n_clean) / len(toxic)
    strength = np.abs(in_toxic - in_clean) / np.sqrt(common * (1 - common) * (1 / n_toxic + 1 / n_clean) + 1e-9)
    chosen = np.sort(np.argsort(-strength, kind="stable")[:FEATURES])
    kept = np.isin(feature, chosen)
    text, feature = text[kept], np.searchsorted(chosen, feature[kept])
    finder = FeatureFinder(finder.hashes[chosen])

    first = OrdinalModel(finder, 1)
    first.fit(text, feature, toxic)
    scores = first.scores(text, feature, len(toxic))
    cuts = np.quantile(scores[toxic > 0], np.arange(1, GRADES) / GRADES)
    model = OrdinalModel(finder, GRADES)
    model.fit(text, feature, toxic * (1 + np.searchsorted(cuts, scores)))
    return model


def toxicity_judge(model: OrdinalModel | None) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Grades batches of texts; see ``grade_toxicity``."""

    def grade(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, texts in text_chunks(batches):
            reach = np.zeros((len(texts), GRADES))
            if model:
                words = split_words(texts, ALPHANUMERIC)
                reach = model.reach(model.scores(*model.finder.find(words), len(texts)))
                reach[words.counts == 0] = 0
            edges = np.concatenate([np.ones((len(texts), 1)), reach, np.zeros((len(texts), 1))], axis=1)
            severity = (edges[:, :-1] - edges[:, 1:]).argmax(axis=1)
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys, pa.int64()), pa.array(severity, pa.int32()), pa.array(reach.sum(axis=1)),
                 pa.array(reach[:, 0]), pa.array(reach[:, 0] >= 0.5)], names=[c.split()[0] for c in SCHEMA.split(", ")])

    return grade


def grade_toxicity(docs: DataFrame, model: OrdinalModel | None) -> DataFrame:
    """Most likely grade (0 clean to 3), expected grade and verdict for every document, from its whole text.

    Null and empty texts are clean, as are all texts if there is no model.
    Repeated rows are graded each; other columns are not read.
    """
    return docs.select("doc_id", "text").mapInArrow(toxicity_judge(model), SCHEMA)


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity grade of every document, learned from the labelled ones."""
    docs = read_documents(spark, base_dir)
    return grade_toxicity(docs, train_toxicity_model(docs, spark.read.parquet(f"{base_dir}/labels.parquet")))
