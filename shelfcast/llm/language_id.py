"""Language of a text by a small convolutional network over bytes, trained and applied with numpy.

Filters of several widths slide over embedded bytes; each filter's highest
response in a window feeds a softmax over the languages.  A text is cut into
windows of fixed length, and the log-probabilities of all its windows are
averaged, so the whole text counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfcast.llm.text_arrays import LOWER, read_documents, text_chunks

WINDOW_BYTES = 256
WIDTHS = (2, 3, 4)
FILTERS = 16
EMBEDDING = 8
SAMPLE_PER_LANGUAGE = 1500  # training texts read per language
UNKNOWN = "und"


class ByteConvNet:
    """Embedding, filters of each width, max pooling, linear layer."""

    def __init__(self, languages: list[str], seed: int = 7):
        random = np.random.default_rng(seed)
        self.languages = languages
        scale = {w: (2 / (w * EMBEDDING)) ** 0.5 for w in WIDTHS}
        self.weights = {"embedding": random.normal(0, 1, (256, EMBEDDING)),
                        "linear": random.normal(0, 0.1, (FILTERS * len(WIDTHS), len(languages))),
                        "bias": np.zeros(len(languages))}
        self.weights |= {f"filter{w}": random.normal(0, scale[w], (w * EMBEDDING, FILTERS)) for w in WIDTHS}
        self.weights = {k: v.astype(np.float32) for k, v in self.weights.items()}

    def _pool(self, windows: np.ndarray) -> tuple[np.ndarray, dict[int, np.ndarray]]:
        """Highest response of every filter in every window, and where it was."""
        embedded = self.weights["embedding"][windows]
        pooled, where = [], {}
        for width in WIDTHS:
            places = windows.shape[1] - width + 1
            columns = np.concatenate([embedded[:, j:j + places] for j in range(width)], axis=2)
            response = columns.reshape(-1, width * EMBEDDING) @ self.weights[f"filter{width}"]
            response = response.reshape(len(windows), places, FILTERS)
            where[width] = response
            pooled.append(response.max(axis=1))
        return np.maximum(np.concatenate(pooled, axis=1), 0), where

    def log_probabilities(self, windows: np.ndarray) -> np.ndarray:
        scores = self._pool(windows)[0] @ self.weights["linear"] + self.weights["bias"]
        scores -= scores.max(axis=1, keepdims=True)
        return scores - np.log(np.exp(scores).sum(axis=1, keepdims=True))

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradient of the mean cross-entropy; only each filter's best place carries it back."""
        pooled, where = self._pool(windows)
        scores = pooled @ self.weights["linear"] + self.weights["bias"]
        error = np.exp(scores - scores.max(axis=1, keepdims=True))
        error /= error.sum(axis=1, keepdims=True)
        error[np.arange(len(labels)), labels] -= 1
        error /= len(labels)
        out = {"linear": pooled.T @ error, "bias": error.sum(axis=0)}
        back = (error @ self.weights["linear"].T) * (pooled > 0)
        embedding = np.zeros_like(self.weights["embedding"])
        for i, width in enumerate(WIDTHS):
            mine = back[:, i * FILTERS:(i + 1) * FILTERS]
            best = where[width].argmax(axis=1)
            spans = windows[np.arange(len(windows))[:, None, None], best[:, :, None] + np.arange(width)]
            columns = self.weights["embedding"][spans].reshape(len(windows), FILTERS, width * EMBEDDING)
            out[f"filter{width}"] = np.einsum("bf,bfk->kf", mine, columns)
            to_bytes = mine[:, :, None] * self.weights[f"filter{width}"].T
            np.add.at(embedding, spans.ravel(), to_bytes.reshape(-1, EMBEDDING))
        return out | {"embedding": embedding}

    def fit(self, windows: np.ndarray, labels: np.ndarray, steps: int = 500, batch: int = 96, rate: float = 0.01,
            seed: int = 7) -> None:
        """Adam over random batches; half of the windows are shortened, as short texts occur too."""
        random = np.random.default_rng(seed)
        mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        square = {k: np.zeros_like(v) for k, v in self.weights.items()}
        for step in range(1, steps + 1):
            rows = random.integers(0, len(windows), batch)
            chosen = windows[rows]
            length = np.where(random.random(batch) < 0.5, random.integers(8, windows.shape[1], batch), windows.shape[1])
            chosen = np.where(np.arange(windows.shape[1]) < length[:, None], chosen, 0)
            slowed = rate * min(1.0, 2 * (1 - step / (steps + 1)))
            for name, gradient in self.gradients(chosen, labels[rows]).items():
                mean[name] += 0.1 * (gradient - mean[name])
                square[name] += 0.01 * (gradient ** 2 - square[name])
                unbiased = mean[name] / (1 - 0.9 ** step)
                spread = np.sqrt(square[name] / (1 - 0.99 ** step)) + 1e-8
                self.weights[name] -= (slowed * unbiased / spread).astype(np.float32)


def text_windows(texts: list, size: int = WINDOW_BYTES) -> tuple[np.ndarray, np.ndarray]:
    """All texts cut into windows of ``size`` bytes, zeros at the end; the text number of each window."""
    sizes = np.fromiter((len(t or b"") for t in texts), dtype=np.int64, count=len(texts))
    count = np.maximum(1, -(-sizes // size))
    owner = np.repeat(np.arange(len(texts)), count)
    first = np.cumsum(count) - count
    data = np.zeros(int(count.sum()) * size, dtype=np.uint8)
    for text, at in zip(texts, (first * size).tolist(), strict=True):
        if text:
            data[at:at + len(text)] = np.frombuffer(text, dtype=np.uint8)
    return LOWER[data].reshape(-1, size), owner


def _has_letter(text: bytes | None) -> bool:
    return bool(text) and (text.isalpha() or any(map(str.isalpha, text.decode())))


def train_language_model(labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> ByteConvNet | None:
    """Fit on one window from each of at most ``per_language`` texts of every language; None without any text.

    The texts whose ids have the lowest hashes are taken.  Only hashes low enough to
    hold some four times as many texts are sorted, so a frequent language is never
    sorted whole.
    """
    by_hash = Window.partitionBy("lang").orderBy("hash", "doc_id")
    usable = labelled.where("lang IS NOT NULL AND length(text) > 0")
    texts = usable.groupBy("lang").agg(F.approx_count_distinct("doc_id").alias("texts"))
    highest = F.lit(2.0 ** 64 * 4 * per_language) / F.col("texts") - F.lit(2.0 ** 63)
    low = (usable.select("doc_id", "lang", F.xxhash64("doc_id").alias("hash")).join(F.broadcast(texts), "lang")  # a row per language
           .where(F.col("hash").cast("double") <= highest).select("doc_id", "lang", "hash").distinct())
    chosen = (low.withColumn("nth", F.row_number().over(by_hash))
              .where(F.col("nth") <= per_language).select("doc_id").distinct())
    start = 1 + F.pmod(F.xxhash64("doc_id", F.lit(1)), F.greatest(F.lit(1), F.length("text") - WINDOW_BYTES))
    # At most per_language ids for each language, so the join side is small.
    sample = usable.join(F.broadcast(chosen), "doc_id").select(
        "doc_id", "lang", F.encode(F.col("text").substr(start.cast("int"), F.lit(WINDOW_BYTES)), "UTF-8").alias("text"))
    rows = sorted(sample.toPandas().itertuples(index=False, name=None))
    if not rows:
        return None
    languages = sorted({lang for _, lang, _ in rows})
    windows, _ = text_windows([bytes(t)[:WINDOW_BYTES] for _, _, t in rows])
    model = ByteConvNet(languages)
    model.fit(windows, np.array([languages.index(lang) for _, lang, _ in rows]))
    return model


def predict_languages(docs: DataFrame, model: ByteConvNet | None) -> DataFrame:
    """``lang_pred`` and ``score`` (0 to 1) of every document, from all of its text.

    Texts that are null or have no letter, and all texts if there is no model,
    get ``und`` and score 0.  Repeated rows are predicted each; other columns
    are not read.
    """

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, texts in text_chunks(batches):
            lang, score = [UNKNOWN] * len(texts), np.zeros(len(texts))
            if model:
                windows, owner = text_windows(texts)
                total = np.zeros((len(texts), len(model.languages)))
                for at in range(0, len(windows), 64):
                    np.add.at(total, owner[at:at + 64], model.log_probabilities(windows[at:at + 64]))
                total /= np.bincount(owner)[:, None]
                chance = np.exp(total - total.max(axis=1, keepdims=True))
                chance /= chance.sum(axis=1, keepdims=True)
                for i, best in enumerate(chance.argmax(axis=1).tolist()):
                    if _has_letter(texts[i]):
                        lang[i], score[i] = model.languages[best], chance[i, best]
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(lang), pa.array(score)],
                                             names=["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", "text").mapInArrow(predict, "doc_id long, lang_pred string, score double")


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predict every document's language; a fifth of the documents is held out from training."""
    docs = read_documents(spark, base_dir)
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    model = train_language_model(docs.where(~held_out))
    return predict_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
