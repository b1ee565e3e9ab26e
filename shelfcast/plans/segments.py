"""Store segments and the High/Low performance classifier, on the store scorecard.

The scorecard has one row per store.  It is computed once per job and written
to the cluster's checkpoint folder, cutting its lineage, because k-means and
logistic regression pass over it many times.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.scalar import store_name
from shelfcast.operators.classification import (
    classification_report,
    fit_binary_logistic,
    positive_probability,
)
from shelfcast.operators.clustering import kmeans_segments, silhouette
from shelfcast.operators.features import split_random
from shelfcast.plans.enriched import scorecard_frame, scorecard_rows
from shelfcast.session import materialize
from shelfcast.sources.tables import Tables, load_tables

# Model settings: 10 k-means clusters from seed 0 on the
# store means; 70% of stores held out for testing, seed 42; logistic C = 1.
SEGMENT_CLUSTERS = 10
SEGMENT_SEED = 0
SEGMENT_FEATURES = ("transactions", "sales")
TEST_SHARE = 0.7
SPLIT_SEED = 42
CLASSIFIER_FEATURES = ("transactions", "sales", "cluster")
POSITIVE_CLASS = "Low"


def scorecard_points(t: Tables) -> DataFrame:
    """The scorecard, materialised: it is small and is read many times by the models."""
    return materialize(scorecard_frame(scorecard_rows(t)), "scorecard_points")


def segments_frame(card: DataFrame, stores: DataFrame, k_max: int = SEGMENT_CLUSTERS) -> DataFrame:
    pts = card.where(F.col("transactions").isNotNull() & F.col("sales").isNotNull())
    k = min(k_max, pts.count())
    seg = kmeans_segments(pts, SEGMENT_FEATURES, k, seed=SEGMENT_SEED)
    names = stores.select("store_nbr", store_name("city", "store_nbr").alias("store_name"))
    return seg.join(names, "store_nbr", "left").select(
        "store_nbr", "cluster", "store_name", "transactions", "sales")


def store_segments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Group stores by mean transactions and mean sales with k-means; name and place each store."""
    t = load_tables(spark, base_dir)
    return segments_frame(scorecard_points(t), t.stores)


def store_cluster_silhouette(spark: SparkSession, base_dir: str) -> DataFrame:
    """Silhouette of the chain's own store grouping over (transactions, sales), per store and overall."""
    t = load_tables(spark, base_dir)
    card = scorecard_points(t).where(F.col("transactions").isNotNull() & F.col("sales").isNotNull())
    pts = card.join(t.stores.select("store_nbr", F.col("cluster").alias("store_cluster")), "store_nbr")
    pts = pts.where(F.col("store_cluster").isNotNull())
    s = silhouette(pts, SEGMENT_FEATURES, "store_cluster", "store_nbr")
    return s.select("store_nbr", F.col("store_cluster").cast("int"), "a", "b", "silhouette",
                    "mean_silhouette")


def random_split_frame(card: DataFrame) -> DataFrame:
    return split_random(card.select("store_nbr"), ["store_nbr"], TEST_SHARE, SPLIT_SEED)


def store_random_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Seeded split of scorecard stores with exactly ceil(0.7 n) test stores."""
    return random_split_frame(scorecard_points(load_tables(spark, base_dir)))


def classifier_rows(t: Tables) -> DataFrame:
    """Scorecard stores with their k-means cluster, split and 0/1 label (1 = Low)."""
    card = scorecard_points(t)
    seg = segments_frame(card, t.stores).select("store_nbr", "cluster")
    rows = (card.join(seg, "store_nbr").join(random_split_frame(card), "store_nbr")
            .withColumn("__y", (F.col("performance") == POSITIVE_CLASS).cast("double")))
    return materialize(rows, "classifier_rows")


def fit_performance_model(rows: DataFrame):
    train = rows.where(F.col("split") == "train")
    classes = train.select("performance").distinct().count()
    if classes < 2:
        raise ValueError("the training stores hold one performance class only; cannot fit a classifier")
    return fit_binary_logistic(train, CLASSIFIER_FEATURES, "__y")


def performance_logistic(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fit the High/Low classifier on train stores and predict every store with P(Low)."""
    rows = classifier_rows(load_tables(spark, base_dir))
    model, _w, _b = fit_performance_model(rows)
    scored = positive_probability(model, rows, CLASSIFIER_FEATURES, "probability_low")
    return scored.select(
        "store_nbr", "split", "performance", "probability_low",
        F.when(F.col("probability_low") > 0.5, "Low").otherwise("High").alias("prediction"))


def performance_decision_line(spark: SparkSession, base_dir: str) -> DataFrame:
    """End points of the decision line sales = -(w0 transactions + b) / w1 at the least and greatest transactions.

    The cluster weight is left out, so this is the line for cluster 0.
    """
    rows = classifier_rows(load_tables(spark, base_dir))
    _model, w, b = fit_performance_model(rows)
    lo_hi = rows.agg(F.min("transactions").alias("lo"), F.max("transactions").alias("hi"))
    pts = lo_hi.select(F.explode(F.array(
        F.struct(F.lit(1).alias("point"), F.col("lo").alias("transactions")),
        F.struct(F.lit(2).alias("point"), F.col("hi").alias("transactions")))).alias("p")).select("p.*")
    sales = F.when(F.lit(w[1]) != 0, -(F.lit(w[0]) * F.col("transactions") + F.lit(b)) / F.lit(w[1]))
    return pts.select(F.col("point").cast("int"), F.col("transactions").cast("double"),
                      sales.cast("double").alias("sales"))


def store_performance_classifier(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cluster, split, fit the High/Low classifier and report precision, recall and F1 on test stores."""
    rows = classifier_rows(load_tables(spark, base_dir))
    model, _w, _b = fit_performance_model(rows)
    test = rows.where(F.col("split") == "test")
    scored = positive_probability(model, test, CLASSIFIER_FEATURES, "__p")
    scored = scored.withColumn("prediction", F.when(F.col("__p") > 0.5, "Low").otherwise("High"))
    return classification_report(scored, "performance", "prediction")


def expected_test_count(n: int, share: float = TEST_SHARE) -> int:
    return math.ceil(share * n)
