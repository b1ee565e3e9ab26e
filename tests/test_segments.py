import math

import numpy as np
import pytest
from shelfcast.plans import segments
from shelfcast.sources.tables import load_tables


def test_store_jobs_on_tables(spark, sf_mid):
    seg = segments.store_segments(spark, sf_mid).toPandas()
    assert seg["cluster"].nunique() == min(10, len(seg))
    assert all(name.endswith(f" {nbr}") for name, nbr in zip(seg["store_name"], seg["store_nbr"]))
    split = segments.store_random_split(spark, sf_mid).toPandas()
    assert (split["split"] == "test").sum() == math.ceil(0.7 * len(split))
    sil = segments.store_cluster_silhouette(spark, sf_mid).toPandas()
    assert sil["mean_silhouette"].nunique() <= 1


def _least_loss(x, y):
    """Weights and intercept of least summed log-loss + |w|^2 / 2, by Newton's method on scaled features."""
    scale = np.abs(x).max(axis=0)
    design = np.column_stack([x / scale, np.ones(len(x))])
    ridge = np.diag([*scale ** -2.0, 0.0])
    w = np.zeros(design.shape[1])
    for _ in range(200):
        p = 1 / (1 + np.exp(-design @ w))
        step = np.linalg.solve(design.T @ (design * (p * (1 - p))[:, None]) + ridge, design.T @ (p - y) + ridge @ w)
        w -= step * min(1, 5 / np.abs(step).max())
    return w[:-1] / scale, w[-1]


def test_performance_jobs_on_stores_of_both_classes(spark, data_root, monkeypatch):
    sf = f"{data_root}/sf0.1"
    rows = segments.classifier_rows(load_tables(spark, sf))
    monkeypatch.setattr(segments, "classifier_rows", lambda _tables: rows)
    stores = rows.toPandas().set_index("store_nbr")
    train = stores[stores.split == "train"]
    assert train.performance.nunique() == 2
    features = ["transactions", "sales", "cluster"]
    w, b = _least_loss(train[features].to_numpy(float), (train.performance == "Low").to_numpy(float))

    found = segments.performance_logistic(spark, sf).toPandas().set_index("store_nbr").loc[stores.index]
    wanted = 1 / (1 + np.exp(-(stores[features].to_numpy(float) @ w + b)))
    assert found.probability_low.to_numpy() == pytest.approx(wanted, abs=1e-4)
    assert (found.prediction == np.where(found.probability_low > 0.5, "Low", "High")).all()

    line = segments.performance_decision_line(spark, sf).toPandas().sort_values("point")
    assert line.transactions.tolist() == [stores.transactions.min(), stores.transactions.max()]
    assert line.sales.to_numpy() == pytest.approx(-(w[0] * line.transactions.to_numpy() + b) / w[1], rel=1e-3)

    test = found[found.split == "test"]
    report = segments.store_performance_classifier(spark, sf).toPandas().set_index("label")
    assert report.f1["accuracy"] == pytest.approx((test.performance == test.prediction).mean())
    assert report.support["accuracy"] == len(test) == math.ceil(0.7 * len(stores))


def test_one_class_cannot_be_fitted(spark):
    rows = spark.createDataFrame([("train", "Low", 1.0), ("test", "High", 0.0)], "split string, performance string, __y double")
    with pytest.raises(ValueError, match="one performance class"):
        segments.fit_performance_model(rows)
