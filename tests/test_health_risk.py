"""The blood pressure model against its defining equations, and the ranking against all pairs."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from loomwork.operators.risk import NoMaximum, fit_logistic, probability, ranking_quality
from loomwork.plans.health_risk import FEATURES, health_risk_monitor
from loomwork.sources.tables import table


def _records(spark, data_dir):
    rows = table(spark, data_dir, "health_records").select("date", "HighBP", *FEATURES).toPandas()
    rows = rows[rows["date"].notna() & rows["HighBP"].isin([0, 1]) & np.isfinite(rows[FEATURES].astype(float)).all(axis=1)]
    return rows.assign(date=pd.to_datetime(rows["date"]))


def _newton(x, y):
    x = np.column_stack([np.ones(len(x)), x])
    weights = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ weights))
        weights += np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]), x.T @ (y - p))
    return weights


def _auc(scores, labels):
    ones, zeros = scores[labels == 1][:, None], scores[labels == 0][None, :]
    return ((ones > zeros) + (ones == zeros) / 2).mean() if ones.size and zeros.size else None


@pytest.mark.parametrize("folder", ["sf_mid", "odd_dir"])
def test_weeks_equal_a_plain_calculation(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    rows = _records(spark, data_dir)
    train, later = rows[rows["date"] < "2022-05-01"], rows[rows["date"] >= "2022-05-01"]
    weights = _newton(train[FEATURES].to_numpy(float), train["HighBP"].to_numpy(float))
    later = later.assign(p=1 / (1 + np.exp(-(weights[0] + later[FEATURES].to_numpy(float) @ weights[1:]))))
    found = {pd.Timestamp(r["week_start"]): r for r in health_risk_monitor(spark, data_dir).collect()}
    weeks = later.groupby(later["date"] - pd.to_timedelta(later["date"].dt.weekday, unit="D"))
    assert set(found) == set(weeks.groups)
    for start, week in weeks:
        row = found[start]
        assert row["records"] == len(week)
        expected = (week["HighBP"].mean(), week["p"].mean(), _auc(week["p"].to_numpy().round(12), week["HighBP"].to_numpy()))
        assert (row["actual_rate"], row["predicted_rate"], row["auc"]) == pytest.approx(expected, rel=1e-7)


def test_no_model_without_a_maximum(spark):
    for rows in ([(1.0, 0), (2.0, 0), (3.0, 1), (4.0, 1)], [(1.0, 1), (2.0, 1)], []):
        with pytest.raises(NoMaximum):
            fit_logistic(spark.createDataFrame(rows, "x double, y int"), ["x"], "y")


def test_constant_features_change_nothing(spark):
    rows = spark.createDataFrame([(1.0, 7.0, 0), (2.0, 7.0, 1), (3.0, 7.0, 0), (4.0, 7.0, 1)], "x double, c double, y int")
    with_constant = rows.select(probability(fit_logistic(rows, ["x", "c"], "y"), ["x", "c"])).collect()
    alone = rows.select(probability(fit_logistic(rows, ["x"], "y"), ["x"])).collect()
    assert [r[0] for r in with_constant] == pytest.approx([r[0] for r in alone])


def test_ranking_counts_ties_half(spark):
    rows = spark.createDataFrame([("a", 0.5, 1), ("a", 0.5, 0), ("a", 0.2, 0), ("a", 0.1, 1), ("b", 0.5, 1)], "g string, s double, y int")
    assert {r["g"]: r["auc"] for r in ranking_quality(rows, "g", "s", "y").collect()} == {"a": 0.375, "b": None}
