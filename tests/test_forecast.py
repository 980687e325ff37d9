"""The LSTM kernel and its distributed training, scoring and forecasts."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from basketflow.functions import lstm
from basketflow.operators import forecast as fc
from basketflow.operators.series import sequences
from basketflow.plans import forecast as jobs


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(3)
    theta = lstm.init_params(8, 3, 0)
    x, y = rng.random((12, 6)) * 3, rng.random((12, 3)) * 3
    _, g = lstm.loss_and_grad(theta, x, y, 8, np.float64)
    for i in [0, 7, 33, 120, 300, len(theta) - 2]:
        e = np.zeros_like(theta)
        e[i] = 1e-6
        num = (lstm.loss_and_grad(theta + e, x, y, 8, np.float64)[0]
               - lstm.loss_and_grad(theta - e, x, y, 8, np.float64)[0]) / 2e-6
        assert math.isclose(g[i], num, rel_tol=1e-4, abs_tol=1e-6)


def test_parameter_count():
    assert lstm.n_params(64, 3) == 17347


def test_stand_in_model_predicts_its_bias(spark):
    samples = spark.createDataFrame([([float(i)] * 6, [0.0, 0.0, 0.0]) for i in range(5)], "x array<double>, y array<double>")
    preds = {tuple(r.prediction) for r in fc.score(samples, fc.stand_in_model()).collect()}
    assert preds == {(1.0, 2.0, 3.0)}


def test_sequences_slide_by_one_row(spark):
    import datetime as dt
    base = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    # Values 1 to 10 with a gap after the third window: neighbours are rows, not time steps.
    times = [base + dt.timedelta(minutes=5 * i + (60 if i >= 3 else 0)) for i in range(10)]
    series = spark.createDataFrame([(t, i + 1) for i, t in enumerate(times)], "time timestamp, order_count long")
    got = sorted((tuple(r.x), tuple(r.y)) for r in sequences(series).collect())
    assert got == [((1.0, 2.0, 3.0, 4.0, 5.0, 6.0), (7.0, 8.0, 9.0)), ((2.0, 3.0, 4.0, 5.0, 6.0, 7.0), (8.0, 9.0, 10.0))]
    assert sequences(series.limit(8)).count() == 0


def _samples(spark, n=300, seed=1):
    rng = np.random.default_rng(seed)
    counts = 5 + 3 * np.sin(np.arange(n + 8) / 5.0) + rng.random(n + 8)
    rows = [([float(v) for v in counts[i:i + 6]], [float(v) for v in counts[i + 6:i + 9]]) for i in range(n)]
    return spark.createDataFrame(rows, "x array<double>, y array<double>")


def test_loss_falls_and_partitions_agree(spark):
    samples = _samples(spark)
    one = fc.fit_many(samples.coalesce(1).select(F.lit(0).cast("long").alias("model"), "x", "y"), 16, 20)[0]
    four = fc.fit_many(samples.repartition(4).select(F.lit(0).cast("long").alias("model"), "x", "y"), 16, 20)[0]
    l1 = [loss for _, loss in one.history]
    l4 = [loss for _, loss in four.history]
    assert all(math.isfinite(v) and v >= 0 for v in l1)
    assert l1[-1] < l1[0]
    assert np.allclose(l1, l4, rtol=1e-4)


def test_training_needs_samples(spark):
    empty = spark.createDataFrame([], "x array<double>, y array<double>")
    with pytest.raises(ValueError):
        fc.fit(empty)


def test_forecast_jobs_on_small_tables(spark, small_dir):
    cached = set(spark.sparkContext._jsc.getPersistentRDDs())
    curve = sorted(jobs.forecast_train(spark, small_dir).collect())
    assert [r.epoch for r in curve] == [0, 10, 20, 30, 40]
    assert all(math.isfinite(r.loss) and r.loss >= 0 for r in curve) and curve[-1].loss < curve[0].loss
    ahead = sorted(jobs.forecast_next_windows(spark, small_dir).collect())
    assert [r.step for r in ahead] == [1, 2, 3] and all(math.isfinite(r.prediction) for r in ahead)
    gaps = [(b.time - a.time).total_seconds() for a, b in zip(ahead, ahead[1:])]
    assert gaps == [300.0, 300.0]
    report = jobs.forecast_report(spark, small_dir).collect()
    assert sorted((r.section, r.step) for r in report) == sorted(
        [("input", i) for i in range(1, 7)] + [("actual", i) for i in range(1, 4)] + [("forecast", i) for i in range(1, 4)])
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached


def test_zone_forecast_has_three_steps_per_zone(spark, small_dir):
    out = jobs.zone_forecast(spark, small_dir)
    per_zone = out.groupBy("city", "zone").agg(F.count(F.lit(1)).alias("n"), F.collect_set("step").alias("s")).collect()
    assert per_zone and all(r.n == 3 and sorted(r.s) == [1, 2, 3] for r in per_zone)
    assert all(math.isfinite(r.prediction) for r in out.collect())


def test_backtest_scores_each_origin(spark, small_dir):
    out = jobs.forecast_backtest(spark, small_dir).collect()
    assert len(out) == 9 and all(math.isfinite(r.abs_error) and math.isfinite(r.naive_abs_error) for r in out)
    assert all(r.time > r.origin_time for r in out)


def test_a_training_step_returns_one_row_per_model_from_any_number_of_partitions(spark):
    samples = spark.range(40).select((F.col("id") % 2).alias("model"), F.transform(F.sequence(F.lit(1), F.lit(6)), lambda i: (i + F.col("id")) / 9.0).alias("x"),
                                     F.array(*[F.col("id") / 7.0] * 3).alias("y"))
    thetas = {k: lstm.init_params(8, 3, k) for k in (0, 1)}
    whole, parts = ({r["model"]: r for r in rows} for rows in (
        fc.gradients(samples.coalesce(1), thetas, 8).collect(), fc.gradients(samples.repartition(5), thetas, 8).collect()))
    assert fc.gradients(samples.repartition(5), thetas, 8).count() == 2
    for k in (0, 1):
        assert whole[k]["n"] == parts[k]["n"] == 20
        assert math.isclose(whole[k]["loss"], parts[k]["loss"], rel_tol=1e-5)
        assert np.allclose(np.frombuffer(whole[k]["grad"]), np.frombuffer(parts[k]["grad"]), rtol=1e-3, atol=1e-4)
