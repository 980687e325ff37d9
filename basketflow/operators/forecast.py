"""Demand forecasting on Spark: distributed training, scoring and forecasts of the LSTM.

Samples stay distributed. Each training step is one Spark job: every partition computes the
summed loss and gradient of its samples (per model), Spark adds them up to one small row per
model, and the driver takes the Adam step. The driver only ever holds parameters, never
samples. Several models (for example one per backtest origin) train in the same jobs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql import types as T

from basketflow.functions import lstm
from basketflow.operators.series import latest, sequences

LOOKBACK, HORIZON, HIDDEN = 6, 3, 64
EPOCHS, LEARNING_RATE = 50, 1e-3
REPORT_EVERY = 10
# Samples per training partition: enough work per task to outweigh the task's overhead.
SAMPLES_PER_PARTITION = 1024

_GRAD_SCHEMA = T.StructType([
    T.StructField("part", T.LongType()),
    T.StructField("model", T.LongType()),
    T.StructField("n", T.LongType()),
    T.StructField("loss", T.DoubleType()),
    T.StructField("grad", T.BinaryType()),
])


@dataclass
class Model:
    """Trained parameters and the training curve ``(epoch, loss)`` at every epoch."""

    theta: np.ndarray
    hidden: int = HIDDEN
    outputs: int = HORIZON
    history: list[tuple[int, float]] = field(default_factory=list)

    def report(self, every: int = REPORT_EVERY) -> list[tuple[int, float]]:
        return [(e, loss) for e, loss in self.history if e % every == 0]


def stand_in_model(bias: tuple[float, ...] = (1.0, 2.0, 3.0), hidden: int = HIDDEN) -> Model:
    """All weights and LSTM biases zero, output bias ``bias``: predicts ``bias`` for any input."""
    theta = np.zeros(lstm.n_params(hidden, len(bias)))
    theta[-len(bias):] = bias
    return Model(theta, hidden, len(bias))


def _matrix(col: pd.Series, width: int) -> np.ndarray:
    if len(col) == 0:
        return np.zeros((0, width))
    return np.stack(col.to_numpy()).astype(np.float64)


def prepare_samples(samples: DataFrame, model_col: str | None = None) -> DataFrame:
    """Samples sized into partitions and checkpointed, so training steps do not recompute them.

    The checkpoint goes to the shared checkpoint folder, which survives the loss of an executor.
    """
    df = samples.select((F.col(model_col) if model_col else F.lit(0)).cast("long").alias("model"), "x", "y")
    df = df.checkpoint(eager=True)
    n = df.count()
    if n == 0:
        raise ValueError("no training samples: the series needs at least lookback + horizon windows")
    parts = max(1, min(df.sparkSession.sparkContext.defaultParallelism, math.ceil(n / SAMPLES_PER_PARTITION)))
    return df.repartition(parts).checkpoint(eager=True).persist()


def gradients(samples: DataFrame, thetas: dict[int, np.ndarray], hidden: int = HIDDEN) -> DataFrame:
    """One row per model: its number of samples, summed loss and summed gradient at the given parameters."""
    # The current parameters travel with the task closure (one small copy per task).
    current = {k: v.astype(np.float32) for k, v in thetas.items()}

    def of_part(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        acc: dict[int, list] = {}
        for pdf in batches:
            for key, rows in pdf.groupby("model"):
                x, y = _matrix(rows["x"], LOOKBACK), _matrix(rows["y"], HORIZON)
                loss, g = lstm.loss_and_grad(current[int(key)], x, y, hidden)
                if int(key) in acc:
                    a = acc[int(key)]
                    a[0] += len(rows)
                    a[1] += loss
                    a[2] += g
                else:
                    acc[int(key)] = [len(rows), loss, g]
        # Gradients travel as raw float64 bytes: one small binary value per model and partition.
        yield pd.DataFrame({"part": TaskContext.get().partitionId(), "model": list(acc), "n": [a[0] for a in acc.values()],
                            "loss": [a[1] for a in acc.values()],
                            "grad": [a[2].astype(np.float64).tobytes() for a in acc.values()]})

    def total(parts: pd.DataFrame) -> pd.DataFrame:
        # A fixed order, so that a repeated training gives the same model.
        parts = parts.sort_values("part")
        grad = sum(np.frombuffer(g, dtype=np.float64) for g in parts["grad"])
        return pd.DataFrame({"part": [0], "model": parts["model"].iloc[:1].to_list(), "n": [parts["n"].sum()],
                             "loss": [sum(parts["loss"])], "grad": [grad.tobytes()]})

    found = samples.mapInPandas(of_part, _GRAD_SCHEMA)
    # Added up by Spark, what the driver gets doesn't grow with the number of partitions.
    return found if samples.rdd.getNumPartitions() == 1 else found.groupBy("model").applyInPandas(total, _GRAD_SCHEMA)


def fit_many(samples: DataFrame, hidden: int = HIDDEN, epochs: int = EPOCHS, lr: float = LEARNING_RATE,
             seed: int = 7) -> dict[int, Model]:
    """Train one model per value of ``model`` in prepared samples; full-batch Adam."""
    keys = [r["model"] for r in samples.select("model").distinct().collect()]
    thetas = {k: lstm.init_params(hidden, HORIZON, seed + int(k)) for k in keys}
    opts = {k: lstm.Adam(lr=lr) for k in keys}
    history: dict[int, list[tuple[int, float]]] = {k: [] for k in keys}
    for epoch in range(epochs):
        for r in gradients(samples, thetas, hidden).collect():
            k, denom = r["model"], r["n"] * HORIZON
            history[k].append((epoch, r["loss"] / denom))
            thetas[k] = opts[k].step(thetas[k], np.frombuffer(r["grad"], dtype=np.float64) / denom)
    return {k: Model(thetas[k], hidden, HORIZON, history[k]) for k in keys}


def fit(samples: DataFrame, hidden: int = HIDDEN, epochs: int = EPOCHS, lr: float = LEARNING_RATE,
        seed: int = 7) -> Model:
    """Train the forecaster on all samples (``x``: 6 counts, ``y``: the next 3)."""
    prepared = prepare_samples(samples)
    try:
        return fit_many(prepared, hidden, epochs, lr, seed)[0]
    finally:
        prepared.unpersist()


def score(samples: DataFrame, model: Model) -> DataFrame:
    """Add ``prediction`` (array of 3) to every sample, in the samples' own partitions.

    Timestamp columns cross into pandas as epoch microseconds, so no session time zone applies.
    """
    bc = samples.sparkSession.sparkContext.broadcast(model.theta)
    hidden, outputs = model.hidden, model.outputs
    stamps = {f.name for f in samples.schema.fields if isinstance(f.dataType, T.TimestampType)}
    encoded = samples.select(*[F.unix_micros(c).alias(c) if c in stamps else F.col(c) for c in samples.columns])
    schema = T.StructType(encoded.schema.fields + [T.StructField("prediction", T.ArrayType(T.DoubleType()))])

    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        theta = bc.value
        for pdf in batches:
            out = lstm.forward(theta, _matrix(pdf["x"], LOOKBACK), hidden, outputs)
            yield pdf.assign(prediction=list(out.astype(np.float64)))

    scored = encoded.mapInPandas(predict, schema)
    return scored.select(*[F.timestamp_micros(c).alias(c) if c in stamps else F.col(c) for c in scored.columns])


def mse(scored: DataFrame) -> DataFrame:
    """``samples`` and ``loss``: mean of squared errors over samples and horizon steps."""
    sq = F.aggregate(F.zip_with("y", "prediction", lambda a, b: (a - b) * (a - b)), F.lit(0.0),
                     lambda acc, e: acc + e)
    return scored.agg(F.count(F.lit(1)).alias("samples"), (F.avg(sq) / HORIZON).alias("loss"))


def forecast(series: DataFrame, model: Model, width_minutes: int = 5) -> DataFrame:
    """Score the latest 6 points once: ``step`` 1–3, ``time`` after the last window, ``prediction``."""
    last = latest(series, LOOKBACK)
    inputs = last.agg(F.sort_array(F.collect_list(F.struct("pos", F.col("order_count").cast("double").alias("v"))))
                      .alias("pts"), F.max("time").alias("last_time"), F.count(F.lit(1)).alias("n"))
    x = inputs.select(F.transform("pts", lambda p: p["v"]).alias("x"), "last_time", "n").filter(F.col("n") == LOOKBACK)
    scored = score(x.withColumn("y", F.array(*[F.lit(0.0)] * HORIZON)), model)
    return (scored.select("last_time", F.posexplode("prediction").alias("_i", "prediction"))
            .select((F.col("_i") + 1).cast("int").alias("step"),
                    (F.col("last_time") + F.make_dt_interval(mins=(F.col("_i") + 1) * width_minutes)).alias("time"),
                    "prediction"))


def forecast_report(series: DataFrame, model: Model) -> DataFrame:
    """The 6 inputs, the last 3 actuals and the 3 predictions: ``section, step, time, value``."""
    inputs = latest(series, LOOKBACK).select(F.lit("input").alias("section"), F.col("pos").alias("step"), "time",
                                             F.col("order_count").cast("double").alias("value"))
    actual = latest(series, HORIZON).select(F.lit("actual").alias("section"), F.col("pos").alias("step"), "time",
                                            F.col("order_count").cast("double").alias("value"))
    ahead = forecast(series, model).select(F.lit("forecast").alias("section"), "step", "time",
                                           F.col("prediction").alias("value"))
    return inputs.unionByName(actual).unionByName(ahead)


def training_curve(spark: SparkSession, model: Model) -> DataFrame:
    rows = [(int(e), float(v)) for e, v in model.report()]
    return spark.createDataFrame(rows, "epoch int, loss double")


def backtest(spark: SparkSession, series: DataFrame, origins: int = 3, spacing: int = HORIZON,
             hidden: int = HIDDEN, epochs: int = EPOCHS, lr: float = LEARNING_RATE, seed: int = 7) -> DataFrame:
    """Rolling-origin backtest: per origin, train on samples that end by it and forecast 3 ahead.

    Origins are the positions ``N − 3·j`` for ``j = 1 … origins`` (``spacing`` windows apart), so
    every forecast has actuals. A sample belongs to an origin when its last target is at or
    before the origin; all origins' models train together in the same distributed steps.
    Output per origin and step: the origin's window time, the forecast window's time, the
    actual count, the prediction and its absolute error, and for comparison the persistence
    forecast (the origin's own count) and its absolute error.
    """
    from basketflow.operators.series import samples_from_positions, with_positions
    pos = with_positions(series).persist()
    n = pos.count()
    span = LOOKBACK + HORIZON
    origin_pos = [n - spacing * j for j in range(1, origins + 1)]
    origin_pos = [o for o in origin_pos if o - LOOKBACK - HORIZON + 1 >= span]  # enough history for one sample
    if not origin_pos:
        pos.unpersist()
        raise ValueError("series too short for a backtest")
    start = samples_from_positions(pos, with_pos=True).withColumnRenamed("pos", "_p")
    keyed = start.select(F.explode(F.array(*[F.when(F.col("_p") + span - 1 <= o, F.lit(o)) for o in origin_pos]))
                         .alias("origin"), "x", "y").filter(F.col("origin").isNotNull())
    prepared = prepare_samples(keyed, "origin")
    try:
        models = fit_many(prepared, hidden, epochs, lr, seed)
    finally:
        prepared.unpersist()
    frames = []
    for o in origin_pos:
        if o not in models:
            continue
        window = pos.filter((F.col("pos") > o - LOOKBACK) & (F.col("pos") <= o + HORIZON))
        hist = window.filter(F.col("pos") <= o)
        x = hist.agg(F.sort_array(F.collect_list(F.struct("pos", F.col("order_count").cast("double").alias("v"))))
                     .alias("pts"), F.max("time").alias("origin_time"))
        x = x.select(F.transform("pts", lambda p: p["v"]).alias("x"), "origin_time",
                     F.array(*[F.lit(0.0)] * HORIZON).alias("y"))
        pred = score(x, models[o]).select("origin_time", F.element_at("x", -1).alias("naive_prediction"),
                                          F.posexplode("prediction").alias("_i", "prediction"))
        actual = window.filter(F.col("pos") > o).select((F.col("pos") - o).cast("int").alias("step"), "time",
                                                         F.col("order_count").cast("double").alias("actual"))
        frames.append(pred.select("origin_time", (F.col("_i") + 1).cast("int").alias("step"), "prediction",
                                  "naive_prediction").join(actual, "step"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    out = out.select("origin_time", "step", "time", "actual", "prediction",
                     F.abs(F.col("actual") - F.col("prediction")).alias("abs_error"), "naive_prediction",
                     F.abs(F.col("actual") - F.col("naive_prediction")).alias("naive_abs_error"))
    # The result is a few rows per origin; keep it so the cached positions can be released.
    out = out.checkpoint(eager=True)
    pos.unpersist()
    return out


def zone_forecasts(zone_series: DataFrame, keys: tuple[str, ...] = ("city", "zone"), hidden: int = HIDDEN,
                   epochs: int = EPOCHS, lr: float = LEARNING_RATE, width_minutes: int = 5) -> DataFrame:
    """Train one forecaster per zone and predict each zone's next 3 windows.

    Each zone's series holds at most one row per 5-minute window of the span, however many
    orders it has, so a zone's samples fit one task; zones train in parallel across tasks.
    Zones with fewer than 9 windows are absent.
    """
    key_fields = [zone_series.schema[k] for k in keys]
    schema = T.StructType(key_fields + [T.StructField("step", T.IntegerType()), T.StructField("last_us", T.LongType()),
                                        T.StructField("prediction", T.DoubleType())])
    span = LOOKBACK + HORIZON

    def per_zone(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("time_us", ignore_index=True)
        counts = pdf["order_count"].to_numpy(dtype=np.float64)
        n = len(counts)
        if n < span:
            return pd.DataFrame(columns=[f.name for f in schema.fields])
        idx = np.arange(n - span + 1)[:, None] + np.arange(span)[None, :]
        windows = counts[idx]
        key_text = "|".join(str(pdf[k].iloc[0]) for k in keys)
        seed = int(np.frombuffer(key_text.encode("utf-8").ljust(8, b"\0")[:8], dtype=np.uint64)[0] % (2 ** 31))
        theta, _ = lstm.train_local(windows[:, :LOOKBACK], windows[:, LOOKBACK:], hidden, epochs, lr, seed)
        pred = lstm.forward(theta, counts[None, -LOOKBACK:], hidden, HORIZON)[0]
        out = {k: [pdf[k].iloc[0]] * HORIZON for k in keys}
        out.update({"step": [1, 2, 3], "last_us": [int(pdf["time_us"].iloc[-1])] * HORIZON,
                    "prediction": pred.astype(float)})
        return pd.DataFrame(out)

    # One task per zone where possible: an explicit partition count is not coalesced by adaptive
    # execution, and the grouping reuses this hash partitioning without another shuffle.
    zones = zone_series.select(*keys).distinct().count()
    parts = max(1, min(zones, 4 * zone_series.sparkSession.sparkContext.defaultParallelism))
    # Times go to pandas as epoch microseconds and come back the same way, so the session time
    # zone never enters the arithmetic.
    series_us = zone_series.select(*keys, F.unix_micros("time").alias("time_us"), "order_count")
    out = series_us.repartition(parts, *keys).groupBy(*keys).applyInPandas(per_zone, schema)
    step_us = F.col("step").cast("long") * (width_minutes * 60 * 1_000_000)
    return out.select(*keys, "step", F.timestamp_micros(F.col("last_us") + step_us).alias("time"), "prediction")
