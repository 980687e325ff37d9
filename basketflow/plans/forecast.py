"""Forecasting jobs: the demand series, training samples, training, scoring and forecasts."""

from __future__ import annotations

import numpy as np
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, functions as F

from basketflow.operators import forecast as fc
from basketflow.operators.series import demand_series, latest, preview, sequences, sequences_by_key, sequences_gap_filled
from basketflow.plans import inputs
from basketflow.session import checkpoint_root, run_folder
from basketflow.sources.sinks import write_table
from basketflow.sources.tables import read_table


def series(spark: SparkSession, source_dir: str) -> DataFrame:
    return demand_series(inputs.silver(spark, source_dir))


def publish_series(spark: SparkSession, silver: DataFrame, path: str, mode: str = "overwrite") -> DataFrame:
    """Write the series sorted by time (``overwrite`` replaces, ``append`` repeats); read it back."""
    write_table(demand_series(silver).orderBy("time"), path, mode=mode)
    return read_table(spark, path)


def demand_series_publish(spark: SparkSession, source_dir: str) -> DataFrame:
    path = run_folder(spark, "demand_series") + "/series"
    return publish_series(spark, inputs.silver(spark, source_dir), path, "overwrite")


def demand_series_append(spark: SparkSession, source_dir: str) -> DataFrame:
    path = run_folder(spark, "demand_series_append") + "/series"
    silver = inputs.silver(spark, source_dir)
    publish_series(spark, silver, path, "append")
    return publish_series(spark, silver, path, "append")


def training_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    return sequences(series(spark, source_dir))


def training_sequences_gap_filled(spark: SparkSession, source_dir: str) -> DataFrame:
    return sequences_gap_filled(spark, series(spark, source_dir))


def zone_demand_gap_filled(spark: SparkSession, source_dir: str) -> DataFrame:
    """Training samples of every city and zone, each from its own series without gaps."""
    return sequences_by_key(demand_series(inputs.silver(spark, source_dir), keys=("city", "zone")), ("city", "zone"))


def latest_windows(spark: SparkSession, source_dir: str) -> DataFrame:
    return latest(series(spark, source_dir), 6).select("pos", "time", "order_count")


def gold_preview(spark: SparkSession, source_dir: str) -> DataFrame:
    return preview(series(spark, source_dir), 200).select("pos", "time", "order_count")


def save_model(spark: SparkSession, model: fc.Model, path: str) -> None:
    """Keep trained weights as a one-row table: sizes, the flat parameter vector, the loss curve."""
    rows = [(int(model.hidden), int(model.outputs), [float(v) for v in model.theta],
             [(int(e), float(v)) for e, v in model.history])]
    schema = "hidden int, outputs int, theta array<double>, history array<struct<epoch:int,loss:double>>"
    write_table(spark.createDataFrame(rows, schema), path)


def load_model(spark: SparkSession, path: str) -> fc.Model:
    row = read_table(spark, path).first()
    return fc.Model(np.asarray(row["theta"]), row["hidden"], row["outputs"])


def series_fingerprint(s: DataFrame) -> str:
    """A digest of the series' contents, to find a model trained on exactly this series."""
    row = s.agg(F.count(F.lit(1)).alias("n"),
                F.sum(F.xxhash64("time", "order_count") % 1000000007).alias("h")).first()
    return f"{row['n']}-{row['h']}"


def trained_model(spark: SparkSession, s: DataFrame) -> tuple[fc.Model, str]:
    """The forecaster for a series, trained once per application and kept under the shared
    checkpoint folder.

    Models are stored per application, series fingerprint and training settings, so the training,
    forecast and report jobs of one application over the same series share one set of weights,
    and a new application trains afresh.
    """
    app = spark.sparkContext.applicationId
    key = f"lstm-h{fc.HIDDEN}-e{fc.EPOCHS}-{series_fingerprint(s)}"
    path = f"{checkpoint_root(spark)}/basketflow/models/{app}/{key}"
    try:
        saved = read_table(spark, path)
        row = saved.first()
        curve = saved.select(F.explode("history").alias("h")).select("h.*").collect()
        return fc.Model(np.asarray(row["theta"]), row["hidden"], row["outputs"],
                        [(int(r["epoch"]), float(r["loss"])) for r in curve]), path
    except AnalysisException:
        pass
    model = fc.fit(sequences(s))
    save_model(spark, model, path)
    return model, path


def _trained(spark: SparkSession, source_dir: str) -> tuple[DataFrame, fc.Model, str]:
    """The series, stored so that bronze is validated once and nothing stays cached, and its model."""
    stored = run_folder(spark, "forecast") + "/series"
    write_table(series(spark, source_dir), stored)
    s = read_table(spark, stored)
    model, path = trained_model(spark, s)
    return s, model, path


def forecast_train(spark: SparkSession, source_dir: str) -> DataFrame:
    _, model, _ = _trained(spark, source_dir)
    return fc.training_curve(spark, model)


def forecast_next_windows(spark: SparkSession, source_dir: str) -> DataFrame:
    s, _, path = _trained(spark, source_dir)
    return fc.forecast(s, load_model(spark, path))


def forecast_report(spark: SparkSession, source_dir: str) -> DataFrame:
    s, _, path = _trained(spark, source_dir)
    return fc.forecast_report(s, load_model(spark, path))


def lstm_score(spark: SparkSession, source_dir: str) -> DataFrame:
    return fc.score(training_sequences(spark, source_dir), fc.stand_in_model())


def lstm_loss(spark: SparkSession, source_dir: str) -> DataFrame:
    return fc.mse(lstm_score(spark, source_dir))


def forecast_backtest(spark: SparkSession, source_dir: str) -> DataFrame:
    return fc.backtest(spark, series(spark, source_dir))


def zone_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    zones = demand_series(inputs.silver(spark, source_dir), keys=("city", "zone"))
    return fc.zone_forecasts(zones).select("city", "zone", "step", "time", "prediction")


