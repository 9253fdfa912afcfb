"""Choice between a linear and a non-linear return model on splits in time order.

A random forest is the non-linear candidate: each level of all its trees takes one pass over the
training rows, where boosted trees need one for every level of every tree.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketflow.operators import models as M
from marketflow.schemas import FEATURE_KEYS, LABEL, MODEL_INPUTS
from marketflow.sources.sinks import write_table

CHOICE_SCHEMA = ("aggregation int, estimator string, n_train long, n_validation long, n_test long, "
                 "validation_mse double, test_mse double, baseline_mse double, chosen boolean")


def estimators(seed: int) -> dict:
    """Both candidates; the first wins a tie."""
    columns = {"featuresCol": "features", "labelCol": LABEL, "predictionCol": "score"}
    return {
        "linear": LinearRegression(**columns, solver="normal"),
        "nonlinear": RandomForestRegressor(**columns, numTrees=20, maxDepth=8, featureSubsetStrategy="0.7", seed=seed),
    }


def prepare_in_time_order(rows: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Rows with their split, scaled by the ranges of the training rows alone; and those ranges."""
    rows = write_table(rows.select(*FEATURE_KEYS, "open_time", *M.SCALED), f"{path}/rows")
    parted = write_table(rows.join(M.chronological_split(rows), FEATURE_KEYS), f"{path}/parted")
    ranges = write_table(M.ranges_wide(parted.where("split = 'train'")), f"{path}/train_ranges")
    scaled = M.minmax_scale(parted, ranges, keep=(*FEATURE_KEYS, "split"))
    return write_table(scaled.select("aggregation", "split", *M.SCALED), f"{path}/scaled",
                       sort_by=["aggregation", "split"]), ranges


def choose_models(rows: DataFrame, path: str, seed: int = 42) -> DataFrame:
    """Fit both estimators per horizon, save the better one under ``path`` and return the errors of both.

    ``rows`` are feature rows without nulls.  The lower error on the validation rows decides; test rows only
    report.  Errors are in scaled units, and ``baseline_mse`` is the test error of always predicting the
    training rows' mean.  A horizon with an empty split is left out.
    """
    spark = rows.sparkSession
    scaled, ranges = prepare_in_time_order(rows, path)
    stats = {}
    for row in scaled.groupBy("aggregation", "split").agg(F.count("*").alias("n"), F.avg(LABEL).alias("mean")).collect():
        stats.setdefault(row.aggregation, {})[row.split] = row
    report, chosen, summary = [], {}, []
    for horizon, splits in sorted(stats.items()):
        if set(splits) != set(M.SPLITS):
            continue
        own = scaled.where(F.col("aggregation") == horizon)
        train, held_out = own.where("split = 'train'"), own.where("split <> 'train'")
        counts = [splits[s].n for s in M.SPLITS]
        found = []
        for name, estimator in estimators(seed).items():
            model = Pipeline(stages=[VectorAssembler(inputCols=MODEL_INPUTS, outputCol="features"), estimator]).fit(train)
            error, base = F.col("score") - F.col(LABEL), F.lit(splits["train"].mean) - F.col(LABEL)
            errors = {r.split: r for r in model.transform(held_out).groupBy("split").agg(
                F.avg(error * error).alias("mse"), F.avg(base * base).alias("base")).collect()}
            found.append((errors["validation"].mse, name, errors["test"], model))
        best = min(found, key=lambda f: f[0])
        chosen[horizon] = best[3]
        summary.append(dict(zip(("aggregation", "n_train", "n_validation", "n_test", "validation_mse"),
                                (horizon, *counts, best[0]))))
        report += [(horizon, name, *counts, validation, test.mse, test.base, name == best[1])
                   for validation, name, test, _ in found]
    M.save_models(chosen, ranges, summary, f"{path}/models")
    return spark.createDataFrame(report, CHOICE_SCHEMA)
