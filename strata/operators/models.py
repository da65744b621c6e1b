"""Probability models on Spark ML: a logistic regression over assembled,
standardised features, and the log-loss used to evaluate it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fit_and_score(train: DataFrame, score: DataFrame, features: Sequence[str], label: str,
                  out: str, reg: float = 0.01) -> DataFrame:
    """Fit on ``train`` and add ``out``, the probability of label 1, to ``score``.

    Training is distributed (Spark ML aggregates gradients across tasks);
    scoring is a narrow projection.
    """
    assembler = VectorAssembler(inputCols=list(features), outputCol="_raw", handleInvalid="keep")
    scaler = StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True)
    lr = LogisticRegression(featuresCol="_features", labelCol=label, probabilityCol="_prob",
                            regParam=reg, elasticNetParam=0.0, maxIter=100)
    model = Pipeline(stages=[assembler, scaler, lr]).fit(train.withColumn(label, F.col(label).cast("double")))
    scored = model.transform(score)
    return scored.withColumn(out, vector_to_array(F.col("_prob"))[1]).drop("_raw", "_features", "rawPrediction",
                                                                           "_prob", "prediction")


def log_loss(prob: Column, label: Column, eps: float = 1e-15) -> Column:
    """Aggregate: mean negative log-likelihood of 0/1 labels."""
    p = F.least(F.greatest(prob, F.lit(eps)), F.lit(1 - eps))
    return F.avg(-(label * F.log(p) + (1 - label) * F.log(1 - p)))


REG_GRID = (0.01, 0.1, 0.3, 1.0, 3.0, 10.0)


def choose_reg(train: DataFrame, features: Sequence[str], label: str, period: str, holdout: int,
               grid: Sequence[float] = REG_GRID) -> float:
    """Regularization chosen on a time split of the training rows: fit on
    periods before the last ``holdout`` ones, pick the grid value with the
    lowest log loss on those last periods.  The strongest values shrink the
    model towards the base rate, so small samples fall back to it."""
    last = train.agg(F.max(period)).first()[0]
    if last is None:
        return grid[0]
    fit_part = train.where(F.col(period) <= last - holdout)
    valid = train.where(F.col(period) > last - holdout)
    if fit_part.limit(1).count() == 0 or valid.limit(1).count() == 0:
        return grid[-1]
    best, best_loss = grid[0], None
    for reg in grid:
        scored = fit_and_score(fit_part, valid, features, label, "_p", reg)
        loss = scored.agg(log_loss(F.col("_p"), F.col(label).cast("double"))).first()[0]
        if best_loss is None or loss < best_loss:
            best, best_loss = reg, loss
    return best
