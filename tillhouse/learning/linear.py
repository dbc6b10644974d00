"""Generalised linear models, fitted by MLlib and applied as plain column expressions."""

from collections.abc import Mapping
from typing import Literal

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, greatest, lit, try_divide

# A small ridge penalty keeps the fit well defined under collinearity or perfect separation.
_RIDGE_PENALTY = 1e-4

_MIN_WEIGHT = 1e-12


def recency_weight(age: Column, half_life: float) -> Column:
    """Return an exponential decay weight with the given ``half_life``, floored so that it never reaches zero."""
    return greatest(F.pow(0.5, age / half_life), lit(_MIN_WEIGHT))


def fit_linear(
    training_df: DataFrame,
    features: Mapping[str, Column],
    label: Column,
    family: Literal["gaussian", "binomial"],
    weight: Column | None = None,
) -> Column:
    """Fit a GLM of ``label`` on ``features`` and return a prediction expression over the same columns.

    Each iteration is one distributed aggregation of a features-by-features matrix. If the label or all features are
    constant, the prediction falls back to the weighted mean label, or to 0 if there are no training rows.
    ``training_df`` is scanned once per iteration, so materialize it first.
    """
    columns = {
        **features,
        "label": label,
        "weight": lit(1) if weight is None else weight,
    }
    numeric_df = training_df.select(
        *(expr.cast("double").alias(name) for name, expr in columns.items())
    )
    stats = numeric_df.agg(
        try_divide(F.sum(col("label") * col("weight")), F.sum("weight")).alias("mean"),
        *((F.min(name) < F.max(name)).alias(name) for name in (*features, "label")),
    ).first()
    non_constant_cols = [name for name in features if stats[name]]
    if not (non_constant_cols and stats.label):
        return lit(stats.mean or 0.0)

    regression = GeneralizedLinearRegression(
        family=family, weightCol="weight", regParam=_RIDGE_PENALTY
    )
    model = regression.fit(
        VectorAssembler(inputCols=non_constant_cols, outputCol="features").transform(
            numeric_df
        )
    )
    coefficients = zip(non_constant_cols, model.coefficients.tolist(), strict=True)
    score = sum(
        (features[name].cast("double") * coef for name, coef in coefficients),
        lit(model.intercept),
    )
    return score if family == "gaussian" else 1 / (1 + exp(-score))
