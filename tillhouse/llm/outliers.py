"""Robust per-group Mahalanobis distances for any number and size of groups, using only DataFrame functions.

The minimum covariance determinant (MCD) estimate is the mean and covariance of a group's most concentrated subset, so
outliers cannot mask themselves by inflating it. See Rousseeuw and Van Driessen (Technometrics 1999) for the
concentration steps, and Boudt et al. (Statistics and Computing 2020) for regularising a singular covariance.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    expr,
    least,
    lit,
    log1p,
    percentile,
    rint,
)

from tillhouse.operators.joins import skew_join
from tillhouse.storage.scratch import materialize, materialize_and_release

_NORMAL_IQR = 1.349
_BINS_PER_LOG_UNIT = 50
_CONVERGENCE_TOLERANCE = 0.02


def chi_square_cdf(value: float, dof: int) -> float:
    """Return the probability that a chi-square variable with ``dof`` degrees of freedom is at most ``value``."""
    if value <= 0:
        return 0.0
    powers = (dof / 2 + term for term in range(int(value) + 100))
    return sum(
        math.exp(power * math.log(value / 2) - value / 2 - math.lgamma(power + 1))
        for power in powers
    )


def chi_square_quantile(probability: float, dof: int) -> float:
    """Compute the inverse chi-square CDF at ``probability`` by bisection."""
    low, high = 0.0, 10.0 * dof + 100
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if chi_square_cdf(middle, dof) < probability
            else (low, middle)
        )
    return high


class RobustScatter:
    """Per-group MCD estimator. ``min_stddev`` maps each feature column to a lower bound on its standard deviation."""

    def __init__(self, min_stddev: Mapping[str, float], group_column: str):
        self._names = list(min_stddev)
        self._floors = list(min_stddev.values())
        self._group = group_column
        self._axes = range(len(self._names))
        self._cells = [(row, column) for row in self._axes for column in range(row + 1)]

    def fit(
        self, points: DataFrame, *, support: float = 0.7, max_steps: int = 10
    ) -> DataFrame:
        """Return each group's ``size`` and the mean and covariance of its most concentrated ``support`` fraction.

        Initial estimates come from medians and quartiles. Each step scans all points once and refits to the nearest
        ones, until no group's determinant shrinks by more than two percent or ``max_steps`` is reached.
        """
        estimates = materialize(self._factorized(self._from_quartiles(points)))
        for step in range(max_steps):
            moments = self._nearest_moments(
                self.with_distance(points, estimates), support
            )
            estimates = materialize_and_release(estimates, self._factorized(moments))
            if (
                step
                and estimates.where(
                    col("log_det_before") - col("log_det") > _CONVERGENCE_TOLERANCE
                ).isEmpty()
            ):
                break
        return estimates

    def with_distance(self, points: DataFrame, estimates: DataFrame) -> DataFrame:
        """Add ``squared_distance`` and the group's ``size`` and ``log_det``, or nulls if the group has no estimate."""
        joined = skew_join(points, estimates, self._group, "left")
        for row, name in enumerate(self._names):
            solved_terms = "".join(
                f" - root_{row}_{column} * white_{column}" for column in range(row)
            )
            joined = joined.withColumn(
                f"white_{row}",
                expr(f"({name} - mean_{row}{solved_terms}) / root_{row}_{row}"),
            )
        squared_distance = expr(
            " + ".join(f"white_{row} * white_{row}" for row in self._axes)
        )
        return joined.select(
            *points.columns,
            "size",
            "log_det",
            squared_distance.alias("squared_distance"),
        )

    def _from_quartiles(self, points: DataFrame) -> DataFrame:
        def quartiles(name: str, floor: float) -> Column:
            # Quantize the values so the exact percentile's aggregation state does not grow with the group size.
            return percentile(
                rint(col(name) * (10 / floor)) * (floor / 10), [0.25, 0.5, 0.75]
            ).alias(name)

        stats = points.groupBy(self._group).agg(
            count("*").alias("size"), *map(quartiles, self._names, self._floors)
        )
        variances = [
            f"pow(({name}[2] - {name}[0]) / {_NORMAL_IQR}, 2)" for name in self._names
        ]
        return stats.selectExpr(
            self._group,
            "size",
            *(f"{name}[1] AS mean_{row}" for row, name in enumerate(self._names)),
            *(
                f"{variances[row] if row == column else '0D'} AS cov_{row}_{column}"
                for row, column in self._cells
            ),
        )

    def _nearest_moments(self, points: DataFrame, support: float) -> DataFrame:
        """Compute the mean and covariance of the nearest ``support`` fraction of each group's points.

        To avoid sorting the points, they are aggregated into narrow distance bins, a few hundred per group.
        The bin containing the support cutoff is weighted proportionally.
        """
        terms = {f"sum_{row}": name for row, name in enumerate(self._names)}
        terms |= {
            f"sum_{row}_{column}": f"{self._names[row]} * {self._names[column]}"
            for row, column in self._cells
        }
        keys = [self._group, "size", "log_det"]
        distance_bin = F.floor(log1p("squared_distance") * _BINS_PER_LOG_UNIT).alias(
            "shell"
        )
        bins = points.groupBy(*keys, distance_bin).agg(
            count("*").alias("points"),
            *(expr(f"sum({term}) AS {name}") for name, term in terms.items()),
        )
        n_closer = F.sum("points").over(
            Window.partitionBy(self._group).orderBy("shell")
        ) - col("points")
        n_support = ceil(col("size") * support)
        weighted = bins.withColumn(
            "weight",
            least((n_support - n_closer) / col("points"), lit(1.0)) / n_support,
        )
        averages = (expr(f"sum(weight * {name}) AS {name}") for name in terms)
        # Consistency correction: truncating a normal sample to the support shrinks its covariance by this factor.
        dof = len(self._names)
        consistency_factor = (
            chi_square_cdf(chi_square_quantile(support, dof), dof + 2) / support
        )
        return (
            weighted.where("weight > 0")
            .groupBy(*keys)
            .agg(*averages)
            .selectExpr(
                self._group,
                "size",
                "log_det AS log_det_before",
                *(f"sum_{row} AS mean_{row}" for row in self._axes),
                *(
                    f"(sum_{i}_{j} - sum_{i} * sum_{j}) / {consistency_factor}D AS cov_{i}_{j}"
                    for i, j in self._cells
                ),
            )
        )

    def _factorized(self, moments: DataFrame) -> DataFrame:
        """Add the Cholesky factor and log determinant of the covariance, regularised by the minimum variances."""
        for row, column in self._cells:
            residual = f"cov_{row}_{column}" + "".join(
                f" - root_{row}_{k} * root_{column}_{k}" for k in range(column)
            )
            min_variance = self._floors[row] ** 2
            entry = (
                f"sqrt({residual} + {min_variance}D)"
                if row == column
                else f"({residual}) / root_{column}_{column}"
            )
            moments = moments.withColumn(f"root_{row}_{column}", expr(entry))
        return moments.withColumn(
            "log_det",
            expr(" + ".join(f"2 * ln(root_{row}_{row})" for row in self._axes)),
        )
