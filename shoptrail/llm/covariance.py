"""Per-group minimum covariance determinant (MCD) estimation in pure Spark SQL.

Uses the concentration steps (C-steps) of Rousseeuw and Van Driessen (1999). Each step is one
aggregation over all points, so groups can be arbitrarily large.
"""

import math
from collections.abc import Sequence
from itertools import combinations_with_replacement
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    expr,
    floor,
    greatest,
    least,
    lit,
    log1p,
    percentile,
    rint,
    row_number,
)

from shoptrail.operators.joins import lookup_join
from shoptrail.workspace import materialize_with_metrics

# Points are ranked approximately using log-scale distance bins, with this many per factor of e.
_BINS_PER_LOG_UNIT = 16

# Exact quartiles are computed on values quantized to this many steps per resolution. Unlike a
# quantile sketch, this is independent of partitioning, and it needs only one count per grid step.
_GRID_STEPS = 4

_CONVERGENCE_TOLERANCE = 0.02
_REWEIGHT_CONFIDENCE = 0.975
_NORMAL_IQR = 1.349


def chi_square_quantile(probability: float, dof: int) -> float:
    """Return the chi-square quantile using the Wilson-Hilferty cube-root approximation."""
    return dof * _wilson_hilferty_distribution(dof).inv_cdf(probability) ** 3


def _wilson_hilferty_distribution(dof: int) -> NormalDist:
    return NormalDist(1 - 2 / (9 * dof), math.sqrt(2 / (9 * dof)))


def _consistency_factor(fraction: float, num_dims: int) -> float:
    """Return the covariance correction for using only the nearest ``fraction`` of Gaussian data."""
    cutoff = chi_square_quantile(fraction, num_dims) / (num_dims + 2)
    return fraction / _wilson_hilferty_distribution(num_dims + 2).cdf(cutoff ** (1 / 3))


class RobustCovariance:
    """Estimates a ``center`` and ``precision`` matrix per ``group`` from columns ``x0``, ``x1``, ...

    The fit uses the ``support_fraction`` of each group's points with the smallest covariance
    determinant. The squared ``resolutions`` are added to the variances as ridge regularization,
    which keeps the matrix invertible when most points have the same value.
    """

    def __init__(
        self,
        resolutions: Sequence[float],
        support_fraction: float = 0.75,
        max_steps: int = 20,
    ):
        self._ridge = [resolution**2 for resolution in resolutions]
        self._grid = [resolution / _GRID_STEPS for resolution in resolutions]
        self._support = support_fraction
        self._max_steps = max_steps
        self._size = len(resolutions)
        self._axes = range(self._size)
        self._pairs = list(combinations_with_replacement(self._axes, 2))
        self._moments = {
            "n": "1D",
            **{f"s{i}": f"x{i}" for i in self._axes},
            **{f"s{i}_{j}": f"x{i} * x{j}" for i, j in self._pairs},
        }

    def squared_distance(self) -> Column:
        """Return the squared Mahalanobis distance of each point under its joined model."""
        terms = (
            f"{2 - (i == j)} * precision[{i * self._size + j}]"
            f" * (x{i} - center[{i}]) * (x{j} - center[{j}])"
            for i, j in self._pairs
        )
        return greatest(expr(" + ".join(terms)), lit(0.0))

    def fit(self, points: DataFrame) -> DataFrame:
        """Return each group's reweighted model and ``size``. Scans ``points`` once per step.

        C-steps run from two initial estimates, one based on the medians and one on the empirical
        covariance. Each converges when its determinant stops decreasing, and the one with the
        lower determinant is selected.
        """
        models = self._starts(points).withColumns(
            {"best": lit(math.inf), "moving": lit(True)}
        )
        for _ in range(self._max_steps):
            updated_models = self._concentrate(points, models.filter("moving"))
            models, metrics = materialize_with_metrics(
                models.filter("NOT moving")
                .unionByName(updated_models)
                .repartition("group"),
                moving=count_if("moving"),
            )
            if not metrics["moving"]:
                break

        rank = row_number().over(Window.partitionBy("group").orderBy("best", "start"))
        best_models = models.withColumn("place", rank).filter("place = 1")
        cutoff = chi_square_quantile(_REWEIGHT_CONFIDENCE, self._size)
        inliers = lookup_join(points, best_models, "group", weight="size").filter(
            self.squared_distance()
            <= cutoff * _consistency_factor(self._support, self._size)
        )
        moment_sums = inliers.groupBy("group", "size").agg(*self._sums())
        scale = _consistency_factor(_REWEIGHT_CONFIDENCE, self._size)
        return self._inverted(
            moment_sums.selectExpr("group", "size", *self._shape(scale))
        ).drop("log_det")

    def _starts(self, points: DataFrame) -> DataFrame:
        quartiles = (
            percentile(rint(col(f"x{i}") / step) * step, [0.25, 0.5, 0.75]).alias(
                f"q{i}"
            )
            for i, step in enumerate(self._grid)
        )
        medians = ", ".join(f"q{i}[1]" for i in self._axes)
        iqr_covariance = self._matrix(
            lambda i, j: (
                f"pow((q{i}[2] - q{i}[0]) / {_NORMAL_IQR}, 2)" if i == j else "0D"
            )
        )
        empirical_estimate = ", ".join(self._shape())
        return self._inverted(
            points.groupBy("group")
            .agg(count("*").alias("size"), *self._sums(), *quartiles)
            .selectExpr(
                "group",
                "size",
                f"inline(array(struct(0 AS start, array({medians}) AS center, {iqr_covariance} AS matrix),"
                f" struct(1 AS start, {empirical_estimate})))",
            )
        ).drop("log_det")

    def _concentrate(self, points: DataFrame, models: DataFrame) -> DataFrame:
        """Refit each model to its nearest points, giving the boundary bin a fractional weight."""
        keys = ["group", "size", "start", "best"]
        preceding_count = F.sum("n").over(
            Window.partitionBy("group", "start").orderBy("bin")
        ) - col("n")
        bin_weight = least(
            (ceil(col("size") * self._support) - preceding_count) / col("n"), lit(1.0)
        )
        support_moments = (
            lookup_join(points, models, "group", weight="size")
            .groupBy(
                *keys,
                floor(log1p(self.squared_distance()) * _BINS_PER_LOG_UNIT).alias("bin"),
            )
            .agg(*self._sums())
            .withColumn("part", bin_weight)
            .filter("part > 0")
            .groupBy(*keys)
            .agg(*[expr(f"sum(part * {name}) AS {name}") for name in self._moments])
        )
        return (
            self._inverted(support_moments.selectExpr(*keys, *self._shape()))
            .withColumn("moving", col("log_det") < col("best") - _CONVERGENCE_TOLERANCE)
            .drop("best")
            .withColumnRenamed("log_det", "best")
        )

    def _sums(self) -> list[Column]:
        return [expr(f"sum({term}) AS {name}") for name, term in self._moments.items()]

    def _matrix(self, entry_fn) -> str:
        """Build SQL for a flattened symmetric matrix with the ridge added to its diagonal."""
        entries = (
            f"{entry_fn(min(i, j), max(i, j))} + {self._ridge[i] * (i == j)}D"
            for i in self._axes
            for j in self._axes
        )
        return f"array({', '.join(entries)})"

    def _shape(self, scale: float = 1.0) -> list[str]:
        """Build SQL for the ``center`` and covariance ``matrix`` from the moment sums."""
        center = ", ".join(f"s{i} / n" for i in self._axes)
        matrix = self._matrix(
            lambda i, j: f"{scale}D * (s{i}_{j} - s{i} * s{j} / n) / n"
        )
        return [f"array({center}) AS center", f"{matrix} AS matrix"]

    def _inverted(self, models: DataFrame) -> DataFrame:
        """Replace ``matrix`` with its inverse and log determinant using Gauss-Jordan elimination."""
        num_dims = self._size
        row = f"int(at div {num_dims})"
        column = f"at % {num_dims}"
        pivot = f"done.precision[k * {num_dims + 1}]"
        pivot_column_entry = f"done.precision[{row} * {num_dims} + k]"
        pivot_row_entry = f"done.precision[k * {num_dims} + {column}]"
        inverse = f"""
            aggregate(
                sequence(0, {num_dims - 1}),
                named_struct('precision', matrix, 'log_det', ln(1D)),
                (done, k) -> named_struct(
                    'precision', transform(done.precision, (value, at) -> CASE
                        WHEN {row} = k AND {column} = k THEN 1 / {pivot}
                        WHEN {row} = k THEN value / {pivot}
                        WHEN {column} = k THEN -value / {pivot}
                        ELSE value - {pivot_column_entry} * {pivot_row_entry} / {pivot} END),
                    'log_det', done.log_det + ln({pivot})))
        """
        return models.selectExpr("* EXCEPT (matrix)", f"inline(array({inverse}))")
