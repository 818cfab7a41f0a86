"""Minimum covariance determinant (MCD) estimation for many groups of points at once, using DataFrame operations.

MCD is the mean and covariance of the subset of a group's points with the smallest covariance determinant, which makes
it robust to outliers. The subset is found by concentration steps (Rousseeuw and Van Driessen, 1999) from two
deterministic initializations. Each covariance is regularized by adding the identity (Boudt et al., 2020), so it stays
invertible when most points are identical; scale each coordinate so that a deviation of 1 is within normal variation.
"""

import math
from functools import reduce
from itertools import combinations_with_replacement, product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybreak.functions.values import clamp
from daybreak.operators.partitioning import lookup_join
from daybreak.sources.storage import TempTableStore

# A search has converged once a step reduces the log determinant by less than this.
TOLERANCE = 1e-3
# Bins per unit of log(1 + squared distance). Ranking bins instead of points avoids sorting a whole group.
NUM_DISTANCE_BINS = 64


def fit_robust_covariance(
    points: DataFrame,
    dimensions: int,
    support_fraction: float,
    min_points: int,
    temp_store: TempTableStore,
) -> DataFrame:
    """Estimate the `centre` and flattened `precision` matrix of each `scope` with at least `min_points` points.

    `points` must have a `scope` column and a `point` array. Each estimate uses `support_fraction` of a group's points.
    """
    # Correct for the shrinkage of a normal distribution's covariance when only the central points are used.
    consistency_factor = support_fraction / chi_square_cdf(
        chi_square_quantile(support_fraction, dimensions), dimensions + 2
    )
    active_models = temp_store.keep(_initial_estimates(points, dimensions, min_points))
    converged_models = [active_models.limit(0)]
    while not active_models.isEmpty():
        updated_models = temp_store.keep(
            _concentration_step(
                points, active_models, dimensions, support_fraction, consistency_factor
            )
        )
        improved = F.col("before") - F.col("log_det") > TOLERANCE
        converged_models.append(updated_models.filter(~improved).drop("before"))
        active_models = updated_models.filter(improved).drop("before")
    best = F.min_by(
        F.struct("centre", "precision"), F.struct(F.round("log_det", 9), "start")
    ).alias("best")
    return (
        reduce(DataFrame.unionByName, converged_models)
        .groupBy("scope")
        .agg(best)
        .select("scope", "best.*")
    )


def squared_mahalanobis(dimensions: int) -> Column:
    """Return the squared Mahalanobis distance of `point` from `centre`, given the `precision` matrix."""
    terms = [
        f"{2 - (i == j)} * precision[{i * dimensions + j}] * (point[{i}] - centre[{i}]) * (point[{j}] - centre[{j}])"
        for i, j in combinations_with_replacement(range(dimensions), 2)
    ]
    return F.abs(F.expr(" + ".join(terms)))


def chi_square_cdf(value: float, degrees_of_freedom: int) -> float:
    """Evaluate the chi-square CDF using the series expansion of the incomplete gamma function."""
    shapes = (degrees_of_freedom / 2 + k for k in range(int(value) + 100))
    return sum(
        math.exp(shape * math.log(value / 2) - value / 2 - math.lgamma(shape + 1))
        for shape in shapes
    )


def chi_square_quantile(probability: float, degrees_of_freedom: int) -> float:
    """Invert `chi_square_cdf` by bisection."""
    low, high = 0.0, 200.0 + 10 * degrees_of_freedom
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if chi_square_cdf(middle, degrees_of_freedom) < probability
            else (low, middle)
        )
    return high


def _moment_expressions(dimensions: int) -> dict[str, str]:
    """Return SQL expressions for the coordinates and their pairwise products, keyed by column name."""
    pairs = combinations_with_replacement(range(dimensions), 2)
    first_moments = {f"m{i}": f"point[{i}]" for i in range(dimensions)}
    return first_moments | {f"m{i}_{j}": f"point[{i}] * point[{j}]" for i, j in pairs}


def _initial_estimates(
    points: DataFrame, dimensions: int, min_points: int
) -> DataFrame:
    """Build two initial estimates per group: one from all points, and one at the medians with identity precision."""
    # Rounding bounds the number of distinct values that the median aggregate has to track.
    medians = F.array(
        *(
            F.expr(f"median(floor(point[{i}] * 8 + 0.5D)) / 8")
            for i in range(dimensions)
        )
    )
    means = [
        F.expr(f"avg({term}) AS {name}")
        for name, term in _moment_expressions(dimensions).items()
    ]
    group_stats = points.groupBy("scope").agg(
        F.count("*").alias("n"), medians.alias("medians"), *means
    )
    identity = F.array(
        *(F.lit(float(i == j)) for i, j in product(range(dimensions), repeat=2))
    )
    classical_init = F.struct(F.lit(0).alias("start"), "centre", "precision")
    median_init = F.struct(
        F.lit(1).alias("start"),
        F.col("medians").alias("centre"),
        identity.alias("precision"),
    )
    estimates = _with_estimate(
        group_stats.filter(F.col("n") >= min_points), dimensions, 1.0
    )
    return estimates.select(
        "scope",
        "n",
        F.inline(F.array(classical_init, median_init)),
        F.lit(math.inf).alias("log_det"),
    )


def _concentration_step(
    points: DataFrame,
    models: DataFrame,
    dimensions: int,
    support_fraction: float,
    consistency_factor: float,
) -> DataFrame:
    """Refit each model on its nearest points. Points in the last included distance bin get a fractional weight."""
    group_keys = ["scope", "n", "start", "before"]
    moments = _moment_expressions(dimensions)
    joined = lookup_join(
        points, models.withColumnRenamed("log_det", "before"), "scope", "point"
    )
    bins = joined.groupBy(
        *group_keys,
        F.floor(F.log1p(squared_mahalanobis(dimensions)) * NUM_DISTANCE_BINS).alias(
            "ring"
        ),
    ).agg(
        F.count("*").alias("count"),
        *(F.expr(f"sum({term}) AS {name}") for name, term in moments.items()),
    )
    preceding_count = F.sum("count").over(
        Window.partitionBy(*group_keys).orderBy("ring")
    ) - F.col("count")
    weighted_bins = bins.withColumn(
        "share",
        clamp(
            (F.ceil(F.col("n") * support_fraction) - preceding_count) / F.col("count"),
            0.0,
            1.0,
        ),
    )
    means = [
        F.expr(f"sum(share * {name}) / sum(share * count) AS {name}")
        for name in moments
    ]
    estimates = _with_estimate(
        weighted_bins.groupBy(*group_keys).agg(*means), dimensions, consistency_factor
    )
    return estimates.select(*group_keys, "centre", "precision", "log_det")


def _with_estimate(
    moments: DataFrame, dimensions: int, consistency_factor: float
) -> DataFrame:
    """Add `centre`, `precision` and `log_det` from the moments, inverting the covariance by Gauss-Jordan elimination."""
    covariance = ", ".join(
        f"{consistency_factor}D * (m{min(i, j)}_{max(i, j)} - m{i} * m{j}) + {int(i == j)}"
        for i, j in product(range(dimensions), repeat=2)
    )
    row = f"int(cell DIV {dimensions})"
    column = f"cell % {dimensions}"
    pivot = f"s.precision[k * {dimensions + 1}]"
    inverse = f"""
        aggregate(sequence(0, {dimensions - 1}), named_struct('precision', array({covariance}), 'log_det', 0D),
            (s, k) -> named_struct(
                'precision', transform(s.precision, (value, cell) -> CASE
                    WHEN {row} = k AND {column} = k THEN 1 / {pivot}
                    WHEN {row} = k THEN value / {pivot}
                    WHEN {column} = k THEN -value / {pivot}
                    ELSE value
                        - s.precision[{row} * {dimensions} + k] * s.precision[k * {dimensions} + {column}] / {pivot}
                    END),
                'log_det', s.log_det + ln({pivot})))"""
    centre = F.array(*(f"m{i}" for i in range(dimensions)))
    return moments.select(
        "*", centre.alias("centre"), F.inline(F.array(F.expr(inverse)))
    )
