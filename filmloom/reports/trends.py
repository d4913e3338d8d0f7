"""Linear regression of popularity on rating."""

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    expr,
    floor,
    least,
    lit,
    log2,
    sequence,
    signum,
)

from filmloom.reports.charts import rating_points

_MAX_ITERATIONS = 30


class _Line(NamedTuple):
    slope: float
    intercept: float

    def residual(self) -> Column:
        return col("popularity") - (col("vote_average") * self.slope + self.intercept)


def least_squares_line(catalog: DataFrame, num_points: int = 100) -> DataFrame:
    """Evaluate the least-squares line at evenly spaced ratings from the minimum to the maximum.

    The fit is null if all ratings are equal.
    """
    fit = _fit_least_squares(rating_points(catalog)).filter("films > 0")
    rating = col("lowest") + expr("highest - lowest") * (
        col("point_no") / max(num_points - 1, 1)
    )
    return (
        fit.withColumn("point_no", explode(sequence(lit(0), lit(num_points - 1))))
        .withColumn("vote_average", rating)
        .withColumn("fitted_popularity", expr("intercept + slope * vote_average"))
        .select("point_no", "vote_average", "fitted_popularity", "slope", "intercept")
    )


def robust_line(catalog: DataFrame, tolerance: float = 0.0005) -> DataFrame:
    """Fit an outlier-resistant line that minimises mean absolute error, to within a relative `tolerance`.

    Each iteration bins the films by rating and residual, with the narrowest bins near the current line,
    and fits the next line to the bin centroids. A line's error over the centroids never exceeds its true
    error, so the best fit to them gives a lower bound. The fit converges when the true error reaches
    that bound, usually in two or three iterations.
    """
    points = rating_points(catalog).select("vote_average", "popularity")
    initial_fit = _fit_least_squares(points).first()
    line = (
        _refine_line(points, initial_fit, tolerance)
        if initial_fit.slope is not None
        else _Line(None, None)
    )
    return points.agg(
        count("*").alias("movie_count"),
        lit(line.slope).cast("double").alias("slope"),
        lit(line.intercept).cast("double").alias("intercept"),
        avg(F.abs(line.residual())).alias("mean_abs_error"),
    )


def _fit_least_squares(points: DataFrame) -> DataFrame:
    has_variance = "min(vote_average) < max(vote_average)"
    return points.selectExpr(
        "count(*) AS films",
        "min(vote_average) AS lowest",
        "max(vote_average) AS highest",
        "avg(vote_average) AS mean_rating",
        "stddev_pop(vote_average) AS rating_spread",
        "avg(abs(popularity)) AS popularity_size",
        f"if({has_variance}, regr_slope(popularity, vote_average), null) AS slope",
        f"if({has_variance}, regr_intercept(popularity, vote_average), null) AS intercept",
    )


def _refine_line(points: DataFrame, initial_fit: Row, tolerance: float) -> _Line:
    best_line = line = _Line(initial_fit.slope, initial_fit.intercept)
    best_error, lower_bound = np.inf, 0.0
    error = initial_fit.popularity_size or 1.0
    rounding_tolerance = error * 1e-14
    rating_bin = _bin_index(
        col("vote_average") - initial_fit.mean_rating,
        initial_fit.rating_spread / 4,
        per_doubling=6,
    )
    for _ in range(_MAX_ITERATIONS):
        grouped = points.groupBy(
            rating_bin, _bin_index(line.residual(), error / 100, per_doubling=4)
        )
        bins = grouped.agg(
            count("*").alias("n"),
            avg("vote_average").alias("x"),
            avg(line.residual()).alias("r"),
        )
        counts, ratings, residuals = (
            column.to_numpy() for column in bins.select("n", "x", "r").toArrow().columns
        )

        error = float(np.average(np.abs(residuals), weights=counts))
        if error < best_error:
            best_line, best_error = line, error
        correction, centroid_error = _fit_bin_centres(ratings, residuals, counts)
        lower_bound = max(lower_bound, centroid_error)
        if best_error <= lower_bound * (1 + tolerance) + rounding_tolerance:
            return best_line
        line = _Line(
            line.slope + correction.slope, line.intercept + correction.intercept
        )
    raise RuntimeError(
        f"No line was proven best: its error is {best_error}, the bound {lower_bound}"
    )


def _bin_index(value: Column, scale: float, per_doubling: int) -> Column:
    """Return a value's bin index on a signed log scale, clipping extreme values to the outermost bins."""
    signed_log = signum(value) * least(log2(F.abs(value) / scale + 1), lit(24.0))
    return floor(signed_log * per_doubling)


def _fit_bin_centres(
    x: np.ndarray, y: np.ndarray, weights: np.ndarray
) -> tuple[_Line, float]:
    """Fit a weighted least absolute deviations line to the bin centroids and return it with its mean error.

    For any slope the optimal intercept is a weighted median, and the resulting error is convex in the slope.
    """

    def fit_intercept(slope: float) -> tuple[_Line, float]:
        residuals = y - slope * x
        intercept = float(
            np.quantile(residuals, 0.5, weights=weights, method="inverted_cdf")
        )
        return _Line(slope, intercept), float(
            np.average(np.abs(residuals - intercept), weights=weights)
        )

    # Bound the search: beyond this range, the slope term alone exceeds twice the error of a horizontal line.
    median_x = np.quantile(x, 0.5, weights=weights, method="inverted_cdf")
    high = float(
        2 * fit_intercept(0.0)[1] / np.average(np.abs(x - median_x), weights=weights)
    )
    low = -high
    for _ in range(50):
        left = low + 0.45 * (high - low)
        right = high - 0.45 * (high - low)
        low, high = (
            (low, right)
            if fit_intercept(left)[1] <= fit_intercept(right)[1]
            else (left, high)
        )
    return fit_intercept((low + high) / 2)
