"""Polynomial trends of weekly median video views and likes, overall and per category.

Least squares needs no matrix inversion when the polynomial basis is orthogonal over the observed weeks: each
coefficient is a ratio of two sums, and the basis follows a three-term recurrence (Forsythe, 1957). All series
can therefore be fitted at once with window sums. Each series has one row per calendar week.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    datediff,
    explode,
    expr,
    isnotnull,
    lit,
    sequence,
    try_divide,
    var_pop,
    when,
    zeroifnull,
)

from ranktide.functions.times import utc_day, week_start
from ranktide.operators.lenses import with_category_lens
from ranktide.operators.quantiles import compute_medians

# Polynomial degree, minimum sample size per week, and forecast horizon.
TREND_DEGREE = 3
MIN_WEEKLY_VIDEOS = 3
FORECAST_WEEKS = 8
# Lower and upper bounds of the forecast band, as multiples of the forecast.
FORECAST_BAND = {"band_low": 0.85, "band_high": 1.15}

_LENS = "category_lens"


def compute_weekly_medians(catalog_df: DataFrame) -> DataFrame:
    """Compute median views and likes by publication week, for weeks with at least ``MIN_WEEKLY_VIDEOS`` videos."""
    group_keys = [_LENS, "week_start"]
    videos_df = with_category_lens(
        catalog_df.withColumn("week_start", week_start(utc_day("published_at"))),
        "category",
    )
    counts_df = videos_df.groupBy(*group_keys).agg(count("*").alias("video_count"))
    medians_df = compute_medians(
        videos_df, group_keys, median_views="view_count", median_likes="like_count"
    )
    return counts_df.filter(col("video_count") >= MIN_WEEKLY_VIDEOS).join(
        medians_df, group_keys, "left"
    )


def fit_weekly_trend(weekly_df: DataFrame, degree: int = TREND_DEGREE) -> DataFrame:
    """Add fitted trend values and their R-squared; both are null for a series with too few weeks."""
    fitted_df = _fit_polynomial(weekly_df, degree, ["views", "likes"])
    series_window = Window.partitionBy(_LENS)

    def r_squared(metric: str) -> Column:
        actual = col(f"median_{metric}")
        mse = avg((actual - col(f"fitted_{metric}")) ** 2).over(series_window)
        return 1 - try_divide(mse, var_pop(actual).over(series_window))

    return fitted_df.withColumns(
        {f"{metric}_r2": r_squared(metric) for metric in ("views", "likes")}
    )


def forecast_weekly_views(
    weekly_df: DataFrame,
    degree: int = TREND_DEGREE,
    horizon_weeks: int = FORECAST_WEEKS,
) -> DataFrame:
    """Extrapolate the median views trend beyond the last week of each series, with lower and upper bounds."""
    is_last_week = col("week_start") == F.max("week_start").over(
        Window.partitionBy(_LENS)
    )
    week_offsets = explode(sequence(lit(0), "steps"))
    extended_df = (
        weekly_df.withColumn("steps", when(is_last_week, horizon_weeks).otherwise(0))
        .withColumn("weeks_ahead", week_offsets)
        .select(
            _LENS,
            "weeks_ahead",
            expr("date_add(week_start, 7 * weeks_ahead) AS week_start"),
            expr("if(weeks_ahead = 0, median_views, NULL) AS median_views"),
        )
    )
    forecast_df = _fit_polynomial(extended_df, degree, ["views"]).filter(
        "weeks_ahead > 0 AND fitted_views IS NOT NULL"
    )
    prediction = col("fitted_views")
    band_columns = [
        (prediction * factor).alias(name) for name, factor in FORECAST_BAND.items()
    ]
    return forecast_df.select(
        _LENS,
        "weeks_ahead",
        "week_start",
        prediction.alias("forecast_views"),
        *band_columns,
    )


def _fit_polynomial(
    weekly_df: DataFrame, degree: int, metrics: Sequence[str]
) -> DataFrame:
    """Add ``fitted_<metric>`` for each ``median_<metric>``. Weeks without medians are predicted but not fitted on."""
    series_window = Window.partitionBy(_LENS)
    is_observed = isnotnull(f"median_{metrics[0]}")
    targets = {f"fitted_{metric}": col(f"median_{metric}") for metric in metrics}
    x = col("_x")
    current_basis = col("_current")
    previous_basis = col("_former")

    def project(value: Column, basis: Column) -> Column:
        inner_product, squared_norm = (
            F.sum(when(is_observed, factor * basis)).over(series_window)
            for factor in (value, basis)
        )
        return basis * zeroifnull(try_divide(inner_product, squared_norm))

    # Unless the series has more observed weeks than the degree, initialize to null, which propagates to the result.
    initial_fit = when(count_if(is_observed).over(series_window) > degree, 0.0)
    fitted_df = weekly_df.withColumns(
        {
            "_x": datediff("week_start", F.min("week_start").over(series_window)) / 7,
            "_current": lit(1.0),
            "_former": lit(0.0),
            **dict.fromkeys(targets, initial_fit),
        }
    )
    x_times_basis = x * current_basis
    recurrence_updates = {
        **{
            name: col(name) + project(actual - col(name), current_basis)
            for name, actual in targets.items()
        },
        "_current": x_times_basis
        - project(x_times_basis, current_basis)
        - project(x_times_basis, previous_basis),
        "_former": current_basis,
    }
    for _ in range(degree + 1):
        fitted_df = fitted_df.withColumns(recurrence_updates)
    return fitted_df.drop("_x", "_current", "_former")
