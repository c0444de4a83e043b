"""Delay models: regression on edge features, final deviation forecasting, and clustering of roads by delay profile."""

import itertools
from collections.abc import Sequence

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from roadlag.functions import exprs, not_null, real
from roadlag.functions.clock import whole_seconds_between
from roadlag.operators.delay import edge_delay_changes
from roadlag.operators.skew import lookup

EDGE_FEATURES = ["length", "weighted_grade", "speed", "afternoon"]
PROFILE_FEATURES = ["mean_change", "mean_abs_change", "losing_share"]
FORECAST_FEATURES = ["minutes_left", "minutes_unreported"]

# Deviation changes above these limits, on one edge or within one run, are treated as feed errors.
MAX_EDGE_CHANGE = 5
MAX_RUN_CHANGE = 12
MAX_TRIP_MINUTES = 120

# The number of training runs at which the global model and a route's correction, respectively, are shrunk by half.
_SHRINKAGE_RUNS = 20
_ROUTE_SHRINKAGE_RUNS = 3

_LINEAR_MODEL_SCHEMA = (
    "struct<term:string,coefficient:double,n_examples:bigint,rmse:double>"
)


def fit_linear_model(
    examples: DataFrame, feature_cols: Sequence[str], label_col: str
) -> DataFrame:
    """Fit least squares with an intercept. Return term, coefficient, n_examples and rmse, or no rows for empty input.

    Means and covariances are aggregated in a single pass, and only those are collected to solve on the driver.
    Constant or collinear features get the minimum-norm solution.
    """
    columns = [*feature_cols, label_col]
    mean_exprs = ", ".join(f"avg({name})" for name in columns)
    cov_exprs = ", ".join(
        f"covar_pop({a}, {b})"
        for a, b in itertools.combinations_with_replacement(columns, 2)
    )
    count, mean, cov_upper = examples.selectExpr(
        "count(*)", f"array({mean_exprs})", f"array({cov_exprs})"
    ).first()
    rows = []
    if count:
        covariance = np.zeros((len(columns), len(columns)))
        covariance[np.triu_indices(len(columns))] = cov_upper
        covariance += np.triu(covariance, 1).T
        cov_xx = covariance[:-1, :-1]
        cov_xy = covariance[:-1, -1]
        stddev = np.sqrt(np.diag(cov_xx))
        scale = np.divide(
            1,
            stddev,
            out=np.zeros_like(stddev),
            where=stddev > 1e-12 * np.abs(mean[:-1]),
        )
        slopes = (
            scale
            * np.linalg.lstsq(
                cov_xx * np.outer(scale, scale), cov_xy * scale, rcond=1e-11
            )[0]
        )
        rmse = np.sqrt(max(covariance[-1, -1] - slopes @ cov_xy, 0))
        terms = zip(
            ["intercept", *feature_cols], [mean[-1] - slopes @ mean[:-1], *slopes]
        )
        rows = [
            f"struct('{term}', {real(value)}, {count}, {real(rmse)})"
            for term, value in terms
        ]
    return examples.sparkSession.sql(
        f"SELECT inline(CAST(array({', '.join(rows)}) AS array<{_LINEAR_MODEL_SCHEMA}>))"
    )


def build_edge_delay_examples(matches: DataFrame) -> DataFrame:
    """Build examples with non-null `EDGE_FEATURES` and each run's clamped deviation change on an edge as `label`."""
    edge_attributes = EDGE_FEATURES[:-1]
    return (
        edge_delay_changes(matches, carried=edge_attributes)
        .filter(not_null("deviation_change", *edge_attributes))
        .selectExpr(
            *edge_attributes,
            "double(hour(entered_at) >= 12) AS afternoon",
            f"{_clamp('deviation_change', MAX_EDGE_CHANGE)} AS label",
        )
    )


def build_forecast_examples(
    reports: DataFrame,
    max_change: float = MAX_RUN_CHANGE,
    max_minutes: float = MAX_TRIP_MINUTES,
) -> DataFrame:
    """Build point-in-time features and final_deviation for each report with a deviation, except the last of its run.

    `level` is the deviation, or the median of the last three if it is an outlier. minutes_left is the time until
    the expected arrival, and minutes_unreported is the planned duration minus the time reported so far.
    Both are capped at `max_minutes`. Deviation spikes and gains beyond `max_change` minutes are treated as feed errors.
    """
    window = "OVER (PARTITION BY run_id ORDER BY datetime)"
    median = (
        "greatest(least(before, earlier), least(greatest(before, earlier), deviation))"
    )
    minutes_left = f"{whole_seconds_between('datetime', 'trip_end_time')} / 60 + level"
    planned_seconds = whole_seconds_between("trip_start_time", "trip_end_time")
    minutes_unreported = (
        f"({planned_seconds} - {whole_seconds_between('first_seen', 'datetime')}) / 60"
    )
    return (
        reports.filter("deviation IS NOT NULL")
        .selectExpr(
            "run_id",
            "datetime",
            "deviation",
            "trip_start_time",
            "route_short_name",
            f"last(trip_end_time, true) {window} AS trip_end_time",
            f"min(datetime) {window} AS first_seen",
            f"lag(deviation, 1, 0D) {window} AS before",
            f"lag(deviation, 2, 0D) {window} AS earlier",
            f"lead(datetime) {window} IS NULL AS is_last",
            "max_by(deviation, datetime) OVER (PARTITION BY run_id) AS final_deviation",
        )
        .filter("NOT is_last")
        .selectExpr(
            "*",
            f"if(abs(deviation - {median}) > {real(max_change)}, {median}, deviation) AS level",
        )
        .selectExpr(
            "* EXCEPT (trip_end_time, first_seen, before, earlier, is_last)",
            f"least(greatest({minutes_left}, 0), {real(max_minutes)}) AS minutes_left",
            f"least(greatest({minutes_unreported}, 0), {real(max_minutes)}) AS minutes_unreported",
            f"{_clamp('final_deviation - level', max_change)} AS gain",
        )
    )


def fit_forecast(train_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Fit a run's remaining delay change in minutes. Return global linear coefficients and a scale factor per route.

    With few training runs, the coefficients shrink towards 0 and the factors towards 1.
    """
    n_runs = train_df.selectExpr("count(DISTINCT run_id)").first()[0]
    coefficients = fit_linear_model(train_df, FORECAST_FEATURES, "gain").selectExpr(
        "term",
        f"coefficient * {real(n_runs / (n_runs + _SHRINKAGE_RUNS))} AS coefficient",
    )
    shrinkage_weight = f"count(*) / (count(*) + {_ROUTE_SHRINKAGE_RUNS})"
    route_factors = (
        train_df.filter("route_short_name IS NOT NULL")
        .selectExpr("*", f"{_predict_delay_change(coefficients)} AS expected")
        .groupBy("route_short_name", "run_id")
        .agg(
            *exprs(
                "sum(gain * expected) AS product", "sum(expected * expected) AS square"
            )
        )
        .groupBy("route_short_name")
        .agg(
            expr(
                f"1 + {shrinkage_weight} * (try_divide(sum(product), sum(square)) - 1) AS factor"
            )
        )
    )
    return coefficients, route_factors


def with_forecast(
    examples: DataFrame, coefficients: DataFrame, route_factors: DataFrame
) -> DataFrame:
    """Add predicted_deviation to `build_forecast_examples` output. Unknown routes fall back to the global model."""
    return lookup(examples, route_factors, ["route_short_name"], "left").selectExpr(
        "*",
        f"level + coalesce(factor, 1) * {_predict_delay_change(coefficients)} AS predicted_deviation",
    )


def build_way_delay_profiles(
    edge_changes: DataFrame, min_changes: int = 5
) -> DataFrame:
    """Compute `PROFILE_FEATURES` from clamped deviation changes for each way with at least `min_changes` of them."""
    return (
        edge_changes.filter("deviation_change IS NOT NULL")
        .selectExpr(
            "way_id", f"{_clamp('deviation_change', MAX_EDGE_CHANGE)} AS change"
        )
        .groupBy("way_id")
        .agg(
            *exprs(
                "avg(change) AS mean_change",
                "avg(abs(change)) AS mean_abs_change",
                "count_if(change > 0) / count(*) AS losing_share",
                "count(*) AS n_changes",
            )
        )
        .filter(f"n_changes >= {min_changes}")
        .drop("n_changes")
    )


def cluster_profiles(
    profiles: DataFrame, n_clusters: int = 4, max_attempts: int = 5
) -> DataFrame:
    """Add a zero-based k-means cluster_id. No cluster is empty.

    With at most `n_clusters` distinct profiles, each forms its own cluster.
    """
    vector = f"array({', '.join(PROFILE_FEATURES)})"
    distinct_profiles = profiles.selectExpr(vector).distinct().take(n_clusters + 1)
    if len(distinct_profiles) <= n_clusters:
        return profiles.selectExpr(
            "*",
            f"{_nearest_centre(sorted(row[0] for row in distinct_profiles))} AS cluster_id",
        )
    features_df = profiles.select(array_to_vector(expr(vector)).alias("features"))
    for attempt in range(max_attempts):
        model = KMeans(
            k=n_clusters, seed=attempt, initSteps=2 + 3 * attempt, maxIter=100
        ).fit(features_df)
        if min(model.summary.clusterSizes) > 0:
            return profiles.selectExpr(
                "*", f"{_nearest_centre(model.clusterCenters())} AS cluster_id"
            )
    raise RuntimeError(f"k-means left a cluster empty in {max_attempts} attempts")


def compute_cluster_centres(clustered_profiles: DataFrame) -> DataFrame:
    """Compute the mean profile and the number of ways for each cluster."""
    mean_exprs = (f"avg({name}) AS {name}" for name in PROFILE_FEATURES)
    return clustered_profiles.groupBy("cluster_id").agg(
        *exprs(*mean_exprs, "count(*) AS n_ways")
    )


def _clamp(value: str, bound: float) -> str:
    return f"greatest(least({value}, {real(bound)}), {real(-bound)})"


def _predict_delay_change(coefficients: DataFrame) -> str:
    weights = dict(
        coefficients.select("term", "coefficient").take(len(FORECAST_FEATURES) + 1)
    )
    products = (f"{real(weights.get(name, 0))} * {name}" for name in FORECAST_FEATURES)
    return f"({real(weights.get('intercept', 0))} + {' + '.join(products)})"


def _nearest_centre(centres: Sequence[Sequence[float]]) -> str:
    def squared_distance(centre: Sequence[float]) -> str:
        return " + ".join(
            f"pow({name} - {real(value)}, 2)"
            for name, value in zip(PROFILE_FEATURES, centre)
        )

    candidates = [
        f"struct({squared_distance(centre)} AS distance, {i} AS number)"
        for i, centre in enumerate(centres)
    ]
    return f"array_min(array({', '.join(candidates)})).number" if candidates else "0"
