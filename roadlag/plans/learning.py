"""Jobs that fit models and persist them as tables."""

from datetime import date

from pyspark.sql import DataFrame

from roadlag.functions import real
from roadlag.operators import models
from roadlag.operators.delay import edge_delay_changes
from roadlag.session import cached
from roadlag.storage.paths import materialize
from roadlag.storage.warehouse import Warehouse


def fit_edge_delay_model(warehouse: Warehouse) -> DataFrame:
    """Regress the delay added on each edge on length, grade, speed and time of day; save `edge_delay_model`."""
    examples = models.build_edge_delay_examples(warehouse.read("bus_position_match"))
    return warehouse.table("edge_delay_model").replace(
        models.fit_linear_model(examples, models.EDGE_FEATURES, "label")
    )


def train_run_forecast(
    warehouse: Warehouse,
    before: date,
    max_change: float = models.MAX_RUN_CHANGE,
    max_minutes: float = models.MAX_TRIP_MINUTES,
) -> DataFrame:
    """Fit the forecast on runs that started before the cutoff; save `forecast_terms` and `forecast_route_factors`.

    Delay changes are clamped at `max_change` minutes and trip times at `max_minutes`. Predictions use the same limits.
    """
    reports = warehouse.read("bus_position").filter(
        f"trip_start_time < TIMESTAMP_NTZ '{before}'"
    )
    with cached(
        models.build_forecast_examples(reports, max_change, max_minutes)
    ) as training_examples:
        terms, route_factors = models.fit_forecast(training_examples)
        warehouse.table("forecast_route_factors").replace(route_factors)
    limits_expr = f"array({real(max_change)}, {real(max_minutes)}) AS limits"
    return warehouse.table("forecast_terms").replace(terms.selectExpr("*", limits_expr))


def forecast_runs(warehouse: Warehouse, since: date) -> DataFrame:
    """Use the saved model to predict the final delay at each report, for runs that started on or after `since`."""
    reports = warehouse.read("bus_position").filter(
        f"trip_start_time >= TIMESTAMP_NTZ '{since}'"
    )
    terms = warehouse.read("forecast_terms")
    examples = models.build_forecast_examples(
        reports, *terms.selectExpr("coalesce(first(limits), array())").first()[0]
    )
    return models.with_forecast(
        examples, terms.drop("limits"), warehouse.read("forecast_route_factors")
    ).selectExpr(
        "run_id", "datetime", "deviation", "final_deviation", "predicted_deviation"
    )


def publish_run_forecasts(warehouse: Warehouse, since: date) -> DataFrame:
    """Overwrite `run_forecasts` with the saved model's predictions for runs that started on or after `since`."""
    return warehouse.table("run_forecasts").replace(forecast_runs(warehouse, since))


def cluster_way_delay_profiles(warehouse: Warehouse) -> DataFrame:
    """Cluster ways by delay profile and save the cluster centres to `way_delay_clusters`."""
    profiles = models.build_way_delay_profiles(
        edge_delay_changes(warehouse.read("bus_position_match"))
    )
    clustered = models.cluster_profiles(materialize(profiles, "profiles"))
    warehouse.table("way_delay_clusters").replace(
        models.compute_cluster_centres(clustered)
    )
    return clustered
