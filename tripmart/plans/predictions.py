"""Regression models for tips and trip duration. Training takes only a few aggregations, so no sampling is needed."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.frames import create_report_df
from tripmart.functions.times import truncate_to_day, seconds_between
from tripmart.operators.joins import join_on_key
from tripmart.operators.regression import LinearFit, Moments
from tripmart.operators.sizing import broadcast_if_small
from tripmart.schemas import Service
from tripmart.scratch import materialize

_TIP_FEATURES = ("fare_amount", "trip_distance", "tolls_amount")
_PLAUSIBLE_DISTANCE = "trip_distance > 0 AND trip_distance <= 100"
_PLAUSIBLE_CARD_TRIP = f"""payment_type = 1 AND fare_amount > 0 AND fare_amount <= 500 AND {_PLAUSIBLE_DISTANCE}
    AND tip_amount >= 0 AND tolls_amount >= 0"""

_SHORTEST_MINUTES, _LONGEST_MINUTES = 1.0, 180.0
_DISTANCE_FEATURES = ("_log_miles", "_log_miles_squared")
_CATEGORICAL_FEATURES = ("_hour", "_hour_of_week", "pulocationid", "dolocationid")

# Smoothing prior: shrink each effect towards zero as if this many extra trips had a residual of zero.
_PRIOR_TRIPS = 20


def fit_tip_models(raw_trips: Mapping[Service, DataFrame]) -> DataFrame:
    """Fit a linear regression of tip on fare, distance and tolls for each service.

    Only card payments are used, as cash tips are not recorded. Coefficients and RMSE are null without a unique fit.
    """
    report_rows = []
    for service, trips in raw_trips.items():
        moments = Moments.of(
            trips.filter(_PLAUSIBLE_CARD_TRIP), [*_TIP_FEATURES, "tip_amount"]
        )
        fit = moments.fit(_TIP_FEATURES, "tip_amount")
        fit_summary = (
            (fit.intercept, *fit.weights.values(), fit.rmse) if fit else (None,) * 5
        )
        report_rows.append((service.name, moments.rows, *fit_summary))
    return create_report_df(
        next(iter(raw_trips.values())).sparkSession,
        report_rows,
        "service string, training_rows bigint, intercept double, "
        "fare_weight double, distance_weight double, tolls_weight double, rmse double",
    )


@dataclass(frozen=True)
class DurationModel:
    """Regression of trip duration on distance, with multiplicative effects for hour, hour of week and both zones."""

    pickup: str
    curve: LinearFit
    effects: Mapping[str, DataFrame]

    @classmethod
    def train(cls, trips: DataFrame, pickup_column: str) -> DurationModel:
        """Fit the log of ``actual_minutes``. Each categorical effect is fitted to the previous step's residuals."""
        training_df = _with_features(trips, pickup_column).withColumn(
            "_log_minutes", F.log("actual_minutes")
        )
        moments = Moments.of(training_df, [*_DISTANCE_FEATURES, "_log_minutes"])
        candidate_fits = (
            moments.fit(_DISTANCE_FEATURES[:degree], "_log_minutes")
            for degree in (2, 1, 0)
        )
        curve = next(filter(None, candidate_fits), LinearFit(0.0, {}, 0.0))

        # Pre-aggregate: fitting the effects needs only the trip count and mean residual per feature combination.
        mean_residual = F.avg(F.col("_log_minutes") - curve.prediction()).alias("error")
        residuals = materialize(
            training_df.groupBy(*_CATEGORICAL_FEATURES).agg(
                F.count("*").alias("trips"), mean_residual
            )
        )
        effects = {}
        for feature in _CATEGORICAL_FEATURES:
            effect_expr = F.expr(
                f"sum(error * trips) / (sum(trips) + {_PRIOR_TRIPS}) AS _effect"
            )
            effects[feature] = broadcast_if_small(
                materialize(residuals.groupBy(feature).agg(effect_expr))
            )
            joined_df = join_on_key(residuals, effects[feature], [feature], "inner")
            residuals = joined_df.withColumn("error", F.expr("error - _effect")).drop(
                "_effect"
            )
        return cls(pickup_column, curve, effects)

    def predict(self, trips: DataFrame) -> DataFrame:
        """Add ``predicted_minutes``. Hours and zones not seen in training have no effect."""
        scored_df = _with_features(trips, self.pickup).withColumn(
            "_estimate", self.curve.prediction()
        )
        for feature, effect_df in self.effects.items():
            scored_df = join_on_key(scored_df, effect_df, [feature], "left")
            scored_df = scored_df.withColumn(
                "_estimate", F.expr("_estimate + zeroifnull(_effect)")
            ).drop("_effect")
        predicted_minutes = F.least(
            F.greatest(F.exp("_estimate"), F.lit(_SHORTEST_MINUTES)),
            F.lit(_LONGEST_MINUTES),
        )
        return scored_df.select(
            *trips.columns, predicted_minutes.alias("predicted_minutes")
        )


def _with_features(trips: DataFrame, pickup_column: str) -> DataFrame:
    return trips.withColumns(
        {
            "_log_miles": F.log("trip_distance"),
            "_log_miles_squared": F.log("trip_distance") * F.log("trip_distance"),
            "_hour": F.hour(pickup_column),
            "_hour_of_week": F.weekday(truncate_to_day(pickup_column)) * 24
            + F.hour(pickup_column),
        }
    )


def duration_backtest(
    raw_trips: DataFrame, service: Service, cutoff: date
) -> DataFrame:
    """Filter out outliers, train on trips picked up before ``cutoff`` and predict those on or after it."""
    actual_minutes = (seconds_between(service.pickup, service.dropoff) / 60).alias(
        "actual_minutes"
    )
    trips = (
        raw_trips.filter(_PLAUSIBLE_DISTANCE)
        .select(
            service.pickup,
            "pulocationid",
            "dolocationid",
            "trip_distance",
            actual_minutes,
        )
        .filter(F.col("actual_minutes").between(_SHORTEST_MINUTES, _LONGEST_MINUTES))
    )
    is_before_cutoff = F.col(service.pickup) < F.lit(cutoff)
    return DurationModel.train(trips.filter(is_before_cutoff), service.pickup).predict(
        trips.filter(~is_before_cutoff)
    )
