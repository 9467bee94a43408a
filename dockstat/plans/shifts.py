"""Events in demand: when a station's demand shifts beyond what working days and weather explain."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from dockstat.functions.columns import drop_incomplete
from dockstat.operators.segments import level_segments
from dockstat.plans.daily_model import current_days
from dockstat.plans.hourly import STATION_FEATURES

LEAST_DAYS = 30
#: What a further segment has to save, in multiples of the day-to-day variance times ln(days).
PENALTY = 3.0


def _shifts(least_days: int, penalty: float) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def of_station(days: pd.DataFrame) -> pd.DataFrame:
        days = days.sort_values("dteday")
        if len(days) < least_days:
            return pd.DataFrame(columns=["station_id", "first_day", "last_day", "days", "mean_residual"])
        x, y = days[list(STATION_FEATURES)].to_numpy(float), days["cnt"].to_numpy(float)
        # Centred features leave the intercept to the means, and scaled ones keep the solution exact.
        x = x - x.mean(0)
        x = x / np.where(x.std(0) > 0, x.std(0), 1)
        y = y - y.mean()
        residual = np.round(y - x @ np.linalg.lstsq(x, y, rcond=1e-10)[0], 6)
        variance = np.mean(np.diff(residual) ** 2) / 2
        cuts = level_segments(residual, penalty * variance * np.log(len(days)))
        dates = days["dteday"].to_numpy()
        return pd.DataFrame([(days["station_id"].iloc[0], dates[a], dates[b - 1], b - a, residual[a:b].mean())
                             for a, b in cuts], columns=["station_id", "first_day", "last_day", "days", "mean_residual"])
    return of_station


def detect_demand_shifts(spark: SparkSession, base_dir: str, least_days: int = LEAST_DAYS,
                         penalty: float = PENALTY) -> DataFrame:
    """Spans of days over which each station's demand keeps its level, once working days and weather are taken off.

    A task holds one station's days at a time, at most one row per calendar day. Stations with fewer than
    ``least_days`` complete days are left out.
    """
    days = drop_incomplete(current_days(spark, base_dir, [*STATION_FEATURES, "cnt"]), STATION_FEATURES)
    return days.groupBy("station_id").applyInPandas(
        _shifts(least_days, penalty), "station_id long, first_day date, last_day date, days long, mean_residual double")
