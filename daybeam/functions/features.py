"""Feature engineering and prediction post-processing."""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    cos,
    expr,
    hour,
    lit,
    minute,
    month,
    second,
    shiftrightunsigned,
    sin,
    when,
    xxhash64,
)

from daybeam.schema import PREDICTION, TIME

# Predictions below this are noise around zero production.
CLIP_BELOW = 0.1

# SQL expressions for the interaction features. The constant divisors only scale the values down.
INTERACTIONS = {
    "sun_rad_1": "sun_azimuth_d * direct_rad_w / 1e6",
    "sun_rad_2": "sun_elevation_d * direct_rad_w / 1e6",
    "sun_wind_2": "wind_speed_10m_ms * diffuse_rad_w / 1e3",
    "temp_sun": "t_1000hpa_k * sun_azimuth_d / 1e3",
    "rad_day_1": "is_day_idx * diffuse_rad_w / 1e3",
    "mult_coulds": "clear_sky_rad_w * cloud_base_agl_m / 1e5",
    "ratio_rad1": "try_divide(direct_rad_w, diffuse_rad_w)",
    "temp_rad_1": "t_1000hpa_k * direct_rad_w / 1e3",
}


def interactions(names: Iterable[str] = tuple(INTERACTIONS)) -> dict[str, Column]:
    """Build products and ratios of weather features; null for a null operand or a zero divisor."""
    return {name: expr(INTERACTIONS[name]) for name in names}


def calendar_features() -> dict[str, Column]:
    """Extract the month and hour-of-day features."""
    return {"month": month(TIME), "hour": hour(TIME)}


def encode_cyclic(value: Column, period: float) -> tuple[Column, Column]:
    """Encode a periodic value as sine and cosine; exactly 0 and 1 at multiples of the period."""
    angle = value % period / period * math.tau
    return sin(angle), cos(angle)


def cyclic_encodings(month_period: float = 1) -> dict[str, Column]:
    """Build sine and cosine encodings of the time of day and the month.

    The forecast jobs use a month period of 1, which makes both month columns constant. Pass 12 to
    capture seasonality.
    """
    hours = hour(TIME) + minute(TIME) / 60 + second(TIME) / 3600
    names = (
        "sine_encoded",
        "cosine_encoded",
        "sine_encoded_month",
        "cosine_encoded_month",
    )
    return dict(
        zip(
            names,
            (*encode_cyclic(hours, 24), *encode_cyclic(month(TIME), month_period)),
        )
    )


def clip_predictions(column: str = PREDICTION, below: float = CLIP_BELOW) -> Column:
    """Set predictions below the threshold to 0, preserving nulls."""
    return when(col(column) < below, 0.0).otherwise(col(column)).alias(column)


def uniform(seed: int, *keys: Column | str) -> Column:
    """Hash the seed and keys to a value in [0, 1), stable across partitioning and retries."""
    return shiftrightunsigned(xxhash64(lit(seed), *keys), 11) / float(1 << 53)
