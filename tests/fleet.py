"""Synthetic test data for a small fleet of sites, covering a wide range of edge cases."""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

from daybeam import schema
from daybeam.schema import WEATHER_FEATURES

# The history spans the European spring daylight saving time (DST) transition.
TEST_START = pd.Timestamp("2025-04-02")
SPECIAL_CHARS_SITE = 'Å/ø: 100% + [east], "roof" *'
HISTORY_HOURS = {
    "A": 1000,
    "B": 900,
    SPECIAL_CHARS_SITE: 260,
    "a": 60,
    "007": 40,
    "": 30,
    "long " * 70: 30,
    "ten hours": 10,
    "nine hours": 9,
    "five hours": 5,
    "four hours": 4,
    "one hour": 1,
    "brand new": 0,
}
# Deliberately malformed request timestamps.
INVALID_TIMESTAMPS = [
    None,
    "",
    "2025-02-30 10:00:00",
    "2025-4-02 10:00:00",
    "2025-04-02T10:00:00",
    "2025-04-02 24:00:00",
    " 2025-04-02 10:00:00",
    "2025-04-02 10:00:00\n",
    'moved, see "note"\nsecond line\\',
]


def make_edge_case_fleet(seed: int = 7) -> dict[str, pd.DataFrame]:
    rng = np.random.default_rng(seed)
    frames_by_table = {name: [] for name in schema.TABLE_SCHEMAS}
    for i, (site, hours) in enumerate(HISTORY_HOURS.items()):
        for name, pdf in _make_site_tables(rng, hours, capacity=1 + i).items():
            frames_by_table[name].append(pdf.assign(location=site))
    tables = {
        name: pd.concat([pdf for pdf in frames if len(pdf)]).sample(
            frac=1, random_state=seed
        )
        for name, frames in frames_by_table.items()
        if frames
    }
    noon = "2025-04-02 12:00:00"
    edge_case_keys = [
        ("A", time) for time in [*INVALID_TIMESTAMPS, noon, noon, "2025-04-02 12:30:00"]
    ]
    edge_case_keys += [(site, noon) for site in (None, "A ", "unknown")]
    keys = pd.concat(
        [
            tables[schema.KEYS],
            pd.DataFrame(edge_case_keys, columns=["location", "time"]),
        ]
    )
    ids = 2**33 + rng.permutation(len(keys))
    tables[schema.KEYS] = keys.assign(id=ids, prediction=0.0)
    tables[schema.TEMPLATE] = pd.DataFrame({"id": [*ids[3:], 1, 2], "prediction": 0})
    for name in (*schema.WEATHER_SOURCES, schema.TARGETS, schema.FORECASTS):
        tables[name] = tables[name][schema.TABLE_SCHEMAS[name].names]
    return {name: pdf.reset_index(drop=True) for name, pdf in tables.items()}


def write_tables(data_dir: Path, tables: Mapping[str, pd.DataFrame]) -> str:
    """Append one Parquet file to each table, writing half the missing floats as NaN and half as null."""
    for name, pdf in tables.items():
        columns = {}
        for column, values in pdf.items():
            if values.dtype.kind == "f":
                null_mask = values.isna().to_numpy() & (np.arange(len(values)) % 2 == 0)
                columns[column] = pa.array(values.to_numpy(), mask=null_mask)
            else:
                arrow_type = {"M": pa.timestamp("us"), "O": pa.string()}.get(
                    values.dtype.kind
                )
                columns[column] = pa.array(values, arrow_type)
        path = data_dir / f"{name}.parquet"
        path.mkdir(parents=True, exist_ok=True)
        pq.write_table(pa.table(columns), path / f"{uuid.uuid4().hex}.parquet")
    return str(data_dir)


def _make_site_tables(rng, hours: int, capacity: float) -> dict[str, pd.DataFrame]:
    end = TEST_START - pd.Timedelta(hours=7)
    weather = _make_weather(
        rng, end - pd.Timedelta(hours=hours), TEST_START + pd.Timedelta(days=3)
    )
    time = weather["date_forecast"]
    irradiance = (
        (weather["direct_rad_w"] + weather["diffuse_rad_w"])
        .groupby(time.dt.floor("h"))
        .mean()
    )
    irradiance = irradiance.rename_axis("time")
    targets = (
        capacity * irradiance * rng.uniform(0.95, 1.05, len(irradiance))
    ).round()[:hours]
    targets = targets.rename("pv_measurement").reset_index()
    forecasts = pd.concat(
        (capacity * scale * irradiance + rng.integers(-20, 20, len(irradiance)) / 4)
        .rename("prediction")
        .reset_index()
        .assign(model_name=model)
        for model, scale in {
            "clearsky": 1.25,
            "irradiance": 1,
            "regional": 0.5,
            "Prøve": 2,
        }.items()
    )
    forecast_weather = weather.assign(
        date_calc=time.dt.floor("D") - pd.Timedelta(hours=17)
    )
    estimated_start = end - pd.Timedelta(hours=hours // 4 if hours > 10 else 0)
    overlap = pd.Timedelta(hours=5 if hours > 10 else 0)
    tables = {
        schema.OBSERVED_WEATHER: weather[time < estimated_start + overlap],
        schema.ESTIMATED_WEATHER: forecast_weather[
            (time >= estimated_start) & (time < end)
        ],
        schema.TEST_WEATHER: forecast_weather[time >= TEST_START],
        schema.TARGETS: targets,
        schema.FORECASTS: forecasts,
    }
    if hours > 200:
        targets.loc[100:140, "pv_measurement"] = 150 + rng.integers(0, 2, 41) / 1024
        targets.loc[:26, "pv_measurement"] = 0
    if hours > 10:
        tables = {
            name: _inject_dirty_data(rng, pdf, name) for name, pdf in tables.items()
        }
    request_times = irradiance[TEST_START:].index.strftime("%Y-%m-%d %H:%M:%S")
    return {**tables, schema.KEYS: pd.DataFrame({"time": request_times})}


def _make_weather(rng, start: pd.Timestamp, end: pd.Timestamp) -> pd.DataFrame:
    times = pd.date_range(start, end, freq="15min", inclusive="left")
    sun_height = np.sin((times.hour + times.minute / 60 - 6) * np.pi / 12).to_numpy()
    clearness = np.repeat(rng.uniform(0.3, 1, len(times)), 8)[: len(times)]
    pdf = pd.DataFrame(
        {name: rng.integers(0, 80, len(times)) / 4 for name in WEATHER_FEATURES}
    )
    return pdf.assign(
        date_forecast=times,
        sun_elevation_d=(50 * sun_height).round(),
        clear_sky_rad_w=(800 * sun_height.clip(0)).round(),
        direct_rad_w=(600 * sun_height.clip(0) * clearness).round(),
        diffuse_rad_w=(120 * sun_height.clip(0)).round()
        * (rng.random(len(times)) > 0.02),
        is_day_idx=(sun_height > 0) * 1.0,
        elevation_m=40.0,
        snow_water_kgm2=0.0,
        snow_density_kgm3=np.where(
            times > TEST_START - pd.Timedelta(hours=30), 250.0, np.nan
        ),
        cloud_base_agl_m=pdf["cloud_base_agl_m"] if len(times) > 600 else np.nan,
    )


def _inject_dirty_data(rng, pdf: pd.DataFrame, table: str) -> pd.DataFrame:
    """Add gaps, missing values, duplicates, conflicts, off-grid timestamps and reissued forecasts."""
    time_col = "date_forecast" if "date_forecast" in pdf else "time"
    float_cols = list(pdf.select_dtypes("float"))

    def sample_rows(fraction: float) -> pd.DataFrame:
        return pdf[rng.random(len(pdf)) < fraction].copy()

    conflicting = sample_rows(0.02)
    off_grid = sample_rows(0.01)
    conflicting[float_cols] *= 1.25
    off_grid[time_col] += pd.Timedelta(seconds=427.5)
    frames = [sample_rows(0.97), sample_rows(0.02), conflicting, off_grid]
    if "date_calc" in pdf:
        delays = [pd.Timedelta(hours=11), pd.Timedelta(hours=17), pd.Timedelta(days=2)]
        for delay in delays + [pd.NaT] * (table == schema.ESTIMATED_WEATHER):
            reissued = sample_rows(0.1)
            frames.append(
                reissued.assign(
                    date_calc=reissued["date_calc"] + delay, visibility_m=3.0
                )
            )
    pdf = pd.concat([frame for frame in frames if len(frame)], ignore_index=True)
    pdf[float_cols] = pdf[float_cols].mask(
        rng.random((len(pdf), len(float_cols))) < 0.02
    )
    pdf.loc[
        pdf[time_col].dt.strftime("%d %H").isin(["05 10", "27 13", "03 09"]), float_cols
    ] = np.nan
    return pdf[~pdf[time_col].dt.strftime("%d %H").isin(["10 03", "29 15", "04 22"])]
