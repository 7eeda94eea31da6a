"""Jobs over prepared daily series: loading, ordering, windows, profiles and model features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidecast.functions.sql_text import epoch_days_sql, nan_null_sql
from tidecast.model import features, shifts
from tidecast.operators import series
from tidecast.sources.tables import read_table


def daily_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """The prepared series table typed as ``(series_id, ds, y)`` with NaN as null."""
    return series.load_series(read_table(spark, base_dir, "daily_series"))


def load_series_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return daily_series(spark, base_dir)


def sort_series_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return series.sort_series(daily_series(spark, base_dir))


def preview_job(spark: SparkSession, base_dir: str, n: int = 5) -> DataFrame:
    return series.preview(daily_series(spark, base_dir), n)


def last_n_job(spark: SparkSession, base_dir: str, n: int = 7) -> DataFrame:
    return series.last_n(daily_series(spark, base_dir), n).select("series_id", "ds", "y", "rn")


def prior_n_job(spark: SparkSession, base_dir: str, n: int = 7) -> DataFrame:
    return series.prior_n(daily_series(spark, base_dir), n).select("series_id", "ds", "y", "rn")


def recent_actual_mean_job(spark: SparkSession, base_dir: str, n: int = 7) -> DataFrame:
    return series.recent_actual_mean(daily_series(spark, base_dir), n)


def series_health_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return series.series_health(daily_series(spark, base_dir))


def level_shifts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return shifts.level_shifts(daily_series(spark, base_dir))


def scale_history_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return features.scale_history(daily_series(spark, base_dir))


def select_seasonalities_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return features.select_seasonalities(daily_series(spark, base_dir))


def changepoint_grid_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return features.changepoint_grid(daily_series(spark, base_dir))


def fourier_features_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return features.fourier_features(daily_series(spark, base_dir))


def future_frame_job(spark: SparkSession, base_dir: str, h: int = 30) -> DataFrame:
    return features.future_frame(daily_series(spark, base_dir), h)


# SQL (DuckDB, tables as views) stating what the jobs above return.
SERIES_SQL = f"SELECT series_id, ds, {nan_null_sql('y')} AS y FROM daily_series"

LOAD_SERIES_SQL = SERIES_SQL

SORT_SERIES_SQL = f"{SERIES_SQL} ORDER BY series_id, ds"

PREVIEW_SQL = f"{SERIES_SQL} ORDER BY series_id, ds, y ASC NULLS FIRST LIMIT 5"

_NUMBERED_SQL = f"""
SELECT series_id, ds, y, CAST(row_number() OVER (PARTITION BY series_id ORDER BY ds DESC, y DESC NULLS LAST) AS INT) AS rn
FROM (SELECT DISTINCT * FROM ({SERIES_SQL}))
"""

LAST_N_SQL = f"SELECT * FROM ({_NUMBERED_SQL}) WHERE rn <= 7"

PRIOR_N_SQL = f"SELECT * FROM ({_NUMBERED_SQL}) WHERE rn BETWEEN 8 AND 14"

RECENT_ACTUAL_MEAN_SQL = f"""
SELECT series_id, avg(y) AS recent_mean, CAST(count(y) AS INT) AS n_used, max(ds) AS last_ds
FROM ({LAST_N_SQL}) GROUP BY 1
"""

SERIES_HEALTH_SQL = f"""
WITH s AS ({SERIES_SQL}),
d AS (SELECT series_id, ds, count(DISTINCT y) AS nv FROM s GROUP BY 1, 2)
SELECT series_id,
       (SELECT count(*) FROM s s2 WHERE s2.series_id = d.series_id) AS n_rows,
       (SELECT count(*) FROM s s2 WHERE s2.series_id = d.series_id AND s2.y IS NULL) AS n_null,
       count(*) FILTER (WHERE nv > 0) AS n_obs,
       count(*) FILTER (WHERE nv >= 2) AS n_conflicts,
       min(ds) FILTER (WHERE nv > 0) AS first_ds,
       max(ds) FILTER (WHERE nv > 0) AS last_ds,
       CASE WHEN count(*) FILTER (WHERE nv > 0) < 2 THEN 'too_short'
            WHEN (SELECT min(y) = max(y) FROM s s2 WHERE s2.series_id = d.series_id) THEN 'constant'
            ELSE 'ok' END AS status
FROM d GROUP BY series_id
"""

USABLE_SQL = f"SELECT DISTINCT series_id, ds, y FROM ({SERIES_SQL}) WHERE y IS NOT NULL"

SCALE_HISTORY_SQL = f"""
WITH u AS ({USABLE_SQL}),
p AS (SELECT series_id, min(ds) AS f, max(ds) AS l, CASE WHEN max(abs(y)) = 0 THEN 1.0 ELSE max(abs(y)) END AS sc FROM u GROUP BY 1)
SELECT u.series_id, u.ds, u.y,
       CASE WHEN l = f THEN 0.0 ELSE date_diff('day', f, u.ds) / date_diff('day', f, l) END AS t,
       u.y / sc AS y_scaled, sc AS y_scale
FROM u JOIN p USING (series_id)
"""

SELECT_SEASONALITIES_SQL = f"""
WITH u AS ({USABLE_SQL}),
g AS (SELECT series_id, ds, date_diff('day', lag(ds) OVER (PARTITION BY series_id ORDER BY ds), ds) AS gap FROM u)
SELECT series_id, (SELECT count(*) FROM u WHERE u.series_id = g.series_id) AS n_obs, min(ds) AS first_ds, max(ds) AS last_ds,
       CAST(date_diff('day', min(ds), max(ds)) AS INT) AS span_days,
       CAST(min(gap) FILTER (WHERE gap > 0) AS INT) AS min_gap_days,
       date_diff('day', min(ds), max(ds)) >= 730 AS yearly,
       date_diff('day', min(ds), max(ds)) >= 14 AND coalesce(min(gap) FILTER (WHERE gap > 0) < 7, false) AS weekly,
       coalesce(min(gap) FILTER (WHERE gap > 0) < 1, false) AS daily
FROM g GROUP BY series_id
"""

CHANGEPOINT_GRID_SQL = f"""
WITH u AS ({USABLE_SQL}),
n AS (SELECT series_id, ds, row_number() OVER (PARTITION BY series_id ORDER BY ds, y) - 1 AS i,
             count(*) OVER (PARTITION BY series_id) AS n,
             min(ds) OVER (PARTITION BY series_id) AS f, max(ds) OVER (PARTITION BY series_id) AS l FROM u),
p AS (SELECT DISTINCT series_id, n, floor(0.8 * n) AS hh, least(25, floor(0.8 * n) - 1) AS s, f, l FROM n),
grid AS (SELECT series_id, j, CAST(round_even(j * (hh - 1) / s, 0) AS BIGINT) AS i, f, l
         FROM p, range(1, 26) r(j) WHERE s >= 1 AND j <= s)
SELECT grid.series_id, CAST(j AS INT) AS j, n.ds AS changepoint_ds,
       CASE WHEN grid.l = grid.f THEN 0.0 ELSE date_diff('day', grid.f, n.ds) / date_diff('day', grid.f, grid.l) END AS t
FROM grid JOIN n ON n.series_id = grid.series_id AND n.i = grid.i
"""

FOURIER_FEATURES_SQL = f"""
WITH d AS (SELECT DISTINCT series_id, ds, {epoch_days_sql('ds')} AS x FROM daily_series)
SELECT series_id, ds,
  [sin(2*pi()*1*x/7), cos(2*pi()*1*x/7), sin(2*pi()*2*x/7), cos(2*pi()*2*x/7), sin(2*pi()*3*x/7), cos(2*pi()*3*x/7)] AS weekly,
  list_transform(range(0, 20), lambda k: CASE WHEN k % 2 = 0 THEN sin(2*pi()*(k // 2 + 1)*x/365.25) ELSE cos(2*pi()*(k // 2 + 1)*x/365.25) END) AS yearly
FROM d
"""

FUTURE_FRAME_SQL = """
SELECT DISTINCT series_id, ds, false AS is_future FROM daily_series
UNION ALL
SELECT series_id, CAST(l + CAST(i AS INTEGER) AS DATE) AS ds, true AS is_future
FROM (SELECT series_id, max(ds) AS l FROM daily_series GROUP BY 1), range(1, 31) r(i)
"""
