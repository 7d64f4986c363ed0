"""Plain SQL statements of the final results of the streaming jobs (DuckDB, views by table name)."""

from chamberflow.plans.reference_sql import _ISLANDS

STREAM_MINUTE_GAS_MEANS_SQL = """
SELECT ChamberID, date_trunc('minute', TIMESTAMP) AS window_start, count(*) AS readings,
       count(*) FILTER (WHERE coalesce(ChamberStatus <> 0, false)) AS active_readings,
       avg(CASE WHEN isnan(CH4) THEN NULL ELSE CH4 END) AS mean_ch4,
       avg(CASE WHEN isnan(CO2) THEN NULL ELSE CO2 END) AS mean_co2
FROM chamber_readings
WHERE ChamberID IS NOT NULL AND TIMESTAMP IS NOT NULL
GROUP BY ChamberID, date_trunc('minute', TIMESTAMP)
"""

STREAM_HOURLY_READINGS_SQL = """
SELECT ChamberID, date_trunc('hour', TIMESTAMP) AS hour_start, count(*) AS readings,
       count(DISTINCT source_file) AS files, max(ingested_at) AS last_ingested
FROM chamber_readings
WHERE ChamberID IS NOT NULL AND TIMESTAMP IS NOT NULL
GROUP BY ChamberID, date_trunc('hour', TIMESTAMP)
"""

STREAM_LATE_ROWS_SQL = """
WITH r AS (
    SELECT * FROM chamber_readings WHERE ChamberID IS NOT NULL AND TIMESTAMP IS NOT NULL
),
s AS (
    SELECT r.ChamberID, r.TIMESTAMP, r.ingested_at, r.source_file,
           (SELECT max(p.TIMESTAMP) FROM r p
             WHERE p.ChamberID = r.ChamberID AND p.ingested_at < r.ingested_at) AS seen_max
    FROM r
)
SELECT ChamberID, TIMESTAMP, ingested_at, source_file,
       (epoch_us(seen_max) - epoch_us(TIMESTAMP)) / 1000000.0 AS lag_seconds
FROM s
WHERE (epoch_us(seen_max) - epoch_us(TIMESTAMP)) > 3600000000
"""

STREAM_LONG_CLOSURE_ALERTS_SQL = "WITH " + _ISLANDS + """
SELECT ChamberID, run_start, run_end,
       (epoch_us(run_end) - epoch_us(run_start)) / 1000000.0 AS open_seconds
FROM islands
WHERE epoch_us(run_end) - epoch_us(run_start) > 1800000000
"""
