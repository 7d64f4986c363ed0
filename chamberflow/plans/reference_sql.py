"""Plain SQL statements of what the session jobs return, for checking them.

Each constant is a DuckDB query over views named after the tables
(``chamber_readings``, ``chambers``, ``ebullition_labels``, ``logger_lines``).
They use a different formulation from the Spark jobs: runs are islands of
active rows found by counting idle rows, and cuts are a plain range join.
"""

# Usable readings: rows with a chamber and a time, eleven reading columns.
_READINGS = """
readings AS (
    SELECT TIMESTAMP, ChamberID, ChamberStatus, ChamberTC, CH4, CO2, N2O,
           H2O_LI7810, H2O_LI7820, PPFD, PS01
    FROM chamber_readings
    WHERE ChamberID IS NOT NULL AND TIMESTAMP IS NOT NULL
)"""

# Active rows labelled with their island: the number of idle rows before them.
_ISLANDS = _READINGS + """,
ordered AS (
    SELECT *,
           coalesce(ChamberStatus <> 0, false) AS act,
           sum(CASE WHEN coalesce(ChamberStatus <> 0, false) THEN 0 ELSE 1 END) OVER (
               PARTITION BY ChamberID
               ORDER BY TIMESTAMP, ChamberStatus ASC NULLS LAST
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS idle_before
    FROM readings
),
islands AS (
    SELECT ChamberID, idle_before, min(TIMESTAMP) AS run_start, max(TIMESTAMP) AS run_end,
           count(*) AS run_rows, min(ChamberStatus) AS min_status, max(ChamberStatus) AS max_status
    FROM ordered WHERE act
    GROUP BY ChamberID, idle_before
)"""

_CONTIGUOUS = _ISLANDS + """,
periods AS (
    SELECT ChamberID, run_start AS start_time, run_end AS end_time,
           date_diff('second', run_start, run_end) AS duration_seconds
    FROM islands WHERE run_end > run_start
)"""

_ALL_PAIRS = _ISLANDS + """,
periods AS (
    SELECT s.ChamberID, s.run_start AS start_time, e.run_end AS end_time,
           date_diff('second', s.run_start, e.run_end) AS duration_seconds
    FROM islands s JOIN islands e ON s.ChamberID = e.ChamberID
    WHERE e.run_end > s.run_start
)"""


def _numbered(periods_cte: str) -> str:
    return periods_cte + """,
numbered AS (
    SELECT row_number() OVER (ORDER BY ChamberID, start_time, end_time) AS session_number,
           ChamberID, start_time, end_time, duration_seconds
    FROM periods
)"""


def _rows(periods_cte: str, pad: str) -> str:
    return _numbered(periods_cte) + f""",
cut_rows AS (
    SELECT r.*, n.session_number, n.start_time AS active_start, n.end_time AS active_end,
           n.duration_seconds,
           coalesce(r.ChamberStatus <> 0, true) AS is_active,
           'Chamber_' || CAST(r.ChamberID AS VARCHAR) || '_Session_'
               || CAST(n.session_number AS VARCHAR) AS session_key
    FROM readings r JOIN numbered n
      ON r.ChamberID = n.ChamberID
     AND r.TIMESTAMP >= n.start_time - {pad}
     AND r.TIMESTAMP <= n.end_time + {pad}
)"""


_SUMMARY_SELECT = """
SELECT session_key, ChamberID AS chamber_id, session_number, active_start, active_end,
       duration_seconds, count(*) AS total_records,
       count(*) FILTER (WHERE is_active) AS active_records,
       avg(CASE WHEN isnan(CH4) THEN NULL ELSE CH4 END) AS avg_ch4,
       avg(CASE WHEN isnan(CO2) THEN NULL ELSE CO2 END) AS avg_co2,
       avg(CASE WHEN isnan(ChamberTC) THEN NULL ELSE ChamberTC END) AS avg_temp,
       min(TIMESTAMP) AS min_timestamp, max(TIMESTAMP) AS max_timestamp
FROM cut_rows
GROUP BY session_key, ChamberID, session_number, active_start, active_end, duration_seconds
"""

_FIVE_SECONDS = "INTERVAL 5 SECOND"
_SIX_HOURS = "INTERVAL 6 HOUR"

LOAD_READINGS_SQL = "WITH " + _READINGS + "\nSELECT * FROM readings"

STATUS_TRANSITIONS_SQL = "WITH " + _READINGS + """
SELECT ChamberID, TIMESTAMP, ChamberStatus,
       lag(ChamberStatus) OVER w AS prev_status,
       lead(ChamberStatus) OVER w AS next_status
FROM readings
WINDOW w AS (PARTITION BY ChamberID ORDER BY TIMESTAMP, ChamberStatus ASC NULLS LAST)
"""

PERIOD_STARTS_SQL = "WITH " + _ISLANDS + """
SELECT ChamberID, run_start AS start_time FROM islands
"""

PERIOD_ENDS_SQL = "WITH " + _ISLANDS + """
SELECT ChamberID, run_end AS end_time FROM islands
"""

ACTIVE_RUNS_SQL = "WITH " + _ISLANDS + """
SELECT ChamberID, run_start, run_end, run_rows, min_status, max_status,
       run_rows = 1 AS single_sample
FROM islands
"""

PERIODS_CONTIGUOUS_SQL = "WITH " + _CONTIGUOUS + "\nSELECT * FROM periods"

PERIODS_ALL_PAIRS_SQL = "WITH " + _ALL_PAIRS + "\nSELECT * FROM periods"

SESSION_NUMBERS_SQL = "WITH " + _numbered(_CONTIGUOUS) + """
SELECT session_number,
       'Chamber_' || CAST(ChamberID AS VARCHAR) || '_Session_' || CAST(session_number AS VARCHAR)
           AS session_key,
       ChamberID, start_time, end_time, duration_seconds
FROM numbered
"""

PADDED_PERIODS_SQL = "WITH " + _numbered(_CONTIGUOUS) + """
SELECT session_number, ChamberID, start_time, end_time,
       start_time - INTERVAL 5 SECOND AS cut_start, end_time + INTERVAL 5 SECOND AS cut_end
FROM numbered
"""

SESSION_ROWS_SQL = "WITH " + _rows(_CONTIGUOUS, _FIVE_SECONDS) + "\nSELECT * FROM cut_rows"

SESSION_ROWS_WIDE_PADDING_SQL = (
    "WITH " + _rows(_CONTIGUOUS, _SIX_HOURS) + "\nSELECT * FROM cut_rows"
)

SESSION_SUMMARY_SQL = "WITH " + _rows(_CONTIGUOUS, _FIVE_SECONDS) + _SUMMARY_SELECT

SESSION_SUMMARY_ALL_PAIRS_SQL = "WITH " + _rows(_ALL_PAIRS, _FIVE_SECONDS) + _SUMMARY_SELECT

CHAMBER_HISTORY_SQL = "WITH " + _rows(_CONTIGUOUS, _FIVE_SECONDS) + """
SELECT * FROM cut_rows WHERE ChamberID = 7
"""

SESSION_EXTRACT_LOOKUP_SQL = "WITH " + _rows(_CONTIGUOUS, _FIVE_SECONDS) + """
SELECT * EXCLUDE (session_key) FROM cut_rows WHERE session_key = 'Chamber_7_Session_1'
"""

CHAMBER_TOTALS_SQL = "WITH " + _rows(_CONTIGUOUS, _FIVE_SECONDS) + """,
summary AS (""" + _SUMMARY_SELECT + """)
SELECT chamber_id, count(*) AS sessions, sum(total_records) AS records,
       sum(active_records) AS active_records, min(session_number) AS first_session,
       max(session_number) AS last_session
FROM summary GROUP BY chamber_id
"""


def _run_totals(periods_cte: str, pairing: str) -> str:
    return "(WITH " + _rows(periods_cte, _FIVE_SECONDS) + f""",
summary AS ({_SUMMARY_SELECT})
SELECT '{pairing}' AS pairing,
       (SELECT count(*) FROM periods) AS periods,
       (SELECT count(*) FROM summary) AS sessions,
       (SELECT count(DISTINCT chamber_id) FROM summary) AS chambers,
       (SELECT coalesce(sum(total_records), 0) FROM summary) AS session_rows)"""


RUN_TOTALS_SQL = (
    _run_totals(_CONTIGUOUS, "contiguous") + "\nUNION ALL\n" + _run_totals(_ALL_PAIRS, "all_pairs")
)

_VALUE_COLUMNS = (
    "ChamberStatus, ChamberTC, CH4, CO2, N2O, H2O_LI7810, H2O_LI7820, PPFD, PS01"
)

STATUS_VALUE_COUNTS_SQL = """
SELECT ChamberID, ChamberStatus AS status, coalesce(isnan(ChamberStatus), false) AS is_nan,
       count(*) AS rows,
       count(*) / sum(count(*)) OVER (PARTITION BY ChamberID) AS share
FROM chamber_readings
WHERE ChamberID IS NOT NULL
GROUP BY ChamberID, ChamberStatus
"""

DUPLICATE_READINGS_REPORT_SQL = f"""
WITH keyed AS (
    SELECT * FROM chamber_readings WHERE ChamberID IS NOT NULL AND TIMESTAMP IS NOT NULL
),
versions AS (
    SELECT ChamberID, TIMESTAMP, count(*) AS versions
    FROM (SELECT DISTINCT ChamberID, TIMESTAMP, {_VALUE_COLUMNS} FROM keyed)
    GROUP BY ChamberID, TIMESTAMP
)
SELECT k.ChamberID, k.TIMESTAMP, count(*) AS copies, any_value(v.versions) AS versions,
       count(DISTINCT k.source_file) AS files, min(k.ingested_at) AS first_ingested,
       max(k.ingested_at) AS last_ingested
FROM keyed k JOIN versions v ON k.ChamberID = v.ChamberID AND k.TIMESTAMP = v.TIMESTAMP
GROUP BY k.ChamberID, k.TIMESTAMP
HAVING count(*) >= 2
"""

LATE_ARRIVAL_REPORT_SQL = """
WITH d AS (
    SELECT ChamberID, CAST(TIMESTAMP AS DATE) AS day,
           epoch_us(ingested_at) - epoch_us(TIMESTAMP) AS delay_us
    FROM chamber_readings WHERE ChamberID IS NOT NULL AND TIMESTAMP IS NOT NULL
)
SELECT ChamberID, day, count(*) AS rows,
       count(*) FILTER (WHERE delay_us > 86400000000) AS late_rows,
       CAST(floor(max(delay_us) / 1000000.0) AS BIGINT) AS max_delay_seconds
FROM d GROUP BY ChamberID, day
"""

SOURCE_FILE_INVENTORY_SQL = """
SELECT source_file, count(*) AS rows, count(DISTINCT ChamberID) AS chambers,
       min(TIMESTAMP) AS first_time, max(TIMESTAMP) AS last_time,
       count(DISTINCT ingested_at) AS deliveries, min(ingested_at) AS first_ingested,
       max(ingested_at) AS last_ingested
FROM chamber_readings GROUP BY source_file
"""

READINGS_QUALITY_REPORT_SQL = f"""
WITH c AS (
    SELECT ChamberID, count(*) AS rows,
           count(*) FILTER (WHERE TIMESTAMP IS NULL) AS null_time,
           count(*) FILTER (WHERE ChamberStatus IS NULL) AS null_status,
           count(*) FILTER (WHERE isnan(ChamberStatus)) AS nan_status,
           count(*) FILTER (WHERE ChamberStatus < 0) AS negative_status,
           count(*) FILTER (WHERE CH4 IS NULL OR isnan(CH4)) AS null_or_nan_ch4
    FROM chamber_readings GROUP BY ChamberID
),
d AS (
    SELECT ChamberID, count(*) AS distinct_rows
    FROM (SELECT DISTINCT * FROM chamber_readings) GROUP BY ChamberID
),
k AS (
    SELECT ChamberID, count(*) AS key_conflicts FROM (
        SELECT ChamberID, TIMESTAMP
        FROM (SELECT DISTINCT ChamberID, TIMESTAMP, {_VALUE_COLUMNS}
              FROM chamber_readings WHERE TIMESTAMP IS NOT NULL)
        GROUP BY ChamberID, TIMESTAMP HAVING count(*) >= 2)
    GROUP BY ChamberID
)
SELECT c.ChamberID AS chamber_id, c.rows, c.null_time, c.null_status, c.nan_status,
       c.negative_status, c.null_or_nan_ch4, c.rows - d.distinct_rows AS exact_repeats,
       coalesce(k.key_conflicts, 0) AS key_conflicts
FROM c
JOIN d ON c.ChamberID IS NOT DISTINCT FROM d.ChamberID
LEFT JOIN k ON c.ChamberID IS NOT DISTINCT FROM k.ChamberID
"""

ANALYZER_H2O_AGREEMENT_SQL = "WITH " + _READINGS + """,
f AS (
    SELECT ChamberID, CAST(TIMESTAMP AS DATE) AS day,
           H2O_LI7810 IS NOT NULL AND NOT isnan(H2O_LI7810) AS a_ok,
           H2O_LI7820 IS NOT NULL AND NOT isnan(H2O_LI7820) AS b_ok,
           H2O_LI7820 - H2O_LI7810 AS diff
    FROM readings
)
SELECT ChamberID, day, count(*) FILTER (WHERE a_ok AND b_ok) AS pairs,
       avg(diff) FILTER (WHERE a_ok AND b_ok) AS mean_diff,
       max(abs(diff)) FILTER (WHERE a_ok AND b_ok) AS max_abs_diff,
       count(*) FILTER (WHERE a_ok AND NOT b_ok) AS missing_7820
FROM f GROUP BY ChamberID, day
HAVING count(*) FILTER (WHERE a_ok AND b_ok) > 0
"""

CHAMBER_DAILY_ACTIVITY_SQL = "WITH " + _CONTIGUOUS + """,
daily AS (
    SELECT ChamberID, CAST(TIMESTAMP AS DATE) AS day, count(*) AS readings,
           count(*) FILTER (WHERE coalesce(ChamberStatus <> 0, false)) AS active_readings
    FROM readings GROUP BY ChamberID, day
),
started AS (
    SELECT ChamberID, CAST(start_time AS DATE) AS day, count(*) AS periods,
           sum(duration_seconds) AS active_seconds
    FROM periods GROUP BY ChamberID, day
)
SELECT d.ChamberID, d.day, d.readings, d.active_readings, coalesce(s.periods, 0) AS periods,
       coalesce(s.active_seconds, 0) AS active_seconds
FROM daily d LEFT JOIN started s ON d.ChamberID = s.ChamberID AND d.day = s.day
"""

IDLE_GAPS_BETWEEN_SESSIONS_SQL = "WITH " + _numbered(_CONTIGUOUS) + """,
g AS (
    SELECT session_number, ChamberID AS chamber_id,
           lag(session_number) OVER w AS previous_session,
           (epoch_us(start_time) - epoch_us(lag(end_time) OVER w)) / 1000000.0 AS gap_seconds
    FROM numbered
    WINDOW w AS (PARTITION BY ChamberID ORDER BY start_time, end_time)
)
SELECT * FROM g WHERE previous_session IS NOT NULL
"""

SESSION_DURATION_HISTOGRAM_SQL = "WITH " + _CONTIGUOUS + """,
b AS (SELECT least(duration_seconds // 60, 10) AS bucket FROM periods),
c AS (SELECT bucket, count(*) AS n FROM b GROUP BY bucket),
t AS (SELECT count(*) AS total FROM periods)
SELECT CAST(g.bucket AS INTEGER) AS bucket, g.bucket * 60 AS lower_seconds,
       coalesce(c.n, 0) AS sessions,
       CASE WHEN t.total > 0 THEN coalesce(c.n, 0) / t.total END AS share
FROM (SELECT range AS bucket FROM range(0, 11)) g
LEFT JOIN c ON g.bucket = c.bucket, t
"""

SAMPLING_INTERVAL_PROFILE_SQL = """
WITH t AS (
    SELECT DISTINCT ChamberID, TIMESTAMP FROM chamber_readings
    WHERE ChamberID IS NOT NULL AND TIMESTAMP IS NOT NULL
),
g AS (
    SELECT ChamberID,
           (epoch_us(TIMESTAMP) - epoch_us(lag(TIMESTAMP) OVER (PARTITION BY ChamberID ORDER BY TIMESTAMP)))
               / 1000000.0 AS gap
    FROM t
)
SELECT ChamberID, count(*) AS gaps, min(gap) AS min_gap, median(gap) AS median_gap,
       max(gap) AS max_gap, count(*) FILTER (WHERE gap > 60) AS long_gaps
FROM g WHERE gap IS NOT NULL GROUP BY ChamberID
"""

CLEAN_CHAMBERS_SQL = """
SELECT chamber_id, site, plot, upper(trim(treatment)) AS treatment, analyzer, collar_area_m2,
       chamber_volume_l, installed_at, removed_at,
       NOT (collar_area_m2 IS NULL OR chamber_volume_l IS NULL OR collar_area_m2 <= 0
            OR chamber_volume_l < 1) AS geometry_ok
FROM chambers
"""

DEPLOYMENT_COVERAGE_CHECK_SQL = "WITH " + _READINGS + """
SELECT r.ChamberID, bool_or(c.chamber_id IS NOT NULL) AS known, count(*) AS readings,
       CASE WHEN bool_or(c.chamber_id IS NOT NULL) THEN
           count(*) FILTER (WHERE r.TIMESTAMP < c.installed_at
                            OR (c.removed_at IS NOT NULL AND r.TIMESTAMP > c.removed_at)) END
           AS outside
FROM readings r LEFT JOIN chambers c ON r.ChamberID = c.chamber_id
GROUP BY r.ChamberID
"""


def _stat_pair(col: str) -> str:
    v = f"CASE WHEN isnan({col}) THEN NULL ELSE {col} END"
    name = col.lower()
    return f"avg({v}) AS mean_{name}, stddev_pop({v}) AS sd_{name}"


SESSION_SUMMARY_ALL_GASES_SQL = "WITH " + _rows(_CONTIGUOUS, _FIVE_SECONDS) + """
SELECT session_number, ChamberID AS chamber_id, """ + ", ".join(
    _stat_pair(c)
    for c in ["CH4", "CO2", "N2O", "H2O_LI7810", "H2O_LI7820", "PPFD", "PS01", "ChamberTC"]
) + """
FROM cut_rows GROUP BY session_number, ChamberID
"""

_PADDED = _numbered(_CONTIGUOUS) + """,
padded AS (
    SELECT session_number, ChamberID, start_time - INTERVAL 5 SECOND AS cut_start,
           end_time + INTERVAL 5 SECOND AS cut_end
    FROM numbered
)"""

MERGED_CUT_INTERVALS_SQL = "WITH " + _PADDED + """,
flagged AS (
    SELECT *, CASE WHEN cut_start <= max(cut_end) OVER (
                   PARTITION BY ChamberID ORDER BY cut_start, cut_end
                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) THEN 0 ELSE 1 END AS new_range
    FROM padded
),
grouped AS (
    SELECT *, sum(new_range) OVER (PARTITION BY ChamberID ORDER BY cut_start, cut_end
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS grp
    FROM flagged
),
merged AS (
    SELECT ChamberID, min(cut_start) AS range_start, max(cut_end) AS range_end,
           count(*) AS sessions, min(session_number) AS first_session,
           max(session_number) AS last_session
    FROM grouped GROUP BY ChamberID, grp
)
SELECT m.ChamberID, m.range_start, m.range_end, m.sessions, m.first_session, m.last_session,
       (SELECT count(*) FROM readings r WHERE r.ChamberID = m.ChamberID
          AND r.TIMESTAMP BETWEEN m.range_start AND m.range_end) AS readings
FROM merged m
"""

OVERLAPPING_SESSION_CUTS_SQL = "WITH " + _PADDED + """,
pairs AS (
    SELECT a.session_number AS session_a, b.session_number AS session_b, a.ChamberID,
           greatest(a.cut_start, b.cut_start) AS lo, least(a.cut_end, b.cut_end) AS hi
    FROM padded a JOIN padded b
      ON a.ChamberID = b.ChamberID AND a.session_number < b.session_number
     AND a.cut_start <= b.cut_end AND b.cut_start <= a.cut_end
)
SELECT p.session_a, p.session_b, p.ChamberID AS chamber_id, count(*) AS shared_rows
FROM pairs p JOIN readings r ON r.ChamberID = p.ChamberID AND r.TIMESTAMP BETWEEN p.lo AND p.hi
GROUP BY p.session_a, p.session_b, p.ChamberID
"""

TREATMENT_SESSION_SUMMARY_SQL = "WITH " + _rows(_CONTIGUOUS, _FIVE_SECONDS) + """,
summary AS (""" + _SUMMARY_SELECT + """)
SELECT c.site, upper(trim(c.treatment)) AS treatment, count(*) AS sessions,
       count(DISTINCT s.chamber_id) AS chambers, sum(s.total_records) AS records,
       avg(s.avg_ch4) AS mean_avg_ch4, avg(s.avg_co2) AS mean_avg_co2
FROM summary s LEFT JOIN chambers c ON s.chamber_id = c.chamber_id
GROUP BY c.site, upper(trim(c.treatment))
"""

_POINTS = _numbered(_CONTIGUOUS) + """,
points AS (
    SELECT n.session_number, n.ChamberID, n.start_time, n.end_time,
           (epoch_us(r.TIMESTAMP) - epoch_us(n.start_time)) / 1000000.0 AS x,
           CASE WHEN isnan(r.CH4) THEN NULL ELSE r.CH4 END AS ch4,
           CASE WHEN isnan(r.CO2) THEN NULL ELSE r.CO2 END AS co2,
           CASE WHEN isnan(r.N2O) THEN NULL ELSE r.N2O END AS n2o,
           CASE WHEN isnan(r.PS01) THEN NULL ELSE r.PS01 END AS ps01,
           CASE WHEN isnan(r.ChamberTC) THEN NULL ELSE r.ChamberTC END AS tc
    FROM numbered n JOIN readings r
      ON r.ChamberID = n.ChamberID AND r.TIMESTAMP BETWEEN n.start_time AND n.end_time
    WHERE r.ChamberStatus IS NOT NULL AND NOT isnan(r.ChamberStatus) AND r.ChamberStatus <> 0
),
fits AS (
    SELECT session_number,
           count(ch4) AS n_ch4,
           CASE WHEN count(ch4) >= 3 AND var_pop(CASE WHEN ch4 IS NOT NULL THEN x END) > 0
                THEN covar_pop(x, ch4) / var_pop(CASE WHEN ch4 IS NOT NULL THEN x END) END AS ch4_slope,
           CASE WHEN count(ch4) >= 3 AND var_pop(CASE WHEN ch4 IS NOT NULL THEN x END) > 0
                     AND var_pop(ch4) > 0
                THEN power(corr(x, ch4), 2) END AS ch4_r2,
           CASE WHEN count(co2) >= 3 AND var_pop(CASE WHEN co2 IS NOT NULL THEN x END) > 0
                THEN covar_pop(x, co2) / var_pop(CASE WHEN co2 IS NOT NULL THEN x END) END AS co2_slope,
           CASE WHEN count(n2o) >= 3 AND var_pop(CASE WHEN n2o IS NOT NULL THEN x END) > 0
                THEN covar_pop(x, n2o) / var_pop(CASE WHEN n2o IS NOT NULL THEN x END) END AS n2o_slope,
           avg(ps01) AS p_kpa, avg(tc) AS t_c
    FROM points GROUP BY session_number
),
slopes AS (
    SELECT n.session_number, n.ChamberID AS chamber_id, n.start_time, n.end_time,
           coalesce(f.n_ch4, 0) AS n_ch4, f.ch4_slope, f.ch4_r2, f.co2_slope, f.n2o_slope,
           f.p_kpa, f.t_c
    FROM numbered n LEFT JOIN fits f ON n.session_number = f.session_number
)"""

SESSION_GAS_SLOPES_SQL = "WITH " + _POINTS + """
SELECT session_number, chamber_id, start_time, end_time, n_ch4, ch4_slope, ch4_r2,
       co2_slope, n2o_slope
FROM slopes
"""

_FLUX = _POINTS + """,
flux AS (
    SELECT s.session_number, s.chamber_id, s.start_time, upper(trim(c.treatment)) AS treatment,
           s.p_kpa * 1000 * (c.chamber_volume_l / 1000) / (8.314 * (s.t_c + 273.15)) AS moles,
           c.collar_area_m2 AS area, s.ch4_slope, s.co2_slope, s.n2o_slope
    FROM slopes s LEFT JOIN chambers c ON s.chamber_id = c.chamber_id
),
fluxes AS (
    SELECT session_number, chamber_id, start_time, treatment,
           CASE WHEN area > 0 THEN ch4_slope * moles / area END AS ch4_flux,
           CASE WHEN area > 0 THEN co2_slope * moles / area END AS co2_flux,
           CASE WHEN area > 0 THEN n2o_slope * moles / area END AS n2o_flux
    FROM flux
)"""

SESSION_FLUX_SQL = "WITH " + _FLUX + "\nSELECT * FROM fluxes"

TREATMENT_DAILY_FLUX_SQL = "WITH " + _FLUX + """
SELECT treatment, CAST(start_time AS DATE) AS day, count(*) AS sessions,
       count(DISTINCT chamber_id) AS chambers, avg(ch4_flux) AS mean_ch4_flux,
       min(ch4_flux) AS min_ch4_flux, max(ch4_flux) AS max_ch4_flux
FROM fluxes WHERE ch4_flux IS NOT NULL AND treatment IS NOT NULL
GROUP BY treatment, CAST(start_time AS DATE)
"""

DIURNAL_FLUX_PROFILE_SQL = "WITH " + _FLUX + """
SELECT treatment, CAST(hour(start_time) AS INTEGER) AS hour, count(*) AS sessions,
       avg(ch4_flux) AS mean_ch4_flux, avg(co2_flux) AS mean_co2_flux
FROM fluxes WHERE ch4_flux IS NOT NULL AND treatment IS NOT NULL
GROUP BY treatment, hour(start_time)
"""

CH4_STEP_EVENTS_SQL = "WITH " + _numbered(_CONTIGUOUS) + """,
pts AS (
    SELECT DISTINCT n.session_number, n.ChamberID, r.*
    FROM numbered n JOIN readings r
      ON r.ChamberID = n.ChamberID AND r.TIMESTAMP BETWEEN n.start_time AND n.end_time
    WHERE r.ChamberStatus IS NOT NULL AND r.ChamberStatus <> 0
      AND r.CH4 IS NOT NULL AND NOT isnan(r.CH4)
),
jumps AS (
    SELECT session_number, ChamberID AS chamber_id, TIMESTAMP,
           CH4 - lag(CH4) OVER (PARTITION BY session_number ORDER BY TIMESTAMP, CH4) AS jump,
           CH4
    FROM pts
)
SELECT session_number, chamber_id, TIMESTAMP, jump,
       CAST(row_number() OVER (PARTITION BY session_number ORDER BY TIMESTAMP, CH4) AS INTEGER)
           AS step_index
FROM jumps WHERE jump > 0.3
"""

LABEL_SESSION_MATCH_SQL = "WITH " + _numbered(_CONTIGUOUS) + """
SELECT l.chamber_id, l.closure_start, l.ebullition, l.labeled_by, l.labeled_at,
       n.session_number, n.session_number IS NOT NULL AS matched
FROM ebullition_labels l
LEFT JOIN numbered n ON n.ChamberID = l.chamber_id AND n.start_time = l.closure_start
"""

LABEL_AGREEMENT_SQL = """
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY chamber_id, closure_start
                                 ORDER BY labeled_at DESC, labeled_by DESC) AS rk
    FROM ebullition_labels
)
SELECT chamber_id, closure_start, count(DISTINCT labeled_by) AS annotators,
       count(*) FILTER (WHERE ebullition = 1) AS positives,
       min(ebullition) = max(ebullition) AS agree,
       max(CASE WHEN rk = 1 THEN ebullition END) AS latest_label
FROM ranked GROUP BY chamber_id, closure_start
HAVING count(DISTINCT labeled_by) >= 2
"""


# Failed logger lines per file and reason, with the parsing rules written out in SQL.
LOGGER_QUARANTINE_REPORT_SQL = r"""
WITH distinct_lines AS (
    SELECT DISTINCT ON (file_name, line_no) file_name, line_no, line FROM logger_lines
),
f AS (
    SELECT file_name, line_no,
           list_transform(string_split(regexp_replace(line, '\r+$', ''), ','),
                          lambda x: regexp_replace(trim(x), '^"(.*)"$', '\1')) AS fields
    FROM distinct_lines
),
data AS (
    SELECT * FROM f WHERE line_no <> 1 AND upper(fields[1]) NOT IN ('TIMESTAMP', 'TS')
),
checked AS (
    SELECT file_name, line_no, fields,
           len(fields) = 11 AS n_ok,
           regexp_matches(fields[1], '^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,9})?$')
               AND TRY_CAST(replace(fields[1], 'T', ' ') AS TIMESTAMP) IS NOT NULL AS ts_ok,
           len(list_filter(fields[2:11], lambda x: NOT (x = '' OR upper(x) = 'NAN'
               OR regexp_matches(x, '^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$')))) = 0 AS num_ok,
           fields[2] = '' OR (upper(fields[2]) <> 'NAN'
               AND TRY_CAST(fields[2] AS DOUBLE) = floor(TRY_CAST(fields[2] AS DOUBLE))) AS chamber_ok
    FROM data
),
failed AS (
    SELECT file_name, line_no,
           CASE WHEN NOT n_ok THEN 'field_count'
                WHEN NOT ts_ok THEN 'timestamp'
                WHEN NOT num_ok THEN 'number'
                WHEN NOT chamber_ok THEN 'chamber' END AS reason
    FROM checked
)
SELECT file_name, reason, count(*) AS lines, min(line_no) AS first_line, max(line_no) AS last_line
FROM failed WHERE reason IS NOT NULL GROUP BY file_name, reason
"""


CSV_CHAMBERS_SQL = "WITH " + _rows(_CONTIGUOUS, _FIVE_SECONDS) + """
SELECT ChamberID AS chamber, * EXCLUDE (session_key) FROM cut_rows
"""

# Parsed logger lines: one row per distinct (file, line) that passes every rule.
_PARSED_LINES = LOGGER_QUARANTINE_REPORT_SQL.split("failed AS (")[0] + r"""parsed AS (
    SELECT file_name, line_no,
           CAST(replace(fields[1], 'T', ' ') AS TIMESTAMP) AS TIMESTAMP,
           CAST(CASE WHEN fields[2] = '' THEN NULL ELSE CAST(fields[2] AS DOUBLE) END AS BIGINT)
               AS ChamberID,
           """ + ",\n           ".join(
    f"CASE WHEN fields[{i}] = '' THEN NULL WHEN upper(fields[{i}]) = 'NAN' THEN CAST('NaN' AS DOUBLE) "
    f"ELSE CAST(fields[{i}] AS DOUBLE) END AS {name}"
    for i, name in zip(
        range(3, 12),
        ["ChamberStatus", "ChamberTC", "CH4", "CO2", "N2O", "H2O_LI7810", "H2O_LI7820", "PPFD", "PS01"],
    )
) + """
    FROM checked WHERE n_ok AND ts_ok AND num_ok AND chamber_ok
)"""

INGEST_LOGGER_FILES_SQL = _PARSED_LINES + "\nSELECT * FROM parsed"

_LOGGER_READINGS = """
readings AS (
    SELECT TIMESTAMP, ChamberID, ChamberStatus, ChamberTC, CH4, CO2, N2O,
           H2O_LI7810, H2O_LI7820, PPFD, PS01
    FROM parsed
    WHERE ChamberID IS NOT NULL AND TIMESTAMP IS NOT NULL
)"""

EXTRACT_SESSIONS_FROM_LOGGER_FILES_SQL = (
    _PARSED_LINES
    + ","
    + SESSION_SUMMARY_SQL[len("WITH ") :].replace(_READINGS, _LOGGER_READINGS, 1)
)

CHAMBER_DRIFT_REPORT_SQL = "WITH " + _READINGS + """,
idle AS (
    SELECT ChamberID AS chamber_id, CAST(date_trunc('week', TIMESTAMP) AS DATE) AS week,
           CASE WHEN isnan(CH4) THEN NULL ELSE CH4 END AS ch4,
           CASE WHEN isnan(CO2) THEN NULL ELSE CO2 END AS co2
    FROM readings WHERE ChamberStatus = 0
),
weeks AS (
    SELECT chamber_id, week, count(*) AS idle_readings,
           median(ch4) AS ch4_baseline, median(co2) AS co2_baseline
    FROM idle GROUP BY chamber_id, week
)
SELECT *,
       ch4_baseline - last_value(ch4_baseline IGNORE NULLS) OVER earlier AS ch4_change,
       co2_baseline - last_value(co2_baseline IGNORE NULLS) OVER earlier AS co2_change
FROM weeks
WINDOW earlier AS (PARTITION BY chamber_id ORDER BY week ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
"""

CHAMBER_CLOCK_CHECK_SQL = "WITH " + _READINGS + """,
light AS (
    SELECT ChamberID AS chamber_id, date_trunc('hour', TIMESTAMP) AS t, avg(PPFD) AS light
    FROM readings WHERE PPFD IS NOT NULL AND NOT isnan(PPFD) GROUP BY ALL
),
expected AS (
    SELECT c.chamber_id, hour(o.t) AS h, avg(o.light) AS light
    FROM (SELECT DISTINCT chamber_id FROM light) c JOIN light o ON o.chamber_id <> c.chamber_id GROUP BY ALL
),
misfits AS (
    SELECT l.chamber_id, s, avg((l.light - e.light) ** 2) AS misfit
    FROM light l CROSS JOIN range(-11, 13) r(s)
    JOIN expected e ON e.chamber_id = l.chamber_id AND e.h = (hour(l.t) - s + 24) % 24 GROUP BY ALL
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY chamber_id ORDER BY misfit, abs(s), -s) AS place FROM misfits
)
SELECT c.chamber_id, c.hours, CAST(b.s AS INT) AS shift_hours, b.misfit, u.misfit AS misfit_unshifted
FROM (SELECT chamber_id, count(*) AS hours FROM light GROUP BY ALL) c
LEFT JOIN ranked b ON b.chamber_id = c.chamber_id AND b.place = 1
LEFT JOIN misfits u ON u.chamber_id = c.chamber_id AND u.s = 0
"""

_IN_TIME_READINGS = _READINGS.replace(
    "TIMESTAMP IS NOT NULL", "TIMESTAMP IS NOT NULL AND ingested_at <= TIMESTAMP + INTERVAL 86400 SECOND"
)

LATE_DATA_REVISIONS_SQL = (
    "WITH old AS (" + SESSION_SUMMARY_SQL.replace(_READINGS, _IN_TIME_READINGS) + "), new AS (" + SESSION_SUMMARY_SQL + """)
SELECT chamber_id, active_start,
       CASE WHEN o.session_key IS NULL THEN 'added'
            WHEN n.session_key IS NULL THEN 'removed'
            WHEN o.active_end <> n.active_end OR o.total_records <> n.total_records THEN 'changed'
            ELSE 'same' END AS change,
       o.active_end AS old_active_end, n.active_end AS new_active_end,
       o.total_records AS old_total_records, n.total_records AS new_total_records,
       o.avg_ch4 AS old_avg_ch4, n.avg_ch4 AS new_avg_ch4
FROM old o FULL JOIN new n USING (chamber_id, active_start)
"""
)

EBULLITION_FLUX_PARTITION_SQL = "WITH " + _FLUX + """,
pts AS (
    SELECT DISTINCT n.session_number, r.*
    FROM numbered n JOIN readings r
      ON r.ChamberID = n.ChamberID AND r.TIMESTAMP BETWEEN n.start_time AND n.end_time
    WHERE r.ChamberStatus IS NOT NULL AND r.ChamberStatus <> 0
      AND r.CH4 IS NOT NULL AND NOT isnan(r.CH4)
),
differences AS (
    SELECT session_number, TIMESTAMP, CH4,
           CH4 - lag(CH4) OVER (PARTITION BY session_number ORDER BY TIMESTAMP, CH4) AS d,
           row_number() OVER (PARTITION BY session_number ORDER BY TIMESTAMP, CH4) AS place,
           row_number() OVER (PARTITION BY session_number ORDER BY TIMESTAMP DESC, CH4 DESC) AS place_from_end
    FROM pts
),
parts AS (
    SELECT session_number, count(*) FILTER (WHERE abs(d) > 0.3) AS steps,
           sum(CH4) FILTER (WHERE place_from_end = 1) - sum(CH4) FILTER (WHERE place = 1) AS total,
           coalesce(sum(d) FILTER (WHERE abs(d) <= 0.3), 0) AS diffusive,
           coalesce(sum(d) FILTER (WHERE abs(d) > 0.3), 0) AS ebullitive,
           nullif((epoch_us(max(TIMESTAMP)) - epoch_us(min(TIMESTAMP))) / 1000000.0, 0) AS seconds
    FROM differences GROUP BY session_number
)
SELECT f.session_number, f.chamber_id, f.start_time, coalesce(p.steps, 0) AS steps,
       CASE WHEN area > 0 THEN total / seconds * moles / area END AS total_flux,
       CASE WHEN area > 0 THEN diffusive / seconds * moles / area END AS diffusive_flux,
       CASE WHEN area > 0 THEN ebullitive / seconds * moles / area END AS ebullitive_flux
FROM flux f LEFT JOIN parts p ON f.session_number = p.session_number
"""

TREATMENT_WARMING_COMPARISON_SQL = "WITH " + _FLUX + """,
by_chamber AS (
    SELECT f.treatment, f.chamber_id, count(*) AS sessions, avg(ch4_flux) AS ch4_flux, avg(n2o_flux) AS n2o_flux,
           avg(3.6 * (27 * 16.04 * ch4_flux + 273 * 44.01 * n2o_flux / 1000)) AS warming
    FROM fluxes f JOIN chambers c ON f.chamber_id = c.chamber_id
    WHERE ch4_flux IS NOT NULL AND n2o_flux IS NOT NULL AND collar_area_m2 > 0 AND chamber_volume_l >= 1
    GROUP BY f.treatment, f.chamber_id
),
regimes AS (
    SELECT treatment, count(*) AS chambers, CAST(sum(sessions) AS BIGINT) AS sessions, avg(ch4_flux) AS ch4_flux,
           avg(n2o_flux) AS n2o_flux, avg(warming) AS warming, stddev_samp(warming) / sqrt(count(*)) AS warming_se
    FROM by_chamber GROUP BY treatment
)
SELECT r.*, r.warming - cf.warming AS diff_to_cf,
       sqrt(r.warming_se * r.warming_se + cf.warming_se * cf.warming_se) AS diff_se
FROM regimes r LEFT JOIN regimes cf ON cf.treatment = 'CF' AND r.treatment <> 'CF'
"""

_LOGGER_FLUX = _PARSED_LINES + "," + _FLUX.replace(_READINGS, _LOGGER_READINGS, 1)

RELEASE_FLUXES_FROM_LOGGER_FILES_SQL = _LOGGER_FLUX + """
SELECT f.session_number, f.chamber_id, f.start_time, n.end_time, f.treatment, f.ch4_flux, f.co2_flux, f.n2o_flux,
       CASE WHEN c.chamber_id IS NULL THEN 'unknown chamber'
            WHEN n.start_time < c.installed_at OR n.end_time > c.removed_at THEN 'outside deployment'
            WHEN c.collar_area_m2 IS NULL OR c.chamber_volume_l IS NULL OR c.collar_area_m2 <= 0
                 OR c.chamber_volume_l < 1 THEN 'bad geometry'
            WHEN EXISTS (SELECT 1 FROM readings r
                         WHERE r.ChamberID = f.chamber_id AND r.ChamberStatus < 0
                           AND r.TIMESTAMP BETWEEN n.start_time AND n.end_time) THEN 'sensor fault'
            WHEN f.ch4_flux IS NULL THEN 'no flux' END AS reject_reason
FROM fluxes f JOIN numbered n ON f.session_number = n.session_number
LEFT JOIN chambers c ON c.chamber_id = f.chamber_id
"""
