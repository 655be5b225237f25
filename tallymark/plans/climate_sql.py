"""DuckDB SQL equivalents of the exact results in :mod:`tallymark.plans.climate`."""

from tallymark.plans.inputs_sql import READINGS_CTE

SERIES = f"""
{READINGS_CTE},
slopes AS (
    SELECT station, station_name, count(*) AS reading_count, regr_slope(tavg, age) AS beta
    FROM (SELECT *, jdn - min(jdn) OVER (PARTITION BY station, station_name) AS age
          FROM observations)
    GROUP BY ALL HAVING max(age) > 0
),
period_means AS (
    SELECT station, station_name, obs_year // 10 || '0s' AS period,
           count(*) AS reading_count, avg(tavg) AS mean_tavg
    FROM observations WHERE obs_year // 10 IN (191, 201) GROUP BY ALL
),
deltas AS (
    SELECT station, station_name, early.mean_tavg AS mean_early, late.mean_tavg AS mean_late,
           (late.mean_tavg - early.mean_tavg) * 5 / 9 AS delta_c
    FROM period_means early JOIN period_means late USING (station, station_name)
    WHERE early.period = '1910s' AND late.period = '2010s'
)
"""

CLEAN_OBSERVATIONS = f"WITH {READINGS_CTE} SELECT * FROM observations"

READING_QUALITY_AUDIT = f"""
WITH {READINGS_CTE}
SELECT nullif(station, '') AS station, count(*) AS row_count,
       count(*) FILTER (reason = 'missing_identity') AS missing_identity,
       count(*) FILTER (reason = 'bad_date') AS bad_date,
       count(*) FILTER (reason = 'bad_temperature') AS bad_temperature,
       count(*) FILTER (reason IS NULL) AS clean_count,
       count(*) FILTER (reason IS NULL AND tmin > tmax) AS inverted_count
FROM checked GROUP BY 1
"""

LATEST_READINGS = f"""
WITH {READINGS_CTE}
SELECT station, obs_date, station_name, tmax, tmin, loaded_at FROM checked WHERE reason IS NULL
QUALIFY 1 = row_number() OVER (PARTITION BY station, obs_date
                               ORDER BY loaded_at DESC, tmax DESC, tmin DESC, station_name DESC)
"""

TREND_SLOPES = f"WITH {SERIES} SELECT * FROM slopes"

TOP_SLOPES = f"""
WITH {SERIES}
SELECT CAST(row_number() OVER (ORDER BY beta DESC, station, station_name) AS INTEGER) AS place, *
FROM slopes QUALIFY place <= 5
"""

SLOPE_FIVE_NUMBERS = f"""
WITH {SERIES}
SELECT count(*) AS count, avg(CAST(beta > 0 AS DOUBLE)) AS positive_fraction, min(beta) AS min,
       quantile_disc(beta, 0.25) AS q1, quantile_disc(beta, 0.5) AS median,
       quantile_disc(beta, 0.75) AS q3, max(beta) AS max
FROM slopes
"""

PERIOD_MEANS = f"WITH {SERIES} SELECT * FROM period_means"

PERIOD_DELTA = f"WITH {SERIES} SELECT * FROM deltas"

TOP_PERIOD_DELTAS = f"""
WITH {SERIES}
SELECT CAST(row_number() OVER (ORDER BY delta_c DESC, station, station_name) AS INTEGER) AS place, *
FROM deltas QUALIFY place <= 5
"""

DELTA_FIVE_NUMBERS = f"""
WITH {SERIES}
SELECT count(*) AS count, coalesce(avg(CAST(delta_c > 0 AS DOUBLE)), 0) AS positive_fraction,
       coalesce(min(delta_c), 0) AS min, coalesce(quantile_disc(delta_c, 0.25), 0) AS q1,
       coalesce(quantile_disc(delta_c, 0.5), 0) AS median,
       coalesce(quantile_disc(delta_c, 0.75), 0) AS q3, coalesce(max(delta_c), 0) AS max
FROM deltas
"""

TREND_DELTA_AGREEMENT = f"""
WITH {SERIES}
SELECT station, station_name, beta * 36525 * 5 / 9 AS trend_c, delta_c, trend_c - delta_c AS gap_c,
       (trend_c > 0) = (delta_c > 0) AS agree
FROM slopes JOIN deltas USING (station, station_name)
"""

DECADE_CHANGES = f"""
WITH {READINGS_CTE},
decades AS (
    SELECT station, station_name, obs_year // 10 * 10 AS decade,
           count(*) AS reading_count, avg(tavg) AS mean_tavg
    FROM observations GROUP BY ALL
)
SELECT this.*, (this.mean_tavg - earlier.mean_tavg) * 5 / 9 AS change_c
FROM decades this
LEFT JOIN (SELECT * REPLACE (decade + 10 AS decade) FROM decades) earlier
USING (station, station_name, decade)
"""

YEARLY_TEMPERATURE_ANOMALY = f"""
WITH {READINGS_CTE},
departures AS (
    SELECT *,
           tavg - avg(tavg) OVER (PARTITION BY station, station_name, month(obs_date)) AS departure
    FROM observations
),
yearly AS (
    SELECT station, station_name, obs_year, avg(departure) AS anomaly FROM departures GROUP BY ALL
)
SELECT obs_year, count(*) AS series_count, avg(anomaly) * 5 / 9 AS anomaly_c
FROM yearly GROUP BY obs_year
"""

STATION_COVERAGE = f"""
WITH {READINGS_CTE},
days AS (
    SELECT station, station_name, obs_date, count(*) AS readings,
           obs_date - lag(obs_date) OVER in_order - 1 AS gap,
           obs_date - CAST(row_number() OVER in_order AS INTEGER) AS run
    FROM observations GROUP BY station, station_name, obs_date
    WINDOW in_order AS (PARTITION BY station, station_name ORDER BY obs_date)
),
runs AS (SELECT *, count(*) OVER (PARTITION BY station, station_name, run) AS run_length FROM days)
SELECT station, station_name, CAST(sum(readings) AS BIGINT) AS reading_count, count(*) AS day_count,
       min(obs_date) AS first_date, max(obs_date) AS last_date,
       count(*) / (max(obs_date) - min(obs_date) + 1) AS coverage,
       CAST(coalesce(max(gap), 0) AS INTEGER) AS longest_gap,
       CAST(max(run_length) AS INTEGER) AS longest_run
FROM runs GROUP BY station, station_name
"""

ROBUST_TREND_SLOPES = f"""
WITH {READINGS_CTE},
yearly AS (SELECT station, station_name, obs_year, avg(tavg) AS mean FROM observations GROUP BY ALL)
SELECT station, station_name, count(DISTINCT a.obs_year) + 1 AS year_count,
       median((b.mean - a.mean) / (b.obs_year - a.obs_year)) AS slope_per_year
FROM yearly a JOIN yearly b USING (station, station_name) WHERE a.obs_year < b.obs_year
GROUP BY station, station_name
"""

READING_OUTLIERS = f"""
WITH {READINGS_CTE},
centred AS (
    SELECT *, median(tavg) OVER same AS median_tavg, count(*) OVER same AS n FROM observations
    WINDOW same AS (PARTITION BY station, station_name, month(obs_date))
),
spread AS (
    SELECT *, median(abs(tavg - median_tavg))
                  OVER (PARTITION BY station, station_name, month(obs_date)) AS mad
    FROM centred
)
SELECT station, station_name, obs_date, tavg, median_tavg, mad,
       0.6745e0 * (tavg - median_tavg) / mad AS score
FROM spread WHERE n >= 10 AND CASE WHEN mad > 1e-9 THEN abs(score) > 3.5 END
"""

STATION_WARM_SPELLS = f"""
WITH {READINGS_CTE},
days AS (
    SELECT station, station_name, obs_date, jdn, avg(tavg) AS t FROM observations GROUP BY ALL
),
thresholds AS (
    SELECT station, station_name, month(obs_date) AS obs_month,
           list(t ORDER BY t)[(9 * count(*) + 9) // 10] AS threshold
    FROM days GROUP BY ALL
),
warm AS (
    SELECT *, jdn - row_number() OVER (PARTITION BY station, station_name ORDER BY jdn) AS spell
    FROM days JOIN thresholds USING (station, station_name)
    WHERE month(obs_date) = obs_month AND t - threshold > 1e-9
)
SELECT station, station_name, min(obs_date) AS start_date, max(obs_date) AS end_date,
       CAST(count(*) AS INTEGER) AS day_count, max(t) AS peak_tavg, sum(t - threshold) AS excess
FROM warm GROUP BY station, station_name, spell HAVING count(*) >= 3
"""
