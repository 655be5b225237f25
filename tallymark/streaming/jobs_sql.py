"""DuckDB reference queries for the final results of :mod:`tallymark.streaming.jobs`.

Word counts, sketch registers and trend slopes match the batch jobs' results and reuse their SQL.
"""

from tallymark.plans.inputs_sql import FOLLOWS_CTE, PLANETS_CTE, READINGS_CTE

FOLLOWER_COUNTS = f"WITH {FOLLOWS_CTE} SELECT user_id, followers FROM degrees"

TOP_STAR_SYSTEMS = f"""
WITH {PLANETS_CTE}
SELECT CAST(row_number() OVER (ORDER BY sum(mineral_value) DESC, star_system DESC)
            AS INTEGER) AS place,
       star_system, CAST(sum(mineral_value) AS BIGINT) AS total_value
FROM planets GROUP BY star_system QUALIFY place <= 10
"""

INGESTED_READINGS = f"""
WITH {READINGS_CTE}
SELECT 'stored' AS outcome, obs_year, count(*) AS row_count, avg(tavg) AS mean_tavg
FROM observations GROUP BY obs_year
UNION ALL
SELECT 'rejected', NULL, count(*), NULL FROM checked WHERE reason IS NOT NULL HAVING count(*) > 0
"""

SITE_DAILY_TOTALS = """
SELECT site_id, dteday, count(*) AS record_count, CAST(sum(cnt) AS BIGINT) AS total_cnt,
       count(*) FILTER (reported_at > dteday + INTERVAL 48 HOUR) AS late_count
FROM (SELECT DISTINCT * FROM hourly_rentals)
WHERE site_id IS NOT NULL AND dteday IS NOT NULL GROUP BY site_id, dteday
"""
