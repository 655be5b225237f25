"""DuckDB SQL reference queries for :mod:`tallymark.plans.planets`."""

from tallymark.plans.inputs_sql import PLANETS_CTE

PLANET_RECORDS = f"""
WITH {PLANETS_CTE}
SELECT line_no, status, constellation, star, planet, star_system, planets.mineral_value
FROM planet_status LEFT JOIN planets USING (line_no)
"""

CONSTELLATION_ROLLUP = f"""
WITH {PLANETS_CTE}
SELECT CASE grouping(constellation, star) WHEN 0 THEN 'star' WHEN 1 THEN 'constellation'
            ELSE 'all' END AS grain,
       constellation, star, count(*) AS planet_count,
       CAST(sum(mineral_value) AS BIGINT) AS total_value, max(mineral_value) AS max_value
FROM planets GROUP BY ROLLUP (constellation, star) HAVING count(*) > 0
"""

TOP_SYSTEMS_PER_CONSTELLATION = f"""
WITH {PLANETS_CTE}
SELECT constellation,
       CAST(row_number() OVER (PARTITION BY constellation
                               ORDER BY sum(mineral_value) DESC, star_system DESC)
            AS INTEGER) AS place,
       star_system, CAST(sum(mineral_value) AS BIGINT) AS total_value
FROM planets GROUP BY constellation, star_system QUALIFY place <= 3
"""
