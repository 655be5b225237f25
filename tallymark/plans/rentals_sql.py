"""DuckDB SQL reference queries for the exact results of :mod:`tallymark.plans.rentals`."""

RENTAL_HOUR_MEANS = """
SELECT hr, count(*) AS row_count, count(cnt) AS value_count, avg(cnt) AS mean_cnt
FROM hourly_rentals GROUP BY hr
"""

TOP_HOURS = """
SELECT CAST(row_number() OVER (ORDER BY avg(cnt) DESC NULLS LAST, hr NULLS LAST)
            AS INTEGER) AS place,
       hr, avg(cnt) AS mean_cnt
FROM hourly_rentals GROUP BY hr QUALIFY place <= 5
"""

RENTAL_DAILY_TOTALS = """
SELECT dteday, count(*) AS row_count, CAST(sum(cnt) AS BIGINT) AS total_cnt
FROM hourly_rentals WHERE dteday IS NOT NULL GROUP BY dteday
"""

MEAN_DAILY_TOTAL = f"""
SELECT avg(total_cnt) AS mean_daily_total
FROM ({RENTAL_DAILY_TOTALS}) WHERE year(dteday) = 2012 AND month(dteday) = 1
"""

RENTAL_MONTHLY_SUMMARY = f"""
WITH months AS (
    SELECT CAST(date_trunc('month', dteday) AS DATE) AS month_start, count(*) AS day_count,
           avg(total_cnt) AS mean_daily_total,
           first(dteday ORDER BY total_cnt DESC, dteday) AS busiest_day,
           max(total_cnt) AS busiest_total
    FROM ({RENTAL_DAILY_TOTALS}) WHERE total_cnt IS NOT NULL GROUP BY 1
)
SELECT this.*, this.mean_daily_total - earlier.mean_daily_total AS yearly_change
FROM months this
LEFT JOIN months earlier ON earlier.month_start = this.month_start - INTERVAL 1 YEAR
"""

RENTAL_SITE_PEAK_HOURS = """
SELECT site_id, working_day,
       CAST(row_number() OVER (PARTITION BY site_id, working_day ORDER BY avg(cnt) DESC, hr)
            AS INTEGER) AS place,
       hr, avg(cnt) AS mean_cnt
FROM hourly_rentals
WHERE site_id IS NOT NULL AND working_day IS NOT NULL AND hr IS NOT NULL AND cnt IS NOT NULL
GROUP BY site_id, working_day, hr QUALIFY place <= 5
"""

RENTAL_SITE_TRENDS = """
WITH days AS (
    SELECT site_id, dteday, sum(cnt) AS total FROM hourly_rentals
    WHERE site_id IS NOT NULL AND dteday IS NOT NULL AND cnt IS NOT NULL GROUP BY ALL
)
SELECT site_id, count(*) AS day_count, avg(total) AS mean_daily_total,
       regr_slope(total, dteday - DATE '2012-01-01') AS slope
FROM days GROUP BY site_id HAVING count(*) > 1
"""
