"""DuckDB SQL equivalents of the plans in :mod:`tallymark.plans.sketches`."""

from tallymark.plans.inputs_sql import MURMUR3_CTE, TOKENS_CTE

# Builds `registers` and `estimates` from a `seeded` CTE with `dataset`, `key`, `seed` and `sizes`.
SKETCHES_CTE = f"""
{MURMUR3_CTE},
registers AS (
    SELECT dataset, seed, m, h % m AS j,
           CAST(max(CASE WHEN h // m = 0 THEN 0
                         ELSE 32 - log2(m) - length(bin(h // m)) + 1 END) AS INTEGER) AS r
    FROM (SELECT *, CAST(unnest(sizes) AS BIGINT) AS m FROM hashed) GROUP BY dataset, seed, m, j
),
raw_estimates AS (
    SELECT dataset, seed, m, m - count(*) FILTER (r > 0) AS zero_registers,
           CASE m WHEN 16 THEN 0.673e0 WHEN 32 THEN 0.697e0 WHEN 64 THEN 0.709e0
                  ELSE 0.7213e0 / (1 + 1.079e0 / m) END
           * m * m / (sum(pow(2, -r)) + m - count(*)) AS raw_estimate
    FROM registers GROUP BY dataset, seed, m
),
estimates AS (
    SELECT *, CASE WHEN raw_estimate <= 2.5 * m AND zero_registers > 0 THEN 'small'
                   WHEN raw_estimate > pow(2, 32) / 30 THEN 'large' ELSE 'none' END AS correction,
           CASE WHEN correction = 'small' THEN m * ln(m / zero_registers)
                WHEN correction = 'none' THEN raw_estimate
                WHEN raw_estimate < pow(2, 32) THEN -pow(2, 32) * ln(1 - raw_estimate / pow(2, 32))
           END AS estimate
    FROM raw_estimates
)
"""

CORPUS_SKETCH_CTE = f"""
{TOKENS_CTE},
seeded AS (SELECT 'all' AS dataset, word AS key, {0x9747B28C} AS seed, [1024] AS sizes FROM counts),
{SKETCHES_CTE}
"""

_GRID_COLUMNS = f"unnest({[0x9747B28C, 0xC40376F3]}) AS seed, [16, 256, 32768] AS sizes"

_SWEEP_CTE = f"""
{TOKENS_CTE},
seeds AS (
    SELECT CAST(range AS INTEGER) AS seed_index, {0x9747B28C} + range AS number FROM range(1000)
),
seeded AS (
    SELECT 'all' AS dataset, word AS key, unnest(range(1000)) + {0x9747B28C} AS seed,
           [1024] AS sizes
    FROM counts
),
{SKETCHES_CTE},
sweep AS (
    SELECT seed_index, printf('0x%08x', number) AS seed, round(coalesce(estimate, 0), 1) AS estimate
    FROM seeds LEFT JOIN estimates ON estimates.seed = printf('0x%08x', number)
)
"""

HLL_REGISTERS = (
    f"WITH {CORPUS_SKETCH_CTE} SELECT seed, m, j, r FROM registers WHERE r > 0"
)

HLL_MERGE = f"""
WITH {TOKENS_CTE}, seeded AS (SELECT 'all' AS dataset, word AS key, {_GRID_COLUMNS} FROM counts), {SKETCHES_CTE}
SELECT seed, m, j, r FROM registers WHERE r > 0
"""

HLL_ESTIMATE = f"""
WITH {TOKENS_CTE},
seeded AS (
    SELECT dataset, word AS key, 0 AS seed, [16, 32, 64, 1024, 32768] AS sizes FROM dataset_counts
),
{SKETCHES_CTE}
SELECT dataset, m, zero_registers, raw_estimate, correction, estimate FROM estimates
"""

HLL_ACCURACY_GRID = f"""
WITH {TOKENS_CTE}, seeded AS (SELECT dataset, word AS key, {_GRID_COLUMNS} FROM dataset_counts), {SKETCHES_CTE}
SELECT dataset, seed, m, true_n, round(estimate, 1) AS estimate
FROM estimates
JOIN (SELECT dataset, count(*) AS true_n FROM dataset_counts GROUP BY 1) USING (dataset)
"""

HLL_SEED_SWEEP = f"WITH {_SWEEP_CTE} SELECT * FROM sweep"

HLL_ESTIMATE_HISTOGRAM = f"""
WITH {_SWEEP_CTE},
tenths AS (SELECT CAST(round(estimate * 10) AS BIGINT) AS e FROM sweep),
extent AS (SELECT min(e) AS lo, max(e) - min(e) AS span FROM tenths),
bins AS (SELECT CAST(unnest(range(if(span > 0, 40, 1))) AS INTEGER) AS bin, lo, span FROM extent)
SELECT bin, (lo + bin * span / 40) / 10 AS bin_low, (lo + (bin + 1) * span / 40) / 10 AS bin_high,
       (SELECT count(*) FROM tenths WHERE least(40 * (e - lo) // greatest(span, 1), 39) = bin)
           AS frequency
FROM bins
"""

HLL_ERROR_REPORT = f"""
WITH {_SWEEP_CTE},
errors AS (
    SELECT estimate, true_n, sigma,
           [CAST(estimate BETWEEN true_n * (1 - k * sigma) AND true_n * (1 + k * sigma) AS DOUBLE)
            FOR k IN [1, 2, 3]] AS inside
    FROM sweep, (SELECT count(*) AS true_n, 1.04e0 / sqrt(1024) AS sigma FROM counts)
)
SELECT true_n, count(*) AS estimate_count, avg(estimate) AS mean_estimate,
       stddev_pop(estimate) AS stddev_estimate, sigma,
       avg(inside[1]) AS within_1, avg(inside[2]) AS within_2, avg(inside[3]) AS within_3
FROM errors GROUP BY true_n, sigma
"""
