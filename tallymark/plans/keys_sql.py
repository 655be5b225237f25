"""DuckDB SQL reference queries for :mod:`tallymark.plans.keys`."""

from tallymark.plans.inputs_sql import KEYS_CTE, MURMUR3_CTE

HASH_KEYS = f"""
WITH {KEYS_CTE}, seeded AS (SELECT *, 0 AS seed FROM keys), {MURMUR3_CTE}
SELECT line_no, key AS key_text, h AS hash_value, printf('0x%08x', h) AS hash_hex FROM hashed
"""

HASH_BUCKET_HISTOGRAM = f"""
WITH {KEYS_CTE}, seeded AS (SELECT *, {0xEE418B6C} AS seed FROM keys), {MURMUR3_CTE}
SELECT range AS hash_value, count(h) AS frequency
FROM range(128) LEFT JOIN hashed ON h % 128 = range GROUP BY range
"""

HASH_COLLISIONS_BY_WIDTH = f"""
WITH {KEYS_CTE}, seeded AS (SELECT DISTINCT key, {0xEE418B6C} AS seed FROM keys), {MURMUR3_CTE},
widths AS (SELECT unnest([8, 16, 24, 32]) AS bits),
loads AS (
    SELECT bits, count(h) AS c FROM widths LEFT JOIN hashed ON true
    GROUP BY bits, h % (CAST(1 AS BIGINT) << bits)
)
SELECT bits, CAST(sum(c) AS BIGINT) AS key_count, count(*) FILTER (c > 0) AS used_buckets,
       max(c) AS max_load, CAST(sum(c * (c - 1) // 2) AS DECIMAL(38, 0)) AS colliding_pairs,
       sum(c) * greatest(sum(c) - 1, 0) / 2 / pow(2, bits) AS expected_pairs
FROM loads GROUP BY bits
"""

HASH_SEED_COMPARISON = f"""
WITH {KEYS_CTE},
seeds AS (SELECT unnest({[0, 0x9747B28C, 0xC40376F3, 0xEE418B6C]}) AS seed),
seeded AS (SELECT DISTINCT key, seed FROM keys, seeds),
{MURMUR3_CTE},
sizes AS (SELECT CAST(unnest([16, 128, 1024, 32768]) AS BIGINT) AS m),
buckets AS (SELECT printf('0x%08x', seed) AS seed, m, unnest(range(m)) AS bucket FROM seeds, sizes),
loads AS (
    SELECT seed, m, count(h) AS c, (SELECT nullif(count(DISTINCT key), 0) FROM keys) / m AS even
    FROM buckets LEFT JOIN (SELECT *, h % m AS bucket FROM hashed, sizes) USING (seed, m, bucket)
    GROUP BY seed, m, bucket
)
SELECT seed, m, count(*) FILTER (c = 0) AS empty_buckets, max(c) AS max_load,
       sum((c - even) * (c - even) / even) AS chi_square
FROM loads GROUP BY seed, m
"""

HLL_COORDINATES = f"""
WITH {KEYS_CTE}, seeded AS (SELECT *, unnest({[0, 0x9747B28C]}) AS seed FROM keys), {MURMUR3_CTE}
SELECT line_no, seed, h % 128 AS j, CAST(instr(lpad(bin(h), 32, '0'), '1') AS INTEGER) AS r,
       CAST(instr(lpad(bin(h // 128), 25, '0'), '1') AS INTEGER) AS r_sketch
FROM hashed
"""
