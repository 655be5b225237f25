"""DuckDB SQL common table expressions (CTEs) that parse each input table."""

# Body of a regex character class: Unicode White_Space and the separators U+001C to U+001F.
WHITESPACE_CHARS = r"\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"
_INTEGER_PATTERN = f"^[{WHITESPACE_CHARS}]*([+-]?[0-9]+)[{WHITESPACE_CHARS}]*$"
_DECIMAL_PATTERN = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
_DATE_PATTERN = " *([0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{8}) *"

TOKENS_CTE = f"""
texts AS (
    SELECT file_path, dataset, CAST(modified_at AS DATE) AS file_day, coalesce(body, '') AS body
    FROM corpus_files WHERE suffix(file_path, '.txt')
),
tokens AS (
    SELECT file_path, dataset, file_day,
           unnest(regexp_extract_all(body, '[^{WHITESPACE_CHARS}]+')) AS word
    FROM texts
),
counts AS (SELECT word, count(*) AS n FROM tokens GROUP BY ALL),
dataset_counts AS (SELECT dataset, word, count(*) AS n FROM tokens GROUP BY ALL)
"""

KEYS_CTE = "keys AS (SELECT line_no, rtrim(key_text, chr(13) || chr(10)) AS key FROM key_lines)"

FOLLOWS_CTE = f"""
halves AS (
    SELECT line_no, contains(raw_line, ':') AS has_colon,
           CASE WHEN has_colon THEN
               TRY_CAST(regexp_extract(split_part(raw_line, ':', 1), '{_INTEGER_PATTERN}', 1) AS BIGINT)
           END AS user_id,
           substr(raw_line, instr(raw_line, ':') + 1) AS listing
    FROM follow_lines WHERE regexp_matches(raw_line, '[^{WHITESPACE_CHARS}]')
),
listings AS (
    SELECT *, [TRY_CAST(regexp_extract(token, '{_INTEGER_PATTERN}', 1) AS BIGINT)
               FOR token IN regexp_extract_all(listing, '[^,{WHITESPACE_CHARS}]+')] AS ids
    FROM halves
),
records AS (
    SELECT line_no, user_id, listing,
           CASE WHEN NOT has_colon THEN 'no_colon'
                WHEN user_id IS NULL THEN 'bad_owner'
                WHEN list_count(ids) < len(ids) THEN 'bad_target'
                ELSE 'ok' END AS status,
           CASE WHEN user_id IS NOT NULL THEN len(ids) END AS out_degree,
           CASE WHEN status = 'ok' THEN ids END AS follows
    FROM listings
),
listed AS (SELECT user_id AS src, unnest(follows) AS dst FROM records),
edges AS (SELECT DISTINCT src, dst FROM listed WHERE src <> dst),
users AS (SELECT user_id FROM records WHERE status = 'ok' UNION SELECT dst FROM listed),
degrees AS (
    SELECT user_id, coalesce(followers, 0) AS followers,
           CAST(coalesce(follows, 0) AS BIGINT) AS follows, coalesce(line_count, 0) AS line_count
    FROM users
    LEFT JOIN (SELECT dst AS user_id, count(*) AS followers FROM listed GROUP BY 1) USING (user_id)
    LEFT JOIN (SELECT user_id, sum(out_degree) AS follows, count(*) AS line_count
               FROM records WHERE status = 'ok' GROUP BY 1) USING (user_id)
)
"""

PLANETS_CTE = f"""
planet_fields AS (
    SELECT line_no, raw_line,
           [CASE WHEN prefix(field, '"') THEN
                replace(regexp_extract(field, '^"((?:[^"]|"")*)', 1), '""', '"')
                || regexp_replace(field, '^"(?:[^"]|"")*"?', '')
            ELSE field END
            FOR field IN regexp_extract_all(',' || raw_line, ',((?:"(?:[^"]|"")*)?[^,]*)', 1)] AS f
    FROM planet_lines
),
planet_status AS (
    SELECT line_no, f, TRY_CAST(regexp_extract(f[6], '{_INTEGER_PATTERN}', 1) AS BIGINT) AS mineral_value,
           CASE WHEN prefix(raw_line, 'Constellation,Star,Planet') THEN 'header'
                WHEN len(f) < 6 THEN 'short'
                WHEN mineral_value IS NULL THEN 'bad_value'
                ELSE 'ok' END AS status
    FROM planet_fields
),
planets AS (
    SELECT line_no, f[1] AS constellation, f[2] AS star, f[3] AS planet,
           CASE WHEN f[2] = 'Prime' THEN f[1] ELSE f[2] || ' ' || f[1] END AS star_system,
           mineral_value
    FROM planet_status WHERE status = 'ok'
)
"""

READINGS_CTE = f"""
typed AS (
    SELECT station, station_name, loaded_at,
           CASE WHEN regexp_full_match(obs_date, '{_DATE_PATTERN}')
                 AND NOT regexp_matches(obs_date, '^ *0000')
                THEN TRY_CAST(regexp_replace(trim(obs_date), '^(....)-?(..)-?(..)$', '\\1-\\2-\\3')
                              AS DATE) END AS obs_date,
           CASE WHEN regexp_full_match(tmax, '{_DECIMAL_PATTERN}')
                THEN TRY_CAST(tmax AS DOUBLE) END AS tmax,
           CASE WHEN regexp_full_match(tmin, '{_DECIMAL_PATTERN}')
                THEN TRY_CAST(tmin AS DOUBLE) END AS tmin
    FROM station_readings
),
checked AS (
    SELECT *, CASE WHEN coalesce(station, '') = '' OR coalesce(station_name, '') = ''
                       THEN 'missing_identity'
                   WHEN obs_date IS NULL THEN 'bad_date'
                   WHEN NOT coalesce(isfinite(tmax) AND isfinite(tmin), false)
                       THEN 'bad_temperature'
              END AS reason
    FROM typed
),
observations AS (
    SELECT station, station_name, obs_date, CAST(year(obs_date) AS INTEGER) AS obs_year,
           CAST(obs_date - DATE '2000-01-01' + 2451545 AS INTEGER) AS jdn, (tmin + tmax) / 2 AS tavg
    FROM checked WHERE reason IS NULL
)
"""

# Standard MurmurHash3. Reads a text `key` and a `seed` from `seeded`; outputs `h` in `hashed`.
MURMUR3_CTE = f"""
key_blocks AS (
    SELECT key, strlen(key) AS size,
           [CAST('0x0' || b[7:8] || b[5:6] || b[3:4] || b[1:2] AS UBIGINT) * {0xCC9E2D51} % {2**32}
            FOR b IN regexp_extract_all(hex(encode(key)) || '00000000', '.{{8}}')] AS once,
           [((k << 15 | (k >> 17)) % {2**32}) * {0x1B873593} % {2**32} FOR k IN once] AS blocks
    FROM (SELECT DISTINCT key FROM seeded)
),
absorbed AS (
    SELECT seeded.*, xor(xor(list_reduce(
               blocks[:-2],
               lambda s, k: (((xor(s, k) << 13 | (xor(s, k) >> 19)) % {2**32}) * 5 + {0xE6546B64})
                            % {2**32},
               CAST(seed AS UBIGINT)), blocks[-1]), CAST(size AS UBIGINT)) AS h
    FROM seeded JOIN key_blocks USING (key)
),
mixed_once AS (SELECT * REPLACE (xor(h, h >> 16) * {0x85EBCA6B} % {2**32} AS h) FROM absorbed),
mixed_twice AS (SELECT * REPLACE (xor(h, h >> 13) * {0xC2B2AE35} % {2**32} AS h) FROM mixed_once),
hashed AS (
    SELECT * REPLACE (CAST(xor(h, h >> 16) AS BIGINT) AS h, printf('0x%08x', seed) AS seed)
    FROM mixed_twice
)
"""
