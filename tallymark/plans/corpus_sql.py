"""DuckDB SQL reference queries for the exact results of :mod:`tallymark.plans.corpus`."""

from tallymark.plans.inputs_sql import TOKENS_CTE

WORD_COUNTS = f"WITH {TOKENS_CTE} SELECT word, n FROM counts"

TOP_WORDS = f"""
WITH {TOKENS_CTE}
SELECT CAST(row_number() OVER (ORDER BY n DESC, word) AS INTEGER) AS place, word, n
FROM counts QUALIFY place <= 10
"""

WORD_CHECKSUM = f"""
WITH {TOKENS_CTE} SELECT CAST(coalesce(sum(length(word)), 0) AS BIGINT) AS checksum FROM tokens
"""

WORD_COUNTS_PER_FILE = f"""
WITH {TOKENS_CTE} SELECT file_path, word, count(*) AS n FROM tokens GROUP BY ALL
"""

MERGE_WORD_COUNTS = f"""
WITH {TOKENS_CTE}
SELECT word, count(*) AS n, count(DISTINCT dataset) AS source_count FROM tokens GROUP BY ALL
"""

DATASET_WORD_SUMMARY = f"""
WITH {TOKENS_CTE},
held AS (SELECT *, count(*) OVER (PARTITION BY word) AS holders FROM dataset_counts),
files AS (SELECT dataset, count(*) AS file_count FROM texts GROUP BY ALL)
SELECT dataset, file_count, CAST(coalesce(sum(n), 0) AS BIGINT) AS word_count,
       count(word) AS distinct_words, count(*) FILTER (n = 1) AS once_words,
       count(*) FILTER (holders = 1) AS own_words,
       CAST(coalesce(sum(n * length(word)), 0) AS BIGINT) AS checksum
FROM files LEFT JOIN held USING (dataset) GROUP BY ALL
"""

TOP_WORDS_PER_DATASET = f"""
WITH {TOKENS_CTE}
SELECT dataset,
       CAST(row_number() OVER (PARTITION BY dataset ORDER BY n DESC, word) AS INTEGER) AS place,
       word, n, n / sum(n) OVER (PARTITION BY dataset) AS share
FROM dataset_counts QUALIFY place <= 10
"""

WORD_RANK_COVERAGE = f"""
WITH {TOKENS_CTE}
SELECT word, n, row_number() OVER ranking AS place,
       CAST(sum(n) OVER ranking AS BIGINT) AS cumulative_n,
       sum(n) OVER ranking / sum(n) OVER () AS coverage
FROM counts WINDOW ranking AS (ORDER BY n DESC, word)
"""

WORD_FILE_SPREAD = f"""
WITH {TOKENS_CTE},
uses AS (SELECT word, file_path, count(*) AS times FROM tokens GROUP BY ALL)
SELECT word, CAST(sum(times) AS BIGINT) AS n, count(*) AS file_count,
       first(file_path ORDER BY times DESC, file_path) AS top_file, max(times) AS top_file_n
FROM uses GROUP BY word
"""

VOCABULARY_GROWTH = f"""
WITH {TOKENS_CTE},
debuts AS (SELECT word, min(file_day) AS debut FROM tokens GROUP BY word)
SELECT file_day, count(*) AS file_count,
       (SELECT count(*) FROM debuts WHERE debut = file_day) AS new_words,
       (SELECT count(*) FROM debuts WHERE debut <= file_day) AS total_words
FROM texts GROUP BY file_day
"""

WORD_ZIPF_FIT = f"""
WITH {TOKENS_CTE},
points AS (
    SELECT dataset, ln(n) AS y, ln(row_number() OVER (PARTITION BY dataset ORDER BY n DESC)) AS x
    FROM dataset_counts
)
SELECT dataset, count(*) AS distinct_words, regr_intercept(y, x) AS intercept,
       -regr_slope(y, x) AS exponent, CASE WHEN min(y) < max(y) THEN regr_r2(y, x) END AS r_squared
FROM points GROUP BY dataset HAVING count(*) > 1
"""
