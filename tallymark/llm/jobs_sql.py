"""DuckDB equivalents of the jobs in :mod:`tallymark.llm.jobs` that can be expressed in SQL."""

EMBEDDING_DUPLICATES = """
WITH RECURSIVE usable AS MATERIALIZED (
    SELECT vec_id, label, CAST(embedding AS DOUBLE[]) AS v FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
      AND len([x FOR x IN embedding IF x <> 0]) > 0
),
links AS MATERIALIZED (
    SELECT a.vec_id AS src, b.vec_id AS dst FROM usable a JOIN usable b USING (label)
    WHERE a.vec_id <> b.vec_id
      AND CASE WHEN len(a.v) = len(b.v) THEN list_cosine_similarity(a.v, b.v) END >= 0.98
),
reach(vec_id, other) AS (
    SELECT vec_id, vec_id FROM embeddings
    UNION SELECT vec_id, dst FROM reach JOIN links ON other = src
)
SELECT vec_id, (SELECT count(*) FROM links WHERE src = vec_id) AS n_links,
       min(other) AS component_id, vec_id = min(other) AS kept
FROM reach GROUP BY vec_id
"""

DOCUMENT_SECRETS = r"""
WITH rules(place, kind, pattern, value_group, min_length, tail) AS (VALUES
    (1, 'assign', '([Pp][Aa][Ss][Ss][Ww](?:[Oo][Rr])?[Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]'
                  || '|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["'']? *[:=] *["'']?'
                  || '([A-Za-z0-9+/_.=-]+)', 2, 6, 0),
    (2, 'access', 'AKIA[A-Z0-9]+', 0, 20, 0),
    (3, 'hex', '[0-9a-f]+', 0, 24, 0),
    (4, 'opaque', '[\w+/-]{20,}', 0, 20, 0),
    (4, 'url', '://[\w.~%+-]*:([\w.~%+=!$&*-]+)@', 1, 6, 1)
),
matches AS (
    SELECT doc_id, source, place, kind, min_length, tail, unnest(found) AS whole,
           unnest(regexp_extract_all(text, pattern, value_group)) AS secret,
           unnest(regexp_split_to_array(text, pattern)[:len(found)]) AS gap,
           generate_subscripts(found, 1) AS number
    FROM (
        SELECT doc_id, source, text, rules.*, regexp_extract_all(text, rules.pattern) AS found
        FROM documents, rules
    )
),
candidates AS (
    SELECT *, sum(length(gap) + length(whole))
                  OVER (PARTITION BY doc_id, kind ORDER BY number) - tail AS stop
    FROM matches
    QUALIFY length(secret) >= min_length AND (kind <> 'opaque' OR (
        secret ~ '.*[0-9].*' AND secret ~ '.*[a-z].*' AND secret ~ '.*[A-Z].*'))
),
verdicts AS (
    SELECT secret, CASE
        WHEN count(DISTINCT [source]) >= 3
          OR count(DISTINCT [source]) > 1 AND count(DISTINCT doc_id) >= 10 THEN 'copied'
        WHEN list_unique(string_split(secret, '')) >= 6
         AND (secret LIKE 'AKIA%' OR secret ~ '.*[0-9].*' AND secret ~ '.*[A-Za-z].*')
         AND NOT regexp_matches(
             secret, '(?i)example|sample|dummy|changeme|placeholder|your|xxxx|12345678')
        THEN 'owned'
        END AS verdict
    FROM candidates GROUP BY secret
),
findings AS (
    SELECT doc_id, place, kind, stop - length(secret) AS start, stop, verdict,
           stop + tail - length(whole) AS match_start
    FROM candidates JOIN verdicts USING (secret) WHERE kind <> 'opaque' OR verdict = 'owned'
),
lists AS (
    SELECT doc_id, string_agg(span, ',' ORDER BY start, place) FILTER (place < 4) AS base,
           string_agg(span, ',' ORDER BY start, place, span) AS spans
    FROM (
        SELECT doc_id, match_start AS start, place, concat_ws(':', kind, match_start, stop) AS span
        FROM findings WHERE place < 4
        UNION SELECT doc_id, start, 4, concat_ws(':', 'owned', start, stop)
        FROM findings WHERE verdict = 'owned'
    ) GROUP BY doc_id
)
SELECT doc_id, count(*) FILTER (kind = 'assign') AS n_assign,
       count(*) FILTER (kind = 'access') AS n_access, count(*) FILTER (kind = 'hex') AS n_hex,
       sha256(coalesce(any_value(base), '')) AS base_sha256,
       coalesce(any_value(spans), '') AS spans,
       count(*) FILTER (verdict = 'owned') AS n_owned,
       count(*) FILTER (verdict = 'copied') AS n_copied
FROM (SELECT doc_id FROM documents) LEFT JOIN findings USING (doc_id) LEFT JOIN lists USING (doc_id)
GROUP BY doc_id
"""

PHRASE_COLLOCATIONS = r"""
WITH pieces AS (
    SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words
    FROM (
        SELECT coalesce(lang, 'und') AS lang, unnest(regexp_split_to_array(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[.,;:!?\x0A-\x0D]')) AS piece
        FROM documents
    )
),
frequent AS MATERIALIZED (
    SELECT lang, phrase, count(*) AS f, string_split(phrase, ' ') AS words
    FROM (
        SELECT lang, unnest([array_to_string(words[i:i + k - 1], ' ')
                             FOR i IN range(1, len(words) - k + 2)]) AS phrase
        FROM pieces, range(1, 5) lengths(k)
    )
    GROUP BY lang, phrase HAVING f >= 30
),
weakest AS (
    SELECT c.lang, c.phrase, c.f AS a, head.f AS l, tail.f AS r,
           2000000 * c.f // (head.f + tail.f) AS score
    FROM (SELECT *, unnest(range(1, len(words))) AS k FROM frequent) c
    JOIN frequent head ON head.lang = c.lang AND head.words = c.words[:k]
    JOIN frequent tail ON tail.lang = c.lang AND tail.words = c.words[k + 1:]
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.phrase ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM weakest
JOIN (SELECT lang, CAST(sum(len(words)) AS BIGINT) AS n FROM pieces GROUP BY lang) USING (lang)
WHERE NOT EXISTS (
    SELECT 1 FROM frequent longer
    WHERE longer.lang = weakest.lang AND longer.phrase <> weakest.phrase
      AND contains(' ' || longer.phrase || ' ', ' ' || weakest.phrase || ' ')
      AND 100 * longer.f >= 80 * a
)
QUALIFY rank <= 2000
"""

REPEATED_PASSAGES = """
WITH places AS MATERIALIZED (
    SELECT doc_id, unnest(range(size)) AS place,
           unnest([digits[2 * i + 1:2 * i + 100] FOR i IN range(size)]) AS ahead
    FROM (SELECT doc_id, strlen(text) AS size, encode(hex(encode(text))) AS digits FROM documents)
),
starts AS (
    SELECT *,
           octet_length(ahead) = 100 AND doc_id > min(doc_id) OVER (PARTITION BY ahead) AS is_lost
    FROM places
),
covered AS (
    SELECT *, bool_or(is_lost) OVER (own ROWS 49 PRECEDING) AS is_removed,
           bool_or(is_lost) OVER (own ROWS BETWEEN 50 PRECEDING AND 1 PRECEDING) AS follows_removed
    FROM starts WINDOW own AS (PARTITION BY doc_id ORDER BY place)
)
SELECT doc_id, count(place) AS n_bytes, count(*) FILTER (is_removed) AS n_removed,
       count(*) FILTER (is_removed AND follows_removed IS NOT TRUE) AS n_spans,
       sha256(unhex(coalesce(
           string_agg(decode(ahead[1:2]), '' ORDER BY place) FILTER (NOT is_removed), ''
       ))) AS kept_sha256
FROM (SELECT doc_id FROM documents) LEFT JOIN covered USING (doc_id) GROUP BY doc_id
"""
