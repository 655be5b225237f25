"""DuckDB SQL reference queries for the non-iterative jobs in :mod:`tallymark.plans.follows`."""

from tallymark.plans.inputs_sql import FOLLOWS_CTE

OUT_DEGREE_SUMMARY = f"""
WITH {FOLLOWS_CTE}
SELECT count(*) AS line_count, first(user_id ORDER BY out_degree DESC, user_id) AS max_user_id,
       max(out_degree) AS max_follows, avg(out_degree) AS mean_follows,
       count(*) FILTER (out_degree = 0) AS zero_count
FROM records WHERE user_id IS NOT NULL
"""

IN_DEGREE_SUMMARY = f"""
WITH {FOLLOWS_CTE}
SELECT count(*) AS user_count, first(user_id ORDER BY followers DESC, user_id) AS max_user_id,
       max(followers) AS max_followers, avg(followers) AS mean_followers,
       count(*) FILTER (followers = 0) AS zero_count
FROM degrees
"""

ADJACENCY_RECORDS = f"""
WITH {FOLLOWS_CTE} SELECT line_no, status, user_id, out_degree, follows FROM records
"""

FOLLOW_EDGES = f"WITH {FOLLOWS_CTE} SELECT src, dst FROM listed"

USER_DEGREES = f"WITH {FOLLOWS_CTE} SELECT * FROM degrees"

DEGREE_DISTRIBUTION = f"""
WITH {FOLLOWS_CTE}
SELECT direction, degree, count(*) AS user_count,
       CAST(sum(count(*)) OVER (PARTITION BY direction ORDER BY degree DESC)
            AS BIGINT) AS users_at_least
FROM (SELECT 'in' AS direction, followers AS degree FROM degrees
      UNION ALL SELECT 'out', follows FROM degrees)
GROUP BY direction, degree
"""

TOP_FOLLOWED_USERS = f"""
WITH {FOLLOWS_CTE}
SELECT CAST(row_number() OVER (ORDER BY count(src) DESC, user_id) AS INTEGER) AS place, user_id,
       count(src) AS followers, count(DISTINCT src) AS distinct_followers,
       count(src) / (SELECT nullif(count(*), 0) FROM listed) AS share
FROM users LEFT JOIN listed ON dst = user_id GROUP BY user_id QUALIFY place <= 10
"""

MUTUAL_FOLLOWS = f"""
WITH {FOLLOWS_CTE},
returned AS (SELECT src, dst FROM edges INTERSECT SELECT dst, src FROM edges),
tallies AS (
    SELECT user_id, (SELECT count(*) FROM edges WHERE src = user_id) AS follows,
           (SELECT count(*) FROM edges WHERE dst = user_id) AS followers,
           (SELECT count(*) FROM returned WHERE src = user_id) AS mutual
    FROM users
)
SELECT *, mutual / nullif(follows, 0) AS reciprocity FROM tallies
"""

FOLLOWER_LISTS = f"""
WITH {FOLLOWS_CTE},
placed AS (
    SELECT user_id, src,
           (row_number() OVER (PARTITION BY user_id ORDER BY src) - 1) // 1000 AS chunk
    FROM users LEFT JOIN (SELECT DISTINCT src, dst FROM listed) ON dst = user_id
)
SELECT user_id, CAST(chunk AS INTEGER) AS chunk_no,
       coalesce(list(src ORDER BY src) FILTER (src IS NOT NULL), []) AS followers
FROM placed GROUP BY user_id, chunk
"""

FOLLOW_TRIANGLES = f"""
WITH {FOLLOWS_CTE},
pairs AS (SELECT DISTINCT least(src, dst) AS a, greatest(src, dst) AS b FROM edges),
ends AS (SELECT unnest([a, b]) AS member FROM pairs),
corners AS (
    SELECT unnest([one.a, one.b, two.b]) AS member
    FROM pairs one JOIN pairs two ON two.a = one.b
    SEMI JOIN pairs three ON three.a = one.a AND three.b = two.b
),
tallies AS (
    SELECT user_id, (SELECT count(*) FROM ends WHERE member = user_id) AS neighbours,
           (SELECT count(*) FROM corners WHERE member = user_id) AS triangles
    FROM users
)
SELECT *, CASE WHEN neighbours < 2 THEN 0
               ELSE triangles / (neighbours * (neighbours - 1) / 2) END AS clustering
FROM tallies
"""

FOLLOW_SUGGESTIONS = f"""
WITH {FOLLOWS_CTE},
paths AS (
    SELECT one.src, two.dst, count(*) AS via_count
    FROM edges one JOIN edges two ON two.src = one.dst WHERE one.src <> two.dst GROUP BY ALL
)
SELECT src AS user_id,
       CAST(row_number() OVER (PARTITION BY src ORDER BY via_count DESC, dst) AS INTEGER) AS place,
       dst AS suggested_id, via_count
FROM paths ANTI JOIN edges USING (src, dst) QUALIFY place <= 5
"""

FOLLOW_GRAPH_GROWTH = """
WITH follows AS (
    SELECT follower_id AS src, followed_id AS dst, CAST(min(followed_at) AS DATE) AS made
    FROM follow_events WHERE follower_id <> followed_id AND followed_at IS NOT NULL GROUP BY ALL
),
graphs AS (
    SELECT * FROM (SELECT DISTINCT made AS follow_day FROM follows)
    JOIN follows ON made <= follow_day
),
sizes AS (
    SELECT follow_day, count(*) FILTER (made = follow_day) AS new_follows, count(*) AS follow_count,
           list_unique(list(src) || list(dst)) AS user_count,
           count(DISTINCT dst) AS followed, count(DISTINCT src) AS following,
           count(*) - count(DISTINCT (least(src, dst), greatest(src, dst))) AS mutual_pairs
    FROM graphs GROUP BY follow_day
),
leaders AS (
    SELECT follow_day, dst AS max_user_id, count(*) AS max_followers FROM graphs GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY follow_day ORDER BY max_followers DESC, dst) = 1
)
SELECT follow_day, new_follows, user_count, follow_count,
       follow_count / user_count AS mean_followers, max_user_id, max_followers,
       user_count - followed AS without_followers, user_count - following AS without_follows,
       mutual_pairs
FROM sizes JOIN leaders USING (follow_day)
"""
