"""DuckDB reference SQL for the queries in ``graph`` that have exact expected results."""

from segue.queries.shared_sql import (
    MODEL_CTE,
    interactions,
    neighbors,
    similarities_cte,
)

_CLUSTERS_CTE = f"""{MODEL_CTE},
    links AS (
        SELECT a.song_id, a.neighbor_id FROM neighbors a
        JOIN neighbors b ON a.song_id = b.neighbor_id AND a.neighbor_id = b.song_id
        WHERE a.similarity > 0
    ),
    connected(song_id, origin) AS (
        SELECT song_id, song_id FROM songs
        UNION
        SELECT neighbor_id, origin FROM connected JOIN links USING (song_id)
        WHERE origin < neighbor_id
    ),
    clusters AS (SELECT song_id, min(origin) AS cluster_id FROM connected GROUP BY song_id)"""

TASTE_CLUSTERS = f"""
    WITH RECURSIVE {_CLUSTERS_CTE}
    SELECT song_id, cluster_id, count(*) OVER members AS cluster_size,
           (sum(plays) OVER members)::BIGINT AS cluster_plays
    FROM clusters JOIN songs USING (song_id)
    WINDOW members AS (PARTITION BY cluster_id)"""

BRIDGE_SONGS = f"""
    WITH RECURSIVE {_CLUSTERS_CTE},
    homes AS (
        SELECT user_id, cluster_id AS home FROM inter JOIN clusters USING (song_id)
        GROUP BY user_id, cluster_id
        QUALIFY row_number() OVER (
            PARTITION BY user_id ORDER BY sum(play_count) DESC, cluster_id
        ) = 1
    )
    SELECT song_id, cluster_id, listeners, sum(n)::BIGINT AS visitors, count(*) AS visitor_clusters,
           first(home ORDER BY n DESC, home) AS top_visitor_cluster
    FROM (
        SELECT song_id, cluster_id, home, count(*) AS n
        FROM inter JOIN clusters USING (song_id) JOIN homes USING (user_id)
        WHERE home <> cluster_id GROUP BY song_id, cluster_id, home
    ) JOIN songs USING (song_id)
    GROUP BY song_id, cluster_id, listeners"""

SONG_IN_DEGREES = f"""
    WITH {MODEL_CTE}
    SELECT s.song_id, count(n.song_id) AS in_degree
    FROM songs s LEFT JOIN neighbors n ON n.neighbor_id = s.song_id AND similarity > 0
    GROUP BY s.song_id"""

COLD_START_REACHABILITY = f"""
    WITH RECURSIVE {interactions()}, {neighbors(10)},
    reached(song_id, hops, start_song_id) USING KEY (song_id) AS (
        SELECT song_id, 0::BIGINT, song_id FROM songs WHERE place <= 5
        UNION ALL
        SELECT neighbor_id, min(hops) + 1, min(start_song_id)
        FROM reached JOIN neighbors USING (song_id)
        WHERE similarity > 0 AND neighbor_id NOT IN (SELECT song_id FROM recurring.reached)
        GROUP BY neighbor_id
    )
    SELECT song_id, hops, start_song_id FROM songs LEFT JOIN reached USING (song_id)"""

CO_LISTENING_RULES = f"""
    WITH {interactions()}, {similarities_cte()},
    holders AS MATERIALIZED (
        SELECT a.user_id, a.song_id AS song_a, b.song_id AS song_b, co_listeners
        FROM inter a JOIN inter b ON a.user_id = b.user_id AND a.song_id < b.song_id
        JOIN sims s ON s.song_id = a.song_id AND s.neighbor_id = b.song_id
        WHERE co_listeners >= 20
    )
    SELECT song_a, song_b, song_id AS song_c, count(*) AS support_users,
           count(*) / co_listeners AS confidence,
           confidence / (listeners / (SELECT count(DISTINCT user_id) FROM inter)) AS lift
    FROM holders JOIN inter USING (user_id) JOIN songs USING (song_id)
    WHERE song_id NOT IN (song_a, song_b)
    GROUP BY song_a, song_b, song_id, co_listeners, listeners
    HAVING support_users >= 20 AND confidence >= 0.5"""

DOMINANT_LISTENERS = f"""
    WITH {MODEL_CTE},
    links AS (SELECT * FROM neighbors WHERE similarity > 0),
    parts AS (
        SELECT a.user_id, a.play_count::HUGEINT * b.play_count AS product,
               sum(product) OVER (PARTITION BY l.song_id, l.neighbor_id) AS dot
        FROM links l JOIN inter a ON a.song_id = l.song_id
        JOIN inter b ON b.song_id = l.neighbor_id AND b.user_id = a.user_id
    )
    SELECT user_id, songs, count(dot) AS links,
           count(*) FILTER (2 * product > dot) AS dominated_links,
           count(*) FILTER (product = dot) AS sole_links,
           coalesce(sum(product / dot) / (SELECT count(*) FROM links), 0) AS influence
    FROM (SELECT user_id, count(*) AS songs FROM inter GROUP BY user_id)
    LEFT JOIN parts USING (user_id) GROUP BY user_id, songs"""
