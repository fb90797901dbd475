"""DuckDB reference SQL for the expected results of the queries in ``recommendations``."""

from segue.queries.shared_sql import (
    LISTS_CTE,
    MODEL_CTE,
    PLAY_WEIGHT,
    answers_cte,
    interactions,
    lists,
    neighbors,
    similarities_cte,
)

ITEM_COSINE_SIMILARITY = f"""
    WITH {interactions()}, {similarities_cte()}
    SELECT song_id AS song_a, neighbor_id AS song_b, co_listeners, dot::BIGINT AS dot_product,
           similarity
    FROM sims WHERE song_id < neighbor_id"""

FIT_AND_SAVE_MODEL = f"WITH {MODEL_CTE} SELECT * FROM neighbors"

CANDIDATE_SCORES = f"""
    WITH {MODEL_CTE}
    SELECT * FROM (
        SELECT user_id, neighbor_id AS song_id, count(*) AS sources,
               sum(similarity) AS simple_score,
               sum(similarity * ln(1 + play_count)) AS weighted_score
        FROM inter JOIN neighbors USING (song_id) GROUP BY user_id, neighbor_id
    ) ANTI JOIN inter USING (user_id, song_id)"""

RECOMMEND_ALL_USERS = f"WITH {LISTS_CTE} SELECT * FROM lists"

RECOMMEND_WEIGHTED = f"""
    WITH {interactions()}, {neighbors(6)}, {lists(weight=PLAY_WEIGHT)} SELECT * FROM lists"""

POPULARITY_FALLBACK_LISTS = f"""
    WITH {interactions()}, {neighbors(0)},
    everyone AS (SELECT user_id FROM inter UNION SELECT user_id FROM rec_requests),
    {lists(users="everyone")}
    SELECT * FROM lists"""

SAMPLE_RECOMMENDATIONS = f"""
    WITH {LISTS_CTE}
    SELECT rank, song_id, score, origin, user_id FROM lists
    WHERE user_id IN (SELECT DISTINCT user_id FROM inter ORDER BY user_id LIMIT 5)"""

ANSWER_REQUESTS = f"WITH {answers_cte()} SELECT * FROM answers"

REQUEST_SERVING_REPORT = f"""
    WITH {answers_cte()},
    served AS (
        SELECT requested_at::DATE AS requested_on, outcome = 'answered' AS accepted, k,
               max(origin) AS origin, count(song_id) AS size, list(song_id) AS song_ids
        FROM requests LEFT JOIN answers USING (request_id)
        GROUP BY request_id, requested_at, outcome, k
    )
    SELECT requested_on, count(*) AS requests, count(*) FILTER (NOT accepted) AS rejected,
           count(*) FILTER (origin = 'personalizado') AS personalized,
           count(*) FILTER (origin = 'popularidade_sem_candidatos') AS no_candidates,
           count(*) FILTER (origin = 'popularidade_usuario_desconhecido') AS unknown_user,
           count(*) FILTER (accepted AND size = 0) AS empty_lists,
           count(*) FILTER (accepted AND size < k) AS short_lists,
           list_unique(flatten(list(song_ids)))::BIGINT AS songs_shown
    FROM served GROUP BY requested_on"""

RECOMMEND_FROM_SAVED_MODEL = f"""
    WITH {MODEL_CTE}, {interactions("_new", table="play_backfill")},
    heard AS (
        SELECT user_id, song_id FROM inter SEMI JOIN inter_new USING (user_id)
        UNION
        SELECT user_id, song_id FROM inter_new SEMI JOIN songs USING (song_id)
    ),
    {lists(history="heard", users="inter_new")}
    SELECT * FROM lists"""

EXPLAIN_RECOMMENDATIONS = f"""
    WITH {LISTS_CTE}
    SELECT l.user_id, rank, l.song_id, score, count(*) OVER entry AS sources,
           h.song_id AS because_song_id, similarity AS because_similarity,
           h.play_count AS because_plays
    FROM lists l JOIN inter h ON h.user_id = l.user_id
    JOIN neighbors n ON n.song_id = h.song_id AND n.neighbor_id = l.song_id
    WHERE origin = 'personalizado'
    WINDOW entry AS (PARTITION BY l.user_id, rank)
    QUALIFY row_number() OVER (entry ORDER BY round(similarity, 12) DESC, h.song_id) = 1"""

RECOMMEND_AVAILABLE_SONGS = f"""
    WITH {MODEL_CTE},
    {lists(offered="song_id IN (SELECT song_id FROM song_catalog WHERE is_available)")}
    SELECT lists.*, title, artist FROM lists JOIN song_catalog USING (song_id)"""

RECOMMEND_RECENT_TASTE = f"""
    WITH {MODEL_CTE},
    aged AS (
        SELECT *, max(last_played::DATE) OVER (PARTITION BY user_id) - last_played::DATE AS age
        FROM inter
    ),
    {lists(weight=f"{PLAY_WEIGHT} * pow(0.5, h.age / 30)", history="aged")}
    SELECT * FROM lists"""

RECOMMEND_MULTI_HOP = f"""
    WITH RECURSIVE {MODEL_CTE},
    edges AS (
        SELECT song_id, neighbor_id, similarity / sum(similarity) OVER (PARTITION BY song_id) AS p
        FROM neighbors WHERE similarity > 0
    ),
    walk(user_id, song_id, step, weight) AS (
        SELECT user_id, song_id, 0, 1::DOUBLE FROM inter
        UNION ALL
        SELECT user_id, neighbor_id, step + 1, weight * p
        FROM walk JOIN edges USING (song_id) WHERE step < 3
    )
    SELECT user_id,
           row_number() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC, song_id) AS rank,
           song_id, score
    FROM (
        SELECT user_id, song_id, sum(weight / pow(2, step - 1)) AS score
        FROM walk WHERE step > 0 GROUP BY user_id, song_id
    ) ANTI JOIN inter USING (user_id, song_id)
    QUALIFY rank <= 5"""

NEW_SONG_AUDIENCE = f"""
    WITH {interactions()},
    fans AS (
        SELECT artist, user_id, sum(play_count)::BIGINT AS artist_plays,
               row_number() OVER (PARTITION BY artist ORDER BY sum(play_count) DESC, user_id)
                   AS rank
        FROM inter JOIN song_catalog USING (song_id) GROUP BY artist, user_id
    )
    SELECT song_id, rank, user_id, artist_plays
    FROM song_catalog ANTI JOIN inter USING (song_id) JOIN fans USING (artist)
    WHERE is_available AND rank <= 5"""

RECOMMEND_PARTS_FOR_CUSTOMERS = f"""
    WITH inter AS MATERIALIZED (
        SELECT o_custkey AS user_id, l_partkey AS song_id,
               sum(trunc(l_quantity)::BIGINT)::BIGINT AS play_count
        FROM (SELECT DISTINCT * FROM lineitem) JOIN orders ON l_orderkey = o_orderkey
        WHERE o_custkey IS NOT NULL AND l_partkey IS NOT NULL
          AND isfinite(l_quantity) AND l_quantity >= 1
        GROUP BY o_custkey, l_partkey
    ),
    {neighbors()}, {lists()}
    SELECT user_id AS customer_id, rank, song_id AS part_id, score, origin FROM lists"""
