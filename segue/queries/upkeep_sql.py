"""DuckDB reference SQL for the results of the ``upkeep`` queries."""

from segue.queries.shared_sql import MERGED_CTE, interactions, lists, neighbors
from segue.queries.uploads_sql import FILE_FINGERPRINTS, LOADED_CTE

_BOTH_MODELS_CTE = f"{MERGED_CTE}, {neighbors()}, {neighbors(tag='_merged')}"

MERGE_INTERACTION_UPDATES = f"WITH {MERGED_CTE} SELECT * FROM inter_merged"

REFRESH_SAVED_MODEL = f"""
    WITH {_BOTH_MODELS_CTE}
    SELECT refreshed.*, earlier.neighbor_rank AS previous_rank
    FROM neighbors_merged refreshed LEFT JOIN neighbors earlier USING (song_id, neighbor_id)"""

PUBLISH_RECOMMENDATION_CHANGES = f"""
    WITH {_BOTH_MODELS_CTE}, {lists()}, {lists(tag="_merged")}
    SELECT user_id, rank,
           CASE WHEN a.song_id IS NULL THEN 'insert'
                WHEN b.song_id IS NULL THEN 'delete' ELSE 'update' END AS change_type,
           a.song_id AS old_song_id, b.song_id AS new_song_id, b.origin AS new_origin
    FROM lists a FULL JOIN lists_merged b USING (user_id, rank)
    WHERE a.song_id IS DISTINCT FROM b.song_id"""

ERASE_USERS = f"""
    WITH {interactions()}
    SELECT song_id, count(*) FILTER (erased) AS listeners_removed,
           sum(if(erased, play_count, 0))::BIGINT AS plays_removed,
           count(*) FILTER (NOT erased) AS listeners_left,
           sum(if(erased, 0, play_count))::BIGINT AS plays_left
    FROM (
        SELECT *, EXISTS (FROM erasure_requests e WHERE e.user_id = inter.user_id) AS erased
        FROM inter
    )
    GROUP BY song_id"""

EXPIRE_OLD_EVENTS = f"""
    WITH {interactions()}
    SELECT user_id, song_id, sum(if(kept, 0, play_count))::BIGINT AS archived_plays,
           count(*) FILTER (kept) AS kept_events,
           sum(if(kept, play_count, 0))::BIGINT AS kept_plays,
           max(last_played) AS last_played
    FROM (SELECT *, received_at >= '2024-04-01' AS kept FROM clean) GROUP BY user_id, song_id"""

# All columns of the pseudonymized export except the token.
RELEASED_PLAYS = f"""
    WITH {interactions()}
    SELECT song_id, play_count, date_trunc('month', last_played)::DATE AS last_played_month
    FROM inter ANTI JOIN erasure_requests USING (user_id)
    QUALIFY count(*) OVER (PARTITION BY song_id) >= 5"""

PUBLISH_LISTS_FROM_ALL_SOURCES = f"""
    WITH {interactions("_log")}, {interactions("_new", table="play_backfill")}, {LOADED_CTE},
    inter AS MATERIALIZED (
        SELECT user_id, song_id, sum(play_count)::BIGINT AS play_count
        FROM (
            SELECT * FROM inter_log UNION ALL SELECT * FROM inter_new
            UNION ALL
            SELECT user_id, song_id, play_count, last_played FROM loaded
            WHERE file_id IN (SELECT min(file_id) FROM ({FILE_FINGERPRINTS}) GROUP BY sha256_lf)
        ) ANTI JOIN erasure_requests USING (user_id)
        GROUP BY user_id, song_id
    ),
    {neighbors()},
    {lists(offered="song_id IN (SELECT song_id FROM song_catalog WHERE is_available)")}
    SELECT lists.*, title, artist FROM lists JOIN song_catalog USING (song_id)"""
