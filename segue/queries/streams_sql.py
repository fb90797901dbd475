"""DuckDB reference SQL for the results of the ``streams`` queries once all input is processed."""

from segue.queries.shared_sql import MODEL_CTE, IS_VALID, answers_cte, interactions
from segue.queries.uploads_sql import LOADED_CTE

STREAM_INGEST_FILES = f"""
    WITH {LOADED_CTE}
    SELECT received_at::DATE AS received_on, verdict, count(DISTINCT file_id) AS files,
           count(row_no) AS loaded_rows, coalesce(sum(play_count), 0)::BIGINT AS loaded_plays
    FROM verdicts LEFT JOIN loaded USING (file_id) GROUP BY received_on, verdict"""

STREAM_INTERACTION_UPSERT = f"""
    WITH {interactions()}
    SELECT user_id, song_id, sum(play_count)::BIGINT AS play_count, max(last_played) AS last_played,
           count(*) AS events, max(received_at) AS updated_at
    FROM clean GROUP BY user_id, song_id"""

STREAM_QUALITY_MONITOR = f"""
    SELECT received_at::DATE AS received_on, sum(copies)::BIGINT AS received_rows,
           sum(if(incomplete, copies, 0))::BIGINT AS missing_value_rows,
           sum(if(NOT incomplete AND play_count <= 0, copies, 0))::BIGINT AS not_positive_rows,
           count(*) FILTER (valid) AS clean_rows,
           sum(if(valid, copies - 1, 0))::BIGINT AS duplicate_rows,
           count(*) FILTER (valid AND received_at > last_played + INTERVAL 48 HOUR) AS late_rows,
           count(*) FILTER (valid AND last_played > received_at) AS ahead_rows
    FROM (
        SELECT *, {IS_VALID} AS valid, count(*) AS copies,
               user_id IS NULL OR song_id IS NULL OR play_count IS NULL OR last_played IS NULL
                   AS incomplete
        FROM play_events GROUP BY ALL
    )
    GROUP BY received_on"""

STREAM_WEEKLY_CHART = f"""
    WITH {interactions()}
    SELECT week_start,
           row_number() OVER (PARTITION BY week_start ORDER BY play_count DESC, song_id) AS rank,
           song_id, play_count
    FROM (
        SELECT date_trunc('week', last_played)::DATE AS week_start, song_id,
               sum(play_count)::BIGINT AS play_count
        FROM clean GROUP BY week_start, song_id
    )
    QUALIFY rank <= 5"""

# The heavy-hitters sketch is exact when there are fewer songs than counters.
HEAVY_SONGS_OF_A_SMALL_CATALOG = f"""
    SELECT song_id, sum(play_count)::BIGINT AS estimated_plays,
           (sum(sum(play_count)) OVER ())::BIGINT AS total_plays
    FROM play_events WHERE {IS_VALID} GROUP BY song_id
    QUALIFY estimated_plays * 1000 >= total_plays"""

STREAM_MODEL_REFRESH = f"""
    WITH {MODEL_CTE}
    SELECT neighbors.*, plays AS song_plays FROM neighbors JOIN songs USING (song_id)"""

STREAM_ANSWER_REQUESTS = f"""
    WITH {answers_cte()}
    SELECT request_id, r.user_id, outcome, max(origin) AS origin,
           if(outcome = 'answered',
              coalesce(string_agg(song_id::VARCHAR, ',' ORDER BY rank), ''), NULL) AS song_ids
    FROM requests r LEFT JOIN answers USING (request_id) GROUP BY request_id, r.user_id, outcome"""

STREAM_REQUEST_OUTCOMES = f"""
    WITH {answers_cte("received_at < '2024-04-01'", "requested_at >= '2024-04-01'")},
    {interactions("_all")}
    SELECT r.request_id, r.user_id,
           (SELECT max(origin) FROM answers WHERE request_id = r.request_id) AS origin,
           coalesce(sum(play_count), 0)::BIGINT AS plays_after,
           coalesce(sum(play_count) FILTER (rank IS NOT NULL), 0)::BIGINT AS listed_plays,
           min(rank) AS best_rank
    FROM requests r
    LEFT JOIN clean_all e ON e.user_id = r.user_id
        AND last_played >= requested_at AND last_played < requested_at + INTERVAL 7 DAY
    LEFT JOIN answers a ON a.request_id = r.request_id AND a.song_id = e.song_id
    WHERE outcome = 'answered' GROUP BY r.request_id, r.user_id"""
