"""DuckDB reference SQL for the expected results of the queries in ``events``."""

from segue.operators.synthetic import TASTE_GROUPS
from segue.queries.shared_sql import IS_ORIGINAL, IS_VALID, audit_sql, interactions

BUILD_EVENT_DATASETS = f"""
    WITH appended AS (
        SELECT user_id, song_id, play_count, last_played, nullif(data_origin, '') AS data_origin
        FROM play_events
        UNION ALL
        SELECT user_id, song_id, play_count, last_played, 'original' FROM play_backfill
    )
    SELECT 'expanded' AS dataset, * FROM appended
    UNION ALL
    SELECT 'original', * FROM appended WHERE {IS_ORIGINAL}"""

DATASET_CONTENT_DIGEST = """
    SELECT received_at::DATE AS received_on, count(*) AS row_count,
           sum(('0x' || sha256(concat_ws('|',
               coalesce(user_id::VARCHAR, '~'), coalesce(song_id::VARCHAR, '~'),
               coalesce(play_count::VARCHAR, '~'), coalesce(epoch_us(last_played)::VARCHAR, '~'),
               epoch_us(received_at), coalesce(data_origin, '~')
           ))[:15])::BIGINT)::VARCHAR AS digest
    FROM play_events GROUP BY received_on"""

QUARANTINE_INVALID_EVENTS = f"""
    SELECT * EXCLUDE (missing), if(missing = '', 'count_not_positive', 'missing_value') AS reason,
           nullif(missing, '') AS missing_columns
    FROM (
        SELECT *, concat_ws(',',
            if(last_played IS NULL, 'last_played', NULL),
            if(play_count IS NULL, 'play_count', NULL),
            if(song_id IS NULL, 'song_id', NULL),
            if(user_id IS NULL, 'user_id', NULL)
        ) AS missing
        FROM play_events WHERE NOT ({IS_VALID})
    )"""

CLEAN_EVENT_STORE = (
    f"SELECT *, count(*) AS copies FROM play_events WHERE {IS_VALID} GROUP BY ALL"
)

EVENT_QUALITY_AUDIT = f"""
    SELECT 'expanded' AS scope, * FROM ({audit_sql()})
    UNION ALL
    SELECT 'original', * FROM ({audit_sql(IS_ORIGINAL)})"""

AGGREGATE_INTERACTIONS = f"WITH {interactions()} SELECT * FROM inter"

# All synthetic event columns except the play count, which has random jitter.
CLUSTERED_EVENT_DAYS = f"""
    WITH users AS (
        SELECT unnest(range(4, n + 4)) AS user_id
        FROM (SELECT count(DISTINCT user_id) AS n FROM play_events)
    )
    SELECT user_id, ({TASTE_GROUPS})[(user_id - 4) % 3 + 1][p + 1] AS song_id,
           make_timestamp(2023, 10, 4 + (user_id + p) % 10, 0, 0, 0) AS last_played,
           'synthetic' AS data_origin
    FROM users, range(6) t(p)
    UNION ALL
    SELECT user_id, 101, TIMESTAMP '2023-10-14', 'synthetic'
    FROM users WHERE (user_id - 4) % 3 = 2"""
