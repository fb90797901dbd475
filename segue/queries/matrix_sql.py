"""DuckDB reference SQL for the expected results of the queries in ``matrix``."""

from segue.queries.shared_sql import IS_ORIGINAL, interactions, profile_sql, songs

_GRAINS_CTE = f"""{interactions()},
    grains AS (
        SELECT 'event' AS grain, play_count AS plays FROM clean
        UNION ALL SELECT 'pair', play_count FROM inter
        UNION ALL SELECT 'user', sum(play_count)::BIGINT FROM inter GROUP BY user_id
        UNION ALL SELECT 'song', sum(play_count)::BIGINT FROM inter GROUP BY song_id
    )"""

INTERACTION_MATRIX_SPARSE = f"""
    WITH {interactions()}
    SELECT user_id, row_number() OVER (ORDER BY user_id) - 1 AS user_idx,
           (SELECT count(DISTINCT song_id) FROM inter) AS n_columns,
           list(idx ORDER BY idx) AS song_idxs, list(play_count ORDER BY idx) AS plays
    FROM (SELECT *, dense_rank() OVER (ORDER BY song_id) - 1 AS idx FROM inter)
    GROUP BY user_id"""

ITEM_VECTORS = f"""
    WITH {interactions()}
    SELECT song_id, piece, list(user_id ORDER BY user_id) AS user_ids,
           list(play_count ORDER BY user_id) AS plays
    FROM (
        SELECT *, (row_number() OVER (PARTITION BY song_id ORDER BY user_id) - 1) // 500 AS piece
        FROM inter
    )
    GROUP BY song_id, piece"""

NORMALIZE_ITEMS = f"""
    WITH {interactions()}, {songs()}
    SELECT song_id, user_id, play_count / plays AS l1_weight, play_count / sqrt(sq) AS l2_weight
    FROM inter JOIN songs USING (song_id)"""

SONG_INDEX = f"""
    WITH {interactions()}
    SELECT DISTINCT song_id, dense_rank() OVER (ORDER BY song_id) - 1 AS idx FROM inter"""

SONG_POPULARITY = f"""
    WITH {interactions()}, {songs()}
    SELECT song_id, plays AS play_count, listeners, place AS rank FROM songs"""

USER_VOLUME = f"""
    WITH {interactions()}
    SELECT user_id, sum(play_count)::BIGINT AS play_count, count(*) AS songs,
           row_number() OVER (ORDER BY sum(play_count) DESC, user_id) AS rank
    FROM inter GROUP BY user_id"""

DATASET_PROFILE = f"""
    WITH {interactions()}, {interactions("_original", IS_ORIGINAL)}
    SELECT 'expanded' AS scope, * FROM ({profile_sql()}),
        (SELECT min(last_played) AS first_played, max(last_played) AS last_played FROM clean)
    UNION ALL
    SELECT 'original', * FROM ({profile_sql("_original")}),
        (SELECT min(last_played), max(last_played) FROM clean_original)"""

PLAY_COUNT_STATISTICS = f"""
    WITH {_GRAINS_CTE}
    SELECT grain, count(plays) AS n, avg(plays) AS mean_plays, stddev_samp(plays) AS stddev_plays,
           min(plays) AS min_plays, quantile_cont(plays, 0.25) AS p25,
           quantile_cont(plays, 0.5) AS p50, quantile_cont(plays, 0.75) AS p75,
           max(plays) AS max_plays
    FROM (SELECT unnest(['event', 'pair', 'user', 'song']) AS grain)
    LEFT JOIN grains USING (grain) GROUP BY grain"""

PLAY_COUNT_HISTOGRAM = f"""
    WITH {_GRAINS_CTE},
    bins AS (
        SELECT 1::BIGINT << power AS bin_low, 2 * bin_low - 1 AS bin_high FROM range(62) t(power)
    )
    SELECT grain, bin_low, bin_high, count(*) AS n, sum(plays)::BIGINT AS plays,
           count(*) / sum(count(*)) OVER (PARTITION BY grain) AS share
    FROM grains JOIN bins ON plays BETWEEN bin_low AND bin_high
    GROUP BY grain, bin_low, bin_high"""

MATRIX_CELL_LOOKUP = f"""
    WITH {interactions()},
    asked AS (
        SELECT DISTINCT user_id, song_id,
               CASE WHEN user_id NOT IN (SELECT user_id FROM inter) THEN 'unknown_user'
                    WHEN song_id NOT IN (SELECT song_id FROM inter) THEN 'unknown_song'
                    ELSE 'found' END AS outcome
        FROM play_backfill WHERE user_id IS NOT NULL AND song_id IS NOT NULL
    )
    SELECT asked.*, if(outcome = 'found', coalesce(play_count, 0), NULL) AS play_count
    FROM asked LEFT JOIN inter USING (user_id, song_id)"""

INTERACTION_MATRIX_WIDE = f"""
    WITH {interactions()},
    down AS (
        SELECT DISTINCT user_id, dense_rank() OVER (ORDER BY user_id) - 1 AS user_idx FROM inter
    ),
    across AS (SELECT DISTINCT song_id, dense_rank() OVER (ORDER BY song_id) - 1 AS idx FROM inter)
    SELECT idx // 256 AS block, user_id, user_idx, list(song_id ORDER BY idx) AS song_ids,
           list(coalesce(play_count, 0) ORDER BY idx) AS plays
    FROM (SELECT * FROM down, across) LEFT JOIN inter USING (user_id, song_id) GROUP BY ALL"""
