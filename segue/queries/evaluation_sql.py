"""DuckDB reference SQL for the expected results of the queries in ``evaluation``."""

from segue.queries.shared_sql import (
    IS_ORIGINAL,
    LISTS_CTE,
    IS_VALID,
    configs,
    interactions,
    leave_one_out,
    lists,
    neighbors,
    songs,
)

STANDARD_CONFIGS = configs((3, 3, "simple"), (5, 5, "simple"), (7, 5, "weighted_log1p"))

HOLDOUT_SPLIT = f"""
    WITH {interactions()}, {songs()}
    SELECT user_id, song_id, play_count,
           if(row_number() OVER (PARTITION BY user_id ORDER BY play_count DESC, song_id) = 1,
              'holdout', 'train') AS split,
           plays - if(split = 'holdout', play_count, 0) AS fold_song_plays
    FROM inter JOIN songs USING (song_id)"""

LEAVE_ONE_OUT_EVALUATION = f"""
    WITH {interactions()}, {configs((5, 5, "simple"))}, {leave_one_out()}
    SELECT user_id, held_out_song_id, hit, rank, recommended_song_ids FROM details"""

METRICS_BY_CUTOFF = f"""
    WITH {interactions()}, {configs(*((5, k, "simple") for k in range(1, 11)))}, {leave_one_out()}
    SELECT * EXCLUDE (n_neighbors, score_policy) FROM metrics"""

ACTIVITY_LEAVE_ONE_OUT = f"""
    WITH inter AS MATERIALIZED (
        SELECT user_id, song_id, count(*) AS play_count
        FROM (
            SELECT user_id, try_cast(props AS JSON) -> '$.k' AS item,
                   if(json_type(item) IN ('BIGINT', 'UBIGINT'), try_cast(item AS BIGINT), NULL)
                       AS song_id
            FROM (SELECT DISTINCT * FROM events)
        )
        WHERE user_id IS NOT NULL AND song_id IS NOT NULL GROUP BY user_id, song_id
    ),
    {STANDARD_CONFIGS}, {leave_one_out()}
    SELECT * FROM metrics"""


def _baseline_comparison_sql(segment_expr: str) -> str:
    return f"""
    WITH {interactions()}, {configs((5, 5, "simple"), (1, 5, "simple"))}, {leave_one_out()}
    SELECT segment, count(*) AS users, count(model) AS model_hits, count(baseline) AS baseline_hits,
           count(model + baseline) AS both_hits, avg(coalesce(1 / model, 0)) AS model_mrr,
           avg(coalesce(1 / baseline, 0)) AS baseline_mrr
    FROM (
        SELECT m.rank AS model, b.rank AS baseline, {segment_expr} AS segment
        FROM details m JOIN details b USING (user_id)
        WHERE m.n_neighbors = 5 AND b.n_neighbors = 1
    )
    GROUP BY segment"""


BASELINE_COMPARISON = _baseline_comparison_sql("""
    unnest(['all', CASE WHEN m.heard >= 20 THEN '20+' WHEN m.heard >= 5 THEN '5-19'
                        WHEN m.heard >= 2 THEN '2-4' ELSE '1' END])""")

SYNTHETIC_LISTENER_BIAS = _baseline_comparison_sql("""
    if(user_id IN (SELECT user_id FROM clean WHERE data_origin = 'synthetic'),
       'synthetic', 'real')""")

# Exact point estimates (means) for the confidence intervals.
METRIC_ESTIMATES = f"""
    SELECT unnest(['hit_rate', 'mrr', 'hit_gain']) AS metric, coalesce(max(users), 0) AS users,
           unnest([
               coalesce(max(model_hits / users), 0), coalesce(max(model_mrr), 0),
               coalesce(max((model_hits - baseline_hits) / users), 0)
           ]) AS estimate
    FROM ({BASELINE_COMPARISON}) WHERE segment = 'all'"""


def _backtest_month_sql(cutoff: str) -> str:
    cutoff_ts = f"TIMESTAMP '{cutoff}'"
    return f"""(
    WITH {interactions(where=f"last_played < {cutoff_ts} AND received_at < {cutoff_ts}")}, {neighbors()},
    targets AS (
        SELECT DISTINCT user_id, song_id FROM play_events ANTI JOIN inter USING (user_id, song_id)
        WHERE {IS_VALID} AND date_trunc('month', last_played) = {cutoff_ts}
    ),
    {lists(users="targets")}
    SELECT DATE '{cutoff}' AS cutoff, count(*) AS users_evaluated, count(best) AS users_hit,
           coalesce(avg((listed > 0)::INT), 0) AS hit_rate,
           coalesce(avg(listed / 5), 0) AS precision_at_k,
           coalesce(avg(listed / wanted), 0) AS recall_at_k,
           coalesce(avg(coalesce(1 / best, 0)), 0) AS mrr_at_k
    FROM (
        SELECT count(*) AS wanted, count(rank) AS listed, min(rank) AS best
        FROM targets LEFT JOIN lists USING (user_id, song_id) GROUP BY user_id
    ))"""


TEMPORAL_BACKTEST = " UNION ALL ".join(
    f"SELECT * FROM {_backtest_month_sql(f'2024-{month}-01')}"
    for month in ("04", "05", "06")
)

SONG_EXPOSURE = f"""
    WITH {LISTS_CTE}
    SELECT song_id, plays / (SELECT sum(plays) FROM songs) AS play_share,
           count(*) FILTER (origin = 'personalizado') AS personal_lists,
           count(*) FILTER (origin <> 'personalizado') AS fallback_lists,
           count(*) FILTER (rank = 1) AS first_places,
           count(rank) / (SELECT greatest(count(*), 1) FROM lists) AS exposure_share
    FROM songs LEFT JOIN lists USING (song_id) GROUP BY song_id, plays"""

LIST_NOVELTY_DIVERSITY = f"""
    WITH {LISTS_CTE},
    likeness AS (
        SELECT a.user_id, avg(coalesce(similarity, 0)) AS mean_similarity
        FROM lists a JOIN lists b ON a.user_id = b.user_id AND a.rank < b.rank
        LEFT JOIN sims s ON s.song_id = a.song_id AND s.neighbor_id = b.song_id
        GROUP BY a.user_id
    )
    SELECT user_id, origin, count(*) AS list_size,
           avg(log2((SELECT count(DISTINCT user_id) FROM inter) / listeners)) AS novelty,
           mean_similarity
    FROM lists JOIN songs USING (song_id) LEFT JOIN likeness USING (user_id)
    GROUP BY user_id, origin, mean_similarity"""

SYNTHETIC_DATA_EFFECT = f"""
    WITH {LISTS_CTE},
    {interactions("_real", IS_ORIGINAL)}, {neighbors(tag="_real")}, {lists(tag="_real")}
    SELECT user_id, coalesce(array_to_string(a.ids, ','), '') AS original_song_ids,
           coalesce(array_to_string(b.ids, ','), '') AS expanded_song_ids,
           coalesce(len(list_intersect(a.ids, b.ids)), 0) AS shared_songs
    FROM (SELECT DISTINCT user_id FROM inter_real)
    LEFT JOIN (
        SELECT user_id, list(song_id ORDER BY rank) AS ids FROM lists_real GROUP BY user_id
    ) a USING (user_id)
    LEFT JOIN (
        SELECT user_id, list(song_id ORDER BY rank) AS ids FROM lists GROUP BY user_id
    ) b USING (user_id)"""
