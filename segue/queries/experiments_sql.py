"""DuckDB reference SQL for the expected results of the queries in ``experiments``.

Run IDs and dataset digests have no fixed expected value. For queries that return them, the
``*_FIGURES`` statements cover all remaining columns.
"""

from segue.queries.evaluation_sql import STANDARD_CONFIGS
from segue.queries.shared_sql import (
    IS_ORIGINAL,
    PLAY_WEIGHT,
    answers_cte,
    audit_sql,
    configs,
    interactions,
    leave_one_out,
    lists,
    neighbors,
    profile_sql,
)

_METRIC_NAMES = ("hit_rate_at_k", "precision_at_k", "mrr_at_k", "catalog_coverage")
_RUN_NAME_EXPR = (
    "'run-n' || n_neighbors || '-k' || k || '-' || norm || '-' || score_policy"
)

BATCH_RUN_FIGURES = f"""
    WITH {interactions()}, {configs((5, 5, "simple"))}, {leave_one_out()}
    SELECT * EXCLUDE (n_neighbors, k, score_policy), [p.users, p.songs] AS matrix_shape
    FROM ({audit_sql()}), ({profile_sql()}) p, metrics"""

TRACKED_RUN_FIGURES = f"""
    WITH {interactions()}, {configs((7, 5, "weighted_log1p"))}, {leave_one_out()}
    SELECT * EXCLUDE (users_evaluated, hits), 'l1' AS norm, {_RUN_NAME_EXPR} AS run_name,
           'FINISHED' AS run_status, 'expanded_synthetic' AS data_type,
           (SELECT count(*) + 1 FROM experiment_runs) AS ledger_runs
    FROM metrics"""

EXPERIMENT_SUITE_FIGURES = f"""
    WITH {interactions()}, {STANDARD_CONFIGS}, {leave_one_out()},
    {interactions("_real", IS_ORIGINAL)}, {configs((5, 5, "simple"), tag="_real")},
    {leave_one_out("_real")}
    SELECT if(n_neighbors = 7, 'l1', 'l2') AS norm, {_RUN_NAME_EXPR} AS run_name,
           * EXCLUDE (rejected_rows)
    FROM ({audit_sql()}), ({profile_sql()}), metrics
    UNION ALL
    SELECT 'l2', 'original', * EXCLUDE (rejected_rows)
    FROM ({audit_sql(IS_ORIGINAL)}), ({profile_sql("_real")}), metrics_real"""

PARAMETER_SWEEP = f"""
    WITH {interactions()},
    checked AS (
        SELECT config_id, coalesce(n_neighbors, 5) AS n_neighbors, coalesce(k, 5) AS k,
               coalesce(norm, 'l2') AS norm, coalesce(score_policy, 'simple') AS score_policy,
               CASE WHEN norm NOT IN ('l1', 'l2') THEN 'bad_norm'
                    WHEN k < 1 THEN 'bad_k' ELSE 'ok' END AS outcome
        FROM run_configs
    ),
    configs AS (SELECT DISTINCT n_neighbors, k, score_policy FROM checked WHERE outcome = 'ok'),
    {leave_one_out()}
    SELECT * FROM checked
    LEFT JOIN (SELECT *, 'ok' AS outcome FROM metrics)
        USING (n_neighbors, k, score_policy, outcome)"""

_FINAL_METRIC_EXPRS = ", ".join(
    f"""(SELECT e.metric_value FROM unnest(metric_log) AS t(e)
         WHERE e.metric_name = '{name}' AND isfinite(e.metric_value)
         ORDER BY e.logged_at DESC NULLS LAST, e.metric_value DESC LIMIT 1) AS {name}"""
    for name in _METRIC_NAMES
)
_RUNS_CTE = f"""
    runs AS (
        SELECT *, {_RUN_NAME_EXPR} AS run_name, run_tags.dataset_sha256, {_FINAL_METRIC_EXPRS}
        FROM experiment_runs
    ),
    competing AS (
        SELECT * FROM runs WHERE run_status = 'FINISHED' AND k IS NOT NULL
            AND dataset_sha256 IS NOT NULL AND hit_rate_at_k IS NOT NULL
    )"""

RUN_COMPARISON = f"""
    WITH {_RUNS_CTE}
    SELECT run_id, experiment, run_status, run_name, dataset_sha256, {", ".join(_METRIC_NAMES)}
    FROM runs"""

BEST_RUNS = f"""
    WITH {_RUNS_CTE}
    SELECT experiment, dataset_sha256, k, count(*) OVER contest AS runs_compared,
           run_id, run_name, hit_rate_at_k, mrr_at_k
    FROM competing
    WINDOW contest AS (PARTITION BY experiment, dataset_sha256, k)
    QUALIFY row_number() OVER (
        contest ORDER BY hit_rate_at_k DESC, mrr_at_k DESC NULLS LAST,
                         catalog_coverage DESC NULLS LAST, started_at, run_id
    ) = 1"""

HYPERPARAMETER_EFFECTS = f"""
    WITH {_RUNS_CTE},
    kept AS (
        SELECT n_neighbors::VARCHAR AS n_neighbors, norm, score_policy, hit_rate_at_k,
               avg(hit_rate_at_k) OVER peers AS peer_mean
        FROM competing
        WINDOW peers AS (PARTITION BY dataset_sha256, k)
        QUALIFY count(*) OVER peers >= 2 AND peer_mean > 0
    )
    SELECT setting, setting_value, count(*) AS runs, avg(hit_rate_at_k) AS mean_hit_rate,
           avg(hit_rate_at_k / peer_mean) AS mean_lift
    FROM kept UNPIVOT (setting_value FOR setting IN (n_neighbors, norm, score_policy))
    GROUP BY setting, setting_value"""

_METRIC_MISMATCH_COUNT_EXPR = " + ".join(
    f"if(max({name}) - min({name}) > 1e-9, 1, 0)" for name in _METRIC_NAMES
)

RUN_REPRODUCIBILITY = f"""
    WITH {_RUNS_CTE}
    SELECT dataset_sha256, run_name, count(*) AS runs,
           count(*) FILTER ({" + ".join(_METRIC_NAMES)} IS NULL) AS incomplete_runs,
           ({_METRIC_MISMATCH_COUNT_EXPR})::BIGINT AS metrics_disagreeing,
           incomplete_runs = 0 AND metrics_disagreeing = 0 AS is_reproducible
    FROM runs WHERE run_status = 'FINISHED' AND run_name IS NOT NULL AND dataset_sha256 IS NOT NULL
    GROUP BY dataset_sha256, run_name HAVING count(*) >= 2"""

TAG_LEDGER_RUNS = f"""
    WITH {_RUNS_CTE}
    SELECT * FROM (SELECT run_id, experiment AS project, run_tags.* FROM experiment_runs)
    UNPIVOT (tag_value FOR tag_key IN (project, dataset_sha256, data_type, note))
    UNION ALL
    SELECT run_id, 'stage/' || experiment,
           if(run_id IN (SELECT run_id FROM ({BEST_RUNS})), 'best', 'candidate')
    FROM competing"""

# Model selection and promotion columns only; excludes the published row and song counts.
PROMOTION_DECISIONS = f"""
    WITH winners AS MATERIALIZED (
        SELECT k, config_id, n_neighbors, score_policy, hits FROM ({PARAMETER_SWEEP})
        WHERE outcome = 'ok'
        QUALIFY row_number() OVER (
            PARTITION BY k
            ORDER BY hits DESC, round(mrr_at_k, 9) DESC, catalog_coverage DESC, config_id
        ) = 1
    ),
    configs AS (SELECT 1 AS n_neighbors, k, 'simple' AS score_policy FROM winners),
    {interactions()}, {leave_one_out()}
    SELECT winners.*, metrics.hits AS baseline_hits, winners.hits > metrics.hits AS is_promoted
    FROM winners JOIN metrics USING (k)"""

AB_TEST_REPORT = f"""
    WITH {answers_cte("received_at < '2024-04-01'", "requested_at >= '2024-04-01'")},
    inter_b AS (SELECT * FROM inter), {neighbors(6, "_b")},
    {lists(10, PLAY_WEIGHT, "_b", users="requests")}, {interactions("_all")},
    shown AS (SELECT *, 'control' AS arm FROM lists UNION ALL SELECT *, 'treatment' FROM lists_b),
    asked AS (
        SELECT *, if(sha256('ab:' || user_id)[1] < '8', 'control', 'treatment') AS arm
        FROM requests WHERE outcome = 'answered'
    ),
    followed AS (
        SELECT DISTINCT request_id, true AS hit
        FROM asked JOIN shown USING (user_id, arm) JOIN clean_all USING (user_id, song_id)
        WHERE rank <= k AND last_played >= requested_at
            AND last_played < requested_at + INTERVAL 7 DAY
    ),
    per_user AS (
        SELECT arm, count(*) AS n, count(hit) AS h,
               sum(h) OVER (PARTITION BY arm) / sum(n) OVER (PARTITION BY arm) AS rate
        FROM asked LEFT JOIN followed USING (request_id) GROUP BY arm, user_id
    ),
    arms AS (
        SELECT arm, count(n) AS users, coalesce(sum(n), 0)::BIGINT AS requests,
               coalesce(sum(h), 0)::BIGINT AS hits, max(rate) AS hit_rate,
               sqrt(sum((h - rate * n) ** 2)) / sum(n) AS std_error
        FROM (VALUES ('control'), ('treatment')) AS names(arm) LEFT JOIN per_user USING (arm)
        GROUP BY arm
    )
    SELECT arms.*,
           (b.hit_rate - a.hit_rate)
               / nullif(sqrt(a.std_error ** 2 + b.std_error ** 2), 0) AS z_score
    FROM arms, arms a, arms b WHERE a.arm = 'control' AND b.arm = 'treatment'"""
