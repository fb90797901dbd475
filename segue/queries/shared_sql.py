"""Reusable fragments of the DuckDB reference SQL that the tests compare the queries against.

They implement the definitions as directly as SQL allows, for instance by ranking every song against
every other, and are meant for small datasets only. Each fragment is a list of common table
expressions (CTEs). A ``tag`` is appended to the CTE names so one statement can hold several models.
"""

IS_VALID = (
    "user_id IS NOT NULL AND song_id IS NOT NULL AND last_played IS NOT NULL "
    "AND coalesce(play_count > 0, false)"
)
IS_ORIGINAL = "data_origin = 'original'"
SIMPLE_WEIGHT = "1"
PLAY_WEIGHT = "ln(1 + h.play_count)"


def interactions(tag: str = "", where: str = "true", table: str = "play_events") -> str:
    """Define ``clean`` (valid, deduplicated events) and ``inter`` (totals per user and song)."""
    return f"""
    clean{tag} AS MATERIALIZED (SELECT DISTINCT * FROM {table} WHERE {IS_VALID} AND {where}),
    inter{tag} AS MATERIALIZED (
        SELECT user_id, song_id, sum(play_count)::BIGINT AS play_count,
               max(last_played) AS last_played
        FROM clean{tag} GROUP BY user_id, song_id
    )"""


def songs(tag: str = "") -> str:
    """Define ``songs``, with per-song totals and popularity rank, from ``inter``."""
    return f"""
    songs{tag} AS MATERIALIZED (
        SELECT song_id, sum(play_count)::BIGINT AS plays, count(*) AS listeners,
               sum(play_count::DOUBLE * play_count) AS sq,
               row_number() OVER (ORDER BY sum(play_count) DESC, song_id) AS place
        FROM inter{tag} GROUP BY song_id
    )"""


def similarities_cte(tag: str = "") -> str:
    """Define ``songs`` and ``sims`` (both directions of each co-listened pair) from ``inter``."""
    return f"""{songs(tag)},
    sims{tag} AS MATERIALIZED (
        SELECT d.*, dot / sqrt(a.sq * b.sq) AS similarity
        FROM (
            SELECT a.song_id, b.song_id AS neighbor_id, count(*) AS co_listeners,
                   sum(a.play_count::HUGEINT * b.play_count) AS dot
            FROM inter{tag} a JOIN inter{tag} b ON a.user_id = b.user_id AND a.song_id <> b.song_id
            GROUP BY a.song_id, b.song_id
        ) d
        JOIN songs{tag} a ON a.song_id = d.song_id JOIN songs{tag} b ON b.song_id = d.neighbor_id
    )"""


def neighbors(max_rank: int = 4, tag: str = "") -> str:
    """Define ``songs``, ``sims`` and ``neighbors`` from ``inter``."""
    return f"""{similarities_cte(tag)},
    neighbors{tag} AS MATERIALIZED (
        SELECT a.song_id,
               row_number() OVER (
                   PARTITION BY a.song_id
                   ORDER BY round(coalesce(s.similarity, 0), 12) DESC, b.song_id
               ) AS neighbor_rank,
               b.song_id AS neighbor_id, coalesce(s.similarity, 0) AS similarity
        FROM songs{tag} a JOIN songs{tag} b ON a.song_id <> b.song_id
        LEFT JOIN sims{tag} s ON s.song_id = a.song_id AND s.neighbor_id = b.song_id
        QUALIFY neighbor_rank <= {max_rank}
    )"""


def lists(
    k: int = 5,
    weight: str = SIMPLE_WEIGHT,
    tag: str = "",
    history: str = "",
    users: str = "",
    offered: str = "true",
) -> str:
    """Define ``candidates`` and ``lists`` from ``neighbors``, ``songs`` and the history table."""
    history = history or f"inter{tag}"
    users = users or history
    return f"""
    candidates{tag} AS MATERIALIZED (
        SELECT * FROM (
            SELECT h.user_id, n.neighbor_id AS song_id, sum(n.similarity * {weight}) AS score
            FROM {history} h JOIN neighbors{tag} n ON n.song_id = h.song_id
            GROUP BY h.user_id, n.neighbor_id
        ) ANTI JOIN {history} USING (user_id, song_id)
        WHERE {offered}
    ),
    unserved{tag} AS (
        SELECT DISTINCT user_id,
               CASE WHEN user_id IN (SELECT user_id FROM {history})
                    THEN 'popularidade_sem_candidatos'
                    ELSE 'popularidade_usuario_desconhecido' END AS origin
        FROM {users} ANTI JOIN candidates{tag} USING (user_id) WHERE user_id IS NOT NULL
    ),
    lists{tag} AS MATERIALIZED (
        SELECT user_id,
               row_number() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC, song_id)
                   AS rank,
               song_id, score, origin
        FROM (
            SELECT *, 'personalizado' AS origin FROM candidates{tag}
            UNION ALL
            SELECT * FROM (SELECT user_id, song_id, plays::DOUBLE, origin
                           FROM unserved{tag}, songs{tag} WHERE {offered})
            ANTI JOIN {history} USING (user_id, song_id)
        )
        QUALIFY rank <= {k}
    )"""


def configs(*rows: tuple[int, int, str], tag: str = "") -> str:
    """Define ``configs`` from (n_neighbors, k, score_policy) tuples."""
    values = ", ".join(
        f"({n}::BIGINT, {k}::BIGINT, '{policy}')" for n, k, policy in rows
    )
    return f"configs{tag}(n_neighbors, k, score_policy) AS (VALUES {values})"


def leave_one_out(tag: str = "") -> str:
    """Define per-user ``details`` and ``metrics`` for each row of ``configs``, from ``inter``."""
    config_columns = "n_neighbors, k, score_policy"
    return f"""{similarities_cte(tag)},
    held{tag} AS MATERIALIZED (
        SELECT user_id, song_id AS hidden, play_count AS hidden_plays, s.listeners, s.sq,
               count(*) OVER (PARTITION BY user_id) AS heard
        FROM inter{tag} JOIN songs{tag} s USING (song_id)
        QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY play_count DESC, song_id) = 1
    ),
    train{tag} AS MATERIALIZED (
        SELECT * FROM inter{tag} JOIN held{tag} USING (user_id) WHERE song_id <> hidden
    ),
    nearest{tag} AS (
        SELECT a.song_id, b.song_id AS neighbor_id, coalesce(s.similarity, 0) AS similarity
        FROM songs{tag} a JOIN songs{tag} b ON a.song_id <> b.song_id
        LEFT JOIN sims{tag} s ON s.song_id = a.song_id AND s.neighbor_id = b.song_id
        QUALIFY row_number() OVER (
            PARTITION BY a.song_id ORDER BY round(coalesce(s.similarity, 0), 12) DESC, b.song_id
        ) <= (SELECT max(n_neighbors) FROM configs{tag})
    ),
    fold_neighbors{tag} AS MATERIALIZED (
        SELECT *, row_number() OVER (
            PARTITION BY user_id, song_id ORDER BY round(similarity, 12) DESC, neighbor_id
        ) AS neighbor_rank
        FROM (
            SELECT user_id, song_id, play_count, neighbor_id, similarity
            FROM train{tag} JOIN nearest{tag} USING (song_id) WHERE neighbor_id <> hidden
            UNION ALL
            SELECT user_id, t.song_id, play_count, hidden,
                   (dot - play_count * hidden_plays)
                       / sqrt(own.sq * (t.sq - hidden_plays * hidden_plays))
            FROM train{tag} t JOIN sims{tag} s ON s.song_id = t.song_id AND s.neighbor_id = hidden
            JOIN songs{tag} own ON own.song_id = t.song_id
            WHERE t.listeners > 1
        )
    ),
    fold_candidates{tag} AS MATERIALIZED (
        SELECT * FROM (
            SELECT {config_columns}, user_id, neighbor_id AS song_id,
                   sum(similarity * if(score_policy = 'weighted_log1p', ln(1 + play_count), 1))
                       AS score
            FROM configs{tag} JOIN fold_neighbors{tag} ON neighbor_rank < n_neighbors
            GROUP BY {config_columns}, user_id, neighbor_id
        ) ANTI JOIN train{tag} USING (user_id, song_id)
    ),
    fold_chart{tag} AS (
        SELECT * FROM (
            SELECT user_id, song_id,
                   (plays - if(song_id = hidden, hidden_plays, 0))::DOUBLE AS score
            FROM held{tag}, songs{tag}
        ) ANTI JOIN train{tag} USING (user_id, song_id)
        WHERE score > 0
        QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY score DESC, song_id)
            <= (SELECT max(k) FROM configs{tag})
    ),
    fold_lists{tag} AS MATERIALIZED (
        SELECT *, row_number() OVER (
            PARTITION BY {config_columns}, user_id ORDER BY round(score, 9) DESC, song_id
        ) AS place
        FROM (
            SELECT * FROM fold_candidates{tag}
            UNION ALL
            SELECT * FROM (SELECT * FROM configs{tag}, fold_chart{tag})
            ANTI JOIN fold_candidates{tag} USING ({config_columns}, user_id)
        )
        QUALIFY place <= k
    ),
    details{tag} AS MATERIALIZED (
        SELECT {config_columns}, user_id, heard, hidden AS held_out_song_id,
               count(*) FILTER (song_id = hidden) AS hit,
               min(place) FILTER (song_id = hidden) AS rank,
               coalesce(string_agg(song_id::VARCHAR, ',' ORDER BY place), '')
                   AS recommended_song_ids
        FROM (SELECT * FROM configs{tag}, held{tag})
        LEFT JOIN fold_lists{tag} USING ({config_columns}, user_id)
        GROUP BY {config_columns}, user_id, heard, hidden
    ),
    metrics{tag} AS (
        SELECT {config_columns}, count(user_id) AS users_evaluated, count(rank) AS hits,
               coalesce(avg(hit), 0) AS hit_rate_at_k,
               coalesce(avg(hit) / k, 0) AS precision_at_k,
               coalesce(sum(1 / rank) / count(user_id), 0) AS mrr_at_k,
               coalesce(max(shown) / (SELECT count(*) FROM songs{tag}), 0) AS catalog_coverage
        FROM configs{tag} LEFT JOIN details{tag} USING ({config_columns})
        LEFT JOIN (
            SELECT {config_columns}, count(DISTINCT song_id) AS shown FROM fold_lists{tag} GROUP BY {config_columns}
        ) USING ({config_columns})
        GROUP BY {config_columns}
    )"""


def audit_sql(where: str = "true") -> str:
    """Build a single-row query with data quality metrics for the events matching ``where``."""
    return f"""
    WITH scoped AS (SELECT * FROM play_events WHERE {where}),
    raw AS (SELECT * FROM scoped WHERE {IS_VALID}),
    pairs AS (SELECT count(*) AS n FROM (SELECT DISTINCT * FROM raw) GROUP BY user_id, song_id)
    SELECT (SELECT count(*) FROM scoped) - count(*) AS rejected_rows, count(*) AS raw_rows,
           (SELECT coalesce(sum(n), 0)::BIGINT FROM pairs) AS clean_rows,
           count(*) - (SELECT coalesce(sum(n), 0)::BIGINT FROM pairs) AS exact_duplicates_removed,
           (SELECT coalesce(sum(n), 0)::BIGINT FROM pairs WHERE n > 1) AS rows_in_repeated_pairs,
           count(*) FILTER (coalesce(data_origin, '') = '') AS missing_values
    FROM raw"""


def profile_sql(tag: str = "") -> str:
    """Build a single-row query with the size and density of ``inter``."""
    return f"""
    SELECT count(DISTINCT user_id) AS users, count(DISTINCT song_id) AS songs,
           count(*) AS unique_pairs,
           coalesce(count(*) / nullif(users * songs, 0), 0) AS matrix_density,
           coalesce(sum(play_count), 0)::BIGINT AS total_plays
    FROM inter{tag}"""


MODEL_CTE = f"{interactions()}, {neighbors()}"
LISTS_CTE = f"{MODEL_CTE}, {lists()}"

# Defines ``inter_merged``: the interactions after the backfill is merged in.
MERGED_CTE = f"""{interactions()}, {interactions("_new", table="play_backfill")},
    inter_merged AS MATERIALIZED (
        SELECT user_id, song_id,
               coalesce(a.play_count, 0) + coalesce(b.play_count, 0) AS play_count,
               greatest(a.last_played, b.last_played) AS last_played,
               CASE WHEN a.play_count IS NULL THEN 'inserted'
                    WHEN b.play_count IS NULL THEN 'unchanged' ELSE 'updated' END AS merge_action
        FROM inter a FULL JOIN inter_new b USING (user_id, song_id)
    )"""


def answers_cte(events_where: str = "true", requests_where: str = "true") -> str:
    """Define deduplicated ``requests`` with their outcome, and ``answers``, the response rows."""
    return f"""{interactions(where=events_where)}, {neighbors()},
    requests AS (
        SELECT DISTINCT request_id, user_id, coalesce(k, 5) AS k, requested_at,
               CASE WHEN user_id IS NULL THEN 'missing_user'
                    WHEN k NOT BETWEEN 1 AND 10 THEN 'bad_k' ELSE 'answered' END AS outcome
        FROM rec_requests WHERE {requests_where}
    ),
    {lists(10, users="requests")},
    answers AS (
        SELECT request_id, user_id, rank, song_id, round_even(score, 6) AS score, origin
        FROM requests JOIN lists USING (user_id) WHERE outcome = 'answered' AND rank <= k
    )"""
