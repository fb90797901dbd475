"""DuckDB reference SQL for the results of the ``uploads`` queries."""

from segue.functions.csv_text import MISSING_TOKENS

_REQUIRED_COLUMNS_SQL = "['user_id', 'song_id', 'play_count', 'last_played']"
_MISSING_TOKENS_SQL = ", ".join(f"'{token}'" for token in MISSING_TOKENS)

_LINES_CTE = rf"""
    split AS (
        SELECT file_id, received_at, list_transform(
            list_filter(
                regexp_split_to_array(regexp_replace(csv_text, '^\x{{FEFF}}', ''), '\r?\n'),
                lambda line: line <> ''
            ),
            lambda line: list_transform(
                regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1),
                lambda field: if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field)
            )
        ) AS records
        FROM event_files
    ),
    files AS (SELECT file_id, received_at, coalesce(records[1], []) AS header FROM split),
    lines AS MATERIALIZED (
        SELECT file_id, row_no,
               cells[list_position(header, 'user_id')] AS user_id,
               cells[list_position(header, 'song_id')] AS song_id,
               cells[list_position(header, 'play_count')] AS play_count,
               cells[list_position(header, 'last_played')] AS last_played,
               cells[list_position(header, 'data_origin')] AS data_origin,
               cells[list_position(header, 'note')] AS note,
               list_transform(
                   list_filter(
                       range(1, len(header) + 1),
                       lambda i: header[i] NOT IN {_REQUIRED_COLUMNS_SQL}
                           OR list_position(header, header[i]) < i
                   ),
                   lambda i: cells[i]
               ) AS extras
        FROM (
            SELECT file_id, generate_subscripts(records, 1) - 1 AS row_no,
                   list_transform(unnest(records), lambda f: if(f IN ({_MISSING_TOKENS_SQL}), NULL, f)) AS cells
            FROM split
        ) JOIN files USING (file_id)
        WHERE row_no > 0
    )"""


def _parse_number_sql(column: str) -> str:
    pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    cast_expr = (
        f"try_cast(trunc(try_cast(trim({column}) AS DECIMAL(38, 18))) AS BIGINT)"
    )
    return (
        f"if(regexp_full_match({column}, '{pattern}'), {cast_expr}, NULL) AS {column}"
    )


_TYPED_CTE = rf"""{_LINES_CTE},
    typed AS MATERIALIZED (
        SELECT *, CASE WHEN incomplete THEN 'missing_value'
                       WHEN last_played IS NULL THEN 'bad_date'
                       WHEN user_id IS NULL OR song_id IS NULL OR play_count IS NULL
                           THEN 'bad_number'
                       WHEN play_count <= 0 THEN 'count_not_positive' END AS problem
        FROM (
            SELECT file_id, row_no, data_origin, note, extras,
                   user_id || song_id || play_count || last_played IS NULL AS incomplete,
                   {_parse_number_sql("user_id")}, {_parse_number_sql("song_id")}, {_parse_number_sql("play_count")},
                   if(regexp_full_match(
                          last_played, ' *\d{{4}}-\d\d-\d\d([ T]([01]\d|2[0-3]):\d\d:[0-5]\d)? *'),
                      try_cast(trim(last_played) AS TIMESTAMP), NULL) AS last_played
            FROM lines
        )
    )"""

# Defines ``verdicts`` (validation result per file) and ``loaded`` (rows of the accepted files).
LOADED_CTE = f"""{_TYPED_CTE},
    verdicts AS (
        SELECT file_id, received_at,
               CASE WHEN NOT list_has_all(header, {_REQUIRED_COLUMNS_SQL}) THEN 'missing_column'
                    WHEN bool_or(problem = 'missing_value') THEN 'missing_value'
                    WHEN bool_or(problem = 'bad_date') THEN 'bad_date'
                    WHEN bool_or(problem = 'bad_number') THEN 'bad_number'
                    WHEN bool_or(problem = 'count_not_positive') THEN 'count_not_positive'
                    ELSE 'accepted' END AS verdict
        FROM files LEFT JOIN typed USING (file_id) GROUP BY file_id, received_at, header
    ),
    loaded AS (
        SELECT file_id, min(row_no) AS row_no, user_id, song_id, play_count, last_played,
               data_origin, note, count(*) AS copies, len(extras) - list_count(extras) AS missing,
               count(*) OVER (PARTITION BY file_id, user_id, song_id) AS pair_rows
        FROM typed JOIN verdicts USING (file_id) WHERE verdict = 'accepted'
        GROUP BY file_id, user_id, song_id, play_count, last_played, data_origin, note, extras
    )"""

SCAN_EVENT_FILES = f"WITH {_LINES_CTE} SELECT * EXCLUDE (extras) FROM lines"

CHECK_REQUIRED_FIELDS = f"""
    WITH {_LINES_CTE},
    gaps AS (
        SELECT file_id, column_name, row_no
        FROM lines UNPIVOT INCLUDE NULLS (
            cell FOR column_name IN (user_id, song_id, play_count, last_played)
        )
        WHERE cell IS NULL
    )
    SELECT file_id, column_name, list_contains(header, column_name) AS is_present,
           if(is_present, count(row_no), NULL) AS missing_rows,
           if(is_present, min(row_no), NULL) AS first_missing_row
    FROM (SELECT file_id, header, unnest({_REQUIRED_COLUMNS_SQL}) AS column_name FROM files)
    LEFT JOIN gaps USING (file_id, column_name)
    GROUP BY file_id, column_name, header"""

CAST_EVENT_TYPES = f"""
    WITH {_TYPED_CTE}
    SELECT file_id, row_no, user_id, song_id, play_count, last_played, problem FROM typed"""

VALIDATE_EVENT_FILES = f"""
    WITH {LOADED_CTE},
    audits AS (
        SELECT file_id, coalesce(sum(copies), 0)::BIGINT AS raw_rows, count(row_no) AS clean_rows,
               raw_rows - clean_rows AS exact_duplicates_removed,
               count(*) FILTER (pair_rows > 1) AS rows_in_repeated_pairs,
               coalesce(sum(copies * missing), 0)::BIGINT AS missing_values
        FROM verdicts LEFT JOIN loaded USING (file_id) WHERE verdict = 'accepted' GROUP BY file_id
    )
    SELECT * EXCLUDE (received_at) FROM verdicts LEFT JOIN audits USING (file_id)"""

LOAD_EVENT_FILES = (
    f"WITH {LOADED_CTE} SELECT * EXCLUDE (copies, missing, pair_rows) FROM loaded"
)

FILE_FINGERPRINTS = """
    SELECT file_id, strlen(csv_text) AS size_bytes, sha256(csv_text) AS sha256,
           sha256(replace(csv_text, chr(13) || chr(10), chr(10))) AS sha256_lf,
           if(csv_text IS NULL, NULL, min(file_id) OVER (PARTITION BY csv_text)) AS first_file_id
    FROM event_files"""
