"""DuckDB reference queries for the corpus query columns that SQL can reproduce exactly."""

_WORDS_EXPR = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"
_LOWERCASE_TEXT_EXPR = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)
_LOWERCASE_WORDS_SQL = f"""
SELECT doc_id, {_WORDS_EXPR} AS words FROM (SELECT doc_id, {_LOWERCASE_TEXT_EXPR} AS text FROM documents)
"""

FIXED_SECRET_COUNTS = r"""
SELECT doc_id,
  len(list_filter(regexp_extract_all(text,
    '(?i)(password|passwd|secret|token|api_?key)["'']? *[:=] *["'']?([A-Za-z0-9+/_.=-]+)', 2),
    lambda value: length(value) >= 12)) AS n_assign,
  len(regexp_extract_all(text, 'AKIA[A-Z0-9]{14,}')) AS n_access,
  len(regexp_extract_all(text, '[0-9a-f]{16,}')) AS n_hex
FROM (SELECT doc_id, coalesce(text, '') AS text FROM documents)
"""

WORD_PAIR_COUNTS = f"""
SELECT doc_id,
  CASE WHEN len(words) < 2 THEN len(words) ELSE list_unique(
    list_transform(range(1, len(words)), lambda i: words[i] || ' ' || words[i + 1])
  ) END AS n_shingles
FROM ({_LOWERCASE_WORDS_SQL})
"""

SOURCE_SIZES = f"""
SELECT doc_id, size, sum(size) OVER (PARTITION BY source)::BIGINT AS source_size
FROM (SELECT doc_id, source, len({_WORDS_EXPR}) AS size FROM documents)
"""

HELD_OUT_TRIGRAM_SCORES = f"""
WITH texts AS ({_LOWERCASE_WORDS_SQL}),
words AS (SELECT doc_id, unnest(words) AS w3, generate_subscripts(words, 1) AS place FROM texts),
grams AS (
  SELECT *, lag(w3) OVER earlier AS w2, lag(w3, 2) OVER earlier AS w1
  FROM words WINDOW earlier AS (PARTITION BY doc_id ORDER BY place)),
counts AS (
  SELECT doc_id, place,
    greatest(count(*) OVER () - count(*) OVER (PARTITION BY doc_id), 1) AS c0,
    count(w3) OVER (PARTITION BY w3) - count(w3) OVER (PARTITION BY doc_id, w3) AS c1,
    count(w2) OVER (PARTITION BY w2, w3) - count(w2) OVER (PARTITION BY doc_id, w2, w3) AS c2,
    count(w1) OVER (PARTITION BY w1, w2, w3)
      - count(w1) OVER (PARTITION BY doc_id, w1, w2, w3) AS c3
  FROM grams),
scores AS (
  SELECT doc_id, c1, least(place, 3) - sign(c1) - sign(c2) - sign(c3) AS dropped,
    CASE WHEN c3 > 0 THEN c3 / lag(c2) OVER earlier
         WHEN c2 > 0 THEN c2 / lag(c1) OVER earlier
         ELSE greatest(c1, 1) / c0 END AS frequency
  FROM counts WINDOW earlier AS (PARTITION BY doc_id ORDER BY place))
SELECT doc_id, count(c1) AS n_words, count(*) FILTER (c1 = 0) AS n_unknown,
  coalesce(sum(dropped), 0)::BIGINT AS n_backoffs,
  coalesce(sum(log10(frequency) + dropped * log10(0.4)), 0) AS log10_score
FROM texts LEFT JOIN scores USING (doc_id) GROUP BY doc_id
"""
