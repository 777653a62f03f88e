"""SQL fragments shared by the DuckDB reference queries."""

from termfit.sources.tables import EXAMPLE_WIDTH

WHITESPACE_SQL = r"\t-\r\x1c-\x1f\x85\p{Z}"

DECIMAL_SQL = r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"

TERM_LIST_SQL = rf"""list_filter(
    list_transform(regexp_split_to_array(coalesce(text, ''), '[{WHITESPACE_SQL}]'),
                   lambda token: regexp_replace(lower(token), '\PL', '', 'g')),
    lambda term: term <> '')"""

# CTEs to append to a WITH clause that defines texts(id, text).
TFIDF_STEPS_SQL = f"""
occurrences AS (SELECT id, unnest({TERM_LIST_SQL}) AS term FROM texts),
counts AS (SELECT id, term, count(*) AS tf FROM occurrences GROUP BY ALL),
idfs AS (
    SELECT term, count(*) AS df, ln((SELECT count(*) FROM texts) / count(*)) AS idf
    FROM counts GROUP BY term),
scores AS (SELECT id, term, tf, tf * idf AS score FROM counts JOIN idfs USING (term)),
units AS (
    SELECT id, term, score / nullif(sqrt(sum(score * score) OVER (PARTITION BY id)), 0) AS weight
    FROM scores QUALIFY weight IS NOT NULL)"""

DOCUMENTS_SQL = (
    f"texts AS (SELECT doc_id AS id, text FROM documents), {TFIDF_STEPS_SQL}"
)

CORPUS_SQL = f"""
texts AS (SELECT file_id AS id, coalesce(folder, '') AS folder, body AS text FROM corpus_files),
{TFIDF_STEPS_SQL},
folder_scores AS (
    SELECT folder, term, sum(tf)::BIGINT AS tf, sum(tf) * any_value(idf) AS score
    FROM counts JOIN texts USING (id) JOIN idfs USING (term) GROUP BY ALL),
folder_units AS (
    SELECT folder, term,
           score / nullif(sqrt(sum(score * score) OVER (PARTITION BY folder)), 0) AS weight
    FROM folder_scores QUALIFY weight IS NOT NULL),
search_scores AS (
    SELECT search_id, term, count(*) * any_value(idf) AS score
    FROM (SELECT search_id, unnest({TERM_LIST_SQL}) AS term
          FROM (SELECT search_id, search_text AS text FROM search_texts))
    JOIN idfs USING (term) GROUP BY ALL),
search_units AS (
    SELECT search_id, term,
           score / nullif(sqrt(sum(score * score) OVER (PARTITION BY search_id)), 0) AS weight
    FROM search_scores QUALIFY weight IS NOT NULL),
writes AS (
    SELECT DISTINCT change_id, changed_at, body AS text FROM corpus_changes WHERE NOT is_deleted),
write_occurrences AS (SELECT change_id, changed_at, unnest({TERM_LIST_SQL}) AS term FROM writes),
write_scores AS (
    SELECT change_id, term, count(*) * any_value(idf) AS score
    FROM write_occurrences JOIN idfs USING (term) GROUP BY ALL),
write_units AS (
    SELECT change_id, term,
           score / nullif(sqrt(sum(score * score) OVER (PARTITION BY change_id)), 0) AS weight
    FROM write_scores QUALIFY weight IS NOT NULL)"""

CURRENT_CORPUS_SQL = f"""
last_changes AS (
    SELECT * FROM corpus_changes
    QUALIFY row_number() OVER (PARTITION BY file_id ORDER BY changed_at DESC, change_id DESC) = 1),
texts AS (
    SELECT file_id AS id, body AS text FROM corpus_files ANTI JOIN last_changes USING (file_id)
    UNION ALL SELECT file_id, body FROM last_changes WHERE NOT is_deleted),
{TFIDF_STEPS_SQL}"""

SCORE_LINES_SQL = rf"""
matched AS (
    SELECT *, regexp_extract(line_text,
        '^[ \t]*\([ \t]*u?''((?:[^''\\]|\\x[[:xdigit:]]{{2}}|\\u[[:xdigit:]]{{4}}'
        || '|\\U[[:xdigit:]]{{8}})*)''[ \t]*,[ \t]*([+-]?[0-9]+L|{DECIMAL_SQL})[ \t]*\)[ \t]*$',
        ['quoted', 'number']) AS pieces
    FROM score_lines),
decoded AS (
    SELECT line_id, score_path, kind, try_cast(rtrim(pieces.number, 'L') AS DOUBLE) AS number,
           list_transform(
               regexp_extract_all(pieces.quoted, '(?s)\\x..|\\u....|\\U........|.'),
               lambda c: CASE WHEN c[1] = '\' THEN try_cast('0x' || c[3:] AS BIGINT)
                              ELSE unicode(c) END) AS codes,
           list_filter(codes, lambda c: c < 55296 OR c BETWEEN 57344 AND 1114111) AS legal_codes,
           coalesce(isfinite(number) AND codes = legal_codes, false) AS is_valid
    FROM matched),
parsed AS (
    SELECT line_id, score_path, kind, is_valid,
           CASE WHEN is_valid THEN coalesce(
               array_to_string(list_transform(legal_codes, lambda c: chr(c::INT)), ''), '')
           END AS term,
           CASE WHEN is_valid THEN number END AS score
    FROM decoded),
pairs AS (SELECT score_path, kind, term, score FROM parsed WHERE is_valid)"""

# Parses the `text` column as comma-separated finite decimals; null if any field is invalid.
NUMBER_LIST_SQL = rf"""CASE WHEN list_bool_and(list_transform(string_split(text, ','),
        lambda field: regexp_full_match(field, '[\t-\r ]*{DECIMAL_SQL}[\t-\r ]*')
            AND coalesce(isfinite(try_cast(regexp_extract(field, '[!-~]+') AS DOUBLE)), false)))
    THEN list_transform(string_split(text, ','),
        lambda field: try_cast(regexp_extract(field, '[!-~]+') AS DOUBLE)) END"""

EXAMPLE_LINES_SQL = f"""
numbered AS (
    SELECT *, {NUMBER_LIST_SQL} AS numbers FROM (SELECT *, line_text AS text FROM example_lines)),
expected AS (
    SELECT len(numbers) AS n_fields FROM numbered WHERE len(numbers) > 1
    GROUP BY ALL ORDER BY count(*) DESC, n_fields LIMIT 1),
csv_rows AS (
    SELECT line_id, file_path, data_split,
           CASE WHEN numbers IS NULL THEN 'bad_number'
                WHEN len(numbers) = n_fields THEN 'ok' ELSE 'bad_width' END AS status,
           CASE WHEN status = 'ok' THEN numbers[:-2] END AS features,
           CASE WHEN status = 'ok' THEN numbers[-1] END AS label
    FROM numbered LEFT JOIN expected ON true)"""

SAVES_SQL = f"""
saves AS (
    SELECT model_id, beta_path, {NUMBER_LIST_SQL} AS beta
    FROM (SELECT *, beta_text AS text FROM beta_files) WHERE beta IS NOT NULL)"""

EXAMPLES_SQL = f"""{SAVES_SQL},
models AS (SELECT model_id, beta FROM saves WHERE len(beta) = {EXAMPLE_WIDTH}),
latest AS (SELECT * FROM models ORDER BY model_id DESC LIMIT 1),
checked AS MATERIALIZED (
    SELECT *, CASE WHEN len(features) = {EXAMPLE_WIDTH}
                    AND len(list_filter(features, lambda v: isfinite(v))) = {EXAMPLE_WIDTH}
                   THEN features END AS x
    FROM examples),
usable AS (SELECT * FROM checked WHERE x IS NOT NULL AND isfinite(label)),
residuals AS (SELECT *, label - list_dot_product(x, beta) AS residual FROM usable, models),
latest_residuals AS (SELECT * FROM residuals SEMI JOIN latest USING (model_id))"""
