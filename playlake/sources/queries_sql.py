"""DuckDB reference queries that the tests use to verify the loading jobs."""

# Shared CTEs: the latest upload per path, and the parsed lines of the text files among them.
CURRENT_FILES = r"""
WITH files AS (
    SELECT *, regexp_extract(file_path, '(?s)^(.*)/', 1) AS dir_path,
           lower(regexp_extract(file_path, '\.([^.]*)$', 1)) AS ending
    FROM uploads
    QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY uploaded_at DESC, upload_id DESC) = 1
)"""

TEXT_ROWS = f"""{CURRENT_FILES},
text_rows AS (
    SELECT file_path, dir_path, upload_id, line_no, len(fields) = 3 AS is_kept, nullif(fields[1], '') AS name,
           if(regexp_full_match(fields[2], '[+-]?[0-9]{{1,9}}'), try_cast(fields[2] AS INT), NULL) AS age,
           if(regexp_full_match(fields[3], '[+-]?[0-9]{{1,9}}'), try_cast(fields[3] AS INT), NULL) AS amount
    FROM (SELECT *, string_split(line_text, ' ') AS fields FROM files JOIN raw_lines USING (upload_id))
    WHERE ending = 'txt'
)"""

_CSV_FIELD = '("(?:[^"]|"")*"|[^",]*)'
_FILES_WITH_HEADERS = f"""{CURRENT_FILES},
split_lines AS (
    SELECT upload_id, line_no, CASE
        WHEN ending = 'tsv' THEN string_split(line_text, chr(9))
        WHEN regexp_full_match(',' || line_text, '(?:,{_CSV_FIELD})*') THEN list_transform(
            regexp_extract_all(',' || line_text, ',{_CSV_FIELD}', 1),
            lambda field: if(field[1] = '"', replace(field[2:-2], '""', '"'), field))
        END AS fields
    FROM files JOIN raw_lines USING (upload_id)
    WHERE ending IN ('csv', 'tsv') AND line_text <> ''
),
headers AS (
    SELECT file_path, dir_path, f.upload_id, list_transform(fields, lambda name: lower(trim(name, ' '))) AS names,
           CASE WHEN line_no IS NULL THEN 'no_header' WHEN fields IS NULL THEN 'bad_quotes'
                WHEN list_contains(names, '') THEN 'empty_name' WHEN list_unique(names) < len(names) THEN 'name_twice'
                ELSE 'ok' END AS verdict
    FROM files f LEFT JOIN (FROM split_lines WHERE line_no = 1) s ON s.upload_id = f.upload_id
    WHERE ending IN ('csv', 'tsv')
),
folder_columns AS (SELECT DISTINCT dir_path, unnest(names) AS column_name FROM headers WHERE verdict = 'ok'),
cells AS (
    SELECT dir_path, upload_id, line_no, unnest(names) AS column_name, unnest(fields) AS cell
    FROM headers JOIN split_lines USING (upload_id)
    WHERE verdict = 'ok' AND line_no <> 1 AND len(fields) = len(names)
)"""

CELLS_OF_FILES_WITH_HEADERS = f"{_FILES_WITH_HEADERS} SELECT upload_id, line_no, column_name, nullif(cell, '') AS cell FROM cells"

FOLDER_SCHEMAS = rf"""{_FILES_WITH_HEADERS}
SELECT dir_path, column_name, CASE
    WHEN bool_and(lower(cell) IN ('true', 'false')) THEN 'boolean'
    WHEN bool_and(regexp_full_match(cell, '[+-]?[0-9]{{1,18}}')) THEN 'bigint'
    WHEN bool_and(regexp_full_match(cell, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')) THEN 'double'
    WHEN bool_and(coalesce(strftime(try_cast(cell AS DATE), '%Y-%m-%d'), '') = cell AND len(cell) = 10) THEN 'date'
    ELSE 'string' END AS column_type,
    count(cell) AS cell_count
FROM folder_columns
LEFT JOIN (SELECT dir_path, column_name, nullif(trim(cell, ' '), '') AS cell FROM cells) USING (dir_path, column_name)
GROUP BY dir_path, column_name
"""

HEADER_REPORT = f"""{_FILES_WITH_HEADERS}
SELECT file_path, upload_id, verdict, if(verdict = 'ok', len(names), NULL)::INT AS column_count,
       if(verdict = 'ok', list_filter(known, lambda name: NOT list_contains(names, name)), NULL) AS missing_columns
FROM headers
LEFT JOIN (SELECT dir_path, list(column_name ORDER BY column_name) AS known FROM folder_columns GROUP BY dir_path)
USING (dir_path)
"""
