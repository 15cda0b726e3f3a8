"""DuckDB SQL reference queries that the tests use to verify the record and storage reports."""

SUMMARY_BY_KIND = """
SELECT database_id, analysis_id, coalesce(directory_kind, kind, 'unknown') AS record_kind, count(*) AS record_count,
       count(DISTINCT dir_path) AS folder_count, min(inserted_at) AS first_at, max(inserted_at) AS last_at
FROM analysis_records GROUP BY ALL
"""

LAST_METADATA = """
SELECT database_id, analysis_id, unnest(map_keys(metadata)) AS entry_key, unnest(map_values(metadata)) AS entry_value,
       inserted_at AS ended_at, times_ended
FROM (
    SELECT *, count(*) OVER analysis AS times_ended FROM analysis_records WHERE kind = 'metadata'
    WINDOW analysis AS (PARTITION BY database_id, analysis_id)
    QUALIFY row_number() OVER (analysis ORDER BY inserted_at DESC, record_id DESC) = 1
)
"""

FOLDER_KINDS = """
SELECT DISTINCT dir_path, string_split(string_split(dir_path, '/')[3], '-')[1] AS word,
       CASE WHEN word = 'loaded' THEN 'data-load' WHEN word = 'cleaned' THEN 'cleaning'
            WHEN word = 'classified' THEN 'classification' WHEN word = 'regressed' THEN 'regression'
            WHEN word IS NOT NULL THEN 'clustering' END AS job_kind,
       coalesce(job_kind = 'clustering' AND word <> 'clustered', false) AS by_default
FROM analysis_records WHERE dir_path IS NOT NULL
"""

_OBJECTS = """
WITH objects AS (SELECT * FROM (SELECT string_split(object_path, '/') AS pieces, size_bytes FROM store_objects)
                 WHERE len(pieces) > 3)"""

FOLDER_AUDIT = f"""{_OBJECTS},
found AS (
    SELECT array_to_string(pieces[:3], '/') AS dir_path, count_if(is_data) AS files,
           sum(size_bytes) FILTER (is_data) AS bytes, bool_or(pieces[4:] = ['_SUCCESS']) AS marked
    FROM (SELECT *, len(pieces) = 4 AND pieces[4][1] NOT IN ('', '_', '.') AS is_data FROM objects) GROUP BY ALL
),
recorded AS (
    SELECT DISTINCT dir_path, true AS is_recorded FROM analysis_records
    WHERE dir_path IS NOT NULL AND directory_kind IS DISTINCT FROM 'raw-data'
)
SELECT dir_path,
       CASE WHEN is_recorded IS NULL THEN 'unrecorded' WHEN files IS NULL THEN 'lost'
            WHEN files = 0 THEN 'empty' ELSE 'ok' END AS verdict,
       coalesce(files, 0)::BIGINT AS data_files, coalesce(bytes, 0)::BIGINT AS data_bytes,
       coalesce(marked, false) AS marker_left
FROM found FULL JOIN recorded USING (dir_path)
"""

STORAGE_TOTALS = f"""{_OBJECTS}
SELECT CASE grouping(database_id, folder_word) WHEN 0 THEN 'word' WHEN 1 THEN 'user' ELSE 'all' END AS grain,
       database_id, folder_word, count(DISTINCT pieces[:2]) AS analysis_count, count(*) AS object_count,
       sum(size_bytes)::BIGINT AS total_bytes
FROM (SELECT *, pieces[1] AS database_id, string_split(pieces[3], '-')[1] AS folder_word FROM objects)
GROUP BY ROLLUP (database_id, folder_word) HAVING count(*) > 0
"""
