"""DuckDB reference SQL that the tests use to verify the playbook queries."""

from playlake.sources.queries_sql import CURRENT_FILES, TEXT_ROWS

_JOBS = """
listed AS (
    SELECT * EXCLUDE job, job IS NULL AS is_absent, job.*,
           lower(database_id) || '/analysis-' || lower(analysis_id) AS base
    FROM (SELECT * EXCLUDE (jobs, nodes, connections, metadata), generate_subscripts(jobs, 1)::INT AS job_index,
                 unnest(jobs) AS job FROM playbooks)
),
winners AS (
    SELECT *, min(job_index) OVER same AS first_index, (count(*) OVER same - 1)::INT AS overridden,
           first(column_name) OVER (same ORDER BY job_index) AS first_column,
           CASE title WHEN 'data-load' THEN 'loaded' WHEN 'cleaning' THEN 'cleaned'
                      WHEN 'classification' THEN 'classified' WHEN 'regression' THEN 'regressed'
                      WHEN 'clustering' THEN 'clustered' END AS word,
           base || '/' || word || '-' || step AS folder
    FROM listed WHERE step IS NOT NULL
    WINDOW same AS (PARTITION BY submission_id, step) QUALIFY job_index = max(job_index) OVER same
),
links AS (
    SELECT * FROM (SELECT submission_id, step, job_id, generate_subscripts(next_steps, 1)::INT AS place,
                          unnest(next_steps) AS target FROM winners)
    WHERE target <> 0
)"""

_LOADS = f"""{_JOBS},
loads AS (
    SELECT *, if(base || '/raw-' || job_id IN (SELECT dir_path FROM files), base || '/raw-' || job_id, base || '/raw')
              AS raw_path
    FROM winners WHERE title = 'data-load' AND base IS NOT NULL
)"""

_IS_LATEST = """submission_id IN (
    SELECT max_by(submission_id, (received_at, submission_id)) FROM playbooks
    GROUP BY lower(database_id), lower(analysis_id)
)"""

RAW_FOLDERS = f"""{CURRENT_FILES}, {_LOADS}
SELECT submission_id, step, raw_path, count(file_path) AS file_count, max(uploaded_at) AS last_uploaded_at
FROM loads LEFT JOIN files ON dir_path = raw_path GROUP BY ALL
"""

LOADED_TEXT_ROWS = f"""{TEXT_ROWS}, {_LOADS}
SELECT folder AS dir_path, upload_id, line_no, name, age, amount
FROM loads JOIN text_rows ON text_rows.dir_path = raw_path
WHERE is_kept AND {_IS_LATEST}
"""

JOBS_TABLE = rf"""WITH {_JOBS}
SELECT submission_id, job_index, lower(database_id) AS database_id, lower(analysis_id) AS analysis_id,
       if(regexp_full_match(analysis_datetime, '\d{{4}}-\d\d-\d\d \d\d:\d\d:\d\d:\d{{3}}'),
          try_strptime(analysis_datetime, '%Y-%m-%d %H:%M:%S:%g'), NULL) AS analysis_time,
       automodel, job_id, step, from_step, next_steps, title, save, files, dataset_name,
       max_shrink, algorithm, column_name
FROM listed WHERE NOT is_absent
"""

NODES_TABLE = """
SELECT submission_id, node_index, node.node_id, node.node_type, node.caption, node.field_name,
       node.place.top_px, node.place.left_px,
       coalesce(len(list_filter(connections, lambda link: link.to_id = node.node_id)), 0)::INT AS links_in,
       coalesce(len(list_filter(connections, lambda link: link.from_id = node.node_id)), 0)::INT AS links_out
FROM (SELECT submission_id, connections, generate_subscripts(nodes, 1)::INT AS node_index, unnest(nodes) AS node
      FROM playbooks)
WHERE node IS NOT NULL
"""

EFFECTIVE_STEP_JOBS = f"""WITH {_JOBS}
SELECT submission_id, step, job_index, job_id, title, from_step, overridden,
       if(from_step = 0, row_number() OVER (PARTITION BY submission_id, from_step ORDER BY first_index), NULL)::INT
           AS start_order
FROM winners
"""

STEP_FOLDERS = f"""WITH {_JOBS}
SELECT job.submission_id, job.step,
       if(job.title <> 'data-load' AND job.from_step <> 0, parent.folder, NULL) AS input_path,
       job.folder AS output_path
FROM winners job LEFT JOIN winners parent ON parent.submission_id = job.submission_id AND parent.step = job.from_step
WHERE job.folder IS NOT NULL
"""

VISUALIZE_MESSAGES = f"""WITH {_JOBS}
SELECT job.submission_id, job.step, parent.folder AS dir_path, parent.title AS job_kind,
       lower(parent.first_column) AS column_name
FROM winners job JOIN winners parent ON parent.submission_id = job.submission_id AND parent.step = job.from_step
WHERE job.title = 'visualize' AND parent.word IS NOT NULL
"""

EXECUTION_ORDER = f"""WITH RECURSIVE {_JOBS},
visits AS (
    SELECT submission_id, step, [step] AS path, [first_index] AS places FROM winners WHERE from_step = 0
    UNION ALL
    SELECT submission_id, target, path || [target], places || [place]
    FROM visits JOIN links USING (submission_id, step)
    JOIN (SELECT submission_id, step AS target FROM winners) USING (submission_id, target)
    WHERE NOT list_contains(path, target)
)
SELECT submission_id, (row_number() OVER (PARTITION BY submission_id ORDER BY places))::INT AS run_order, step,
       (len(path) - 1)::INT AS depth, path[-2] AS caller_step
FROM visits
"""

_MODEL_JOBS = "title IN ('classification', 'regression', 'clustering')"
_IS_KNOWN = "EXISTS (FROM algorithms a WHERE a.algorithm = job.algorithm AND a.title = job.title)"

ALGORITHM_CHOICES = f"""WITH {_JOBS}
SELECT submission_id, step, title, algorithm AS requested,
       CASE WHEN is_known THEN algorithm WHEN algorithm IS NULL THEN if_absent END AS strict_algorithm,
       if(is_known, algorithm, if_unknown) AS lenient_algorithm, algorithm IS NOT NULL AND NOT is_known AS substituted
FROM (SELECT *, {_IS_KNOWN} AS is_known FROM winners job)
JOIN (VALUES ('classification', 'logistic regression', 'decision tree classifier'),
             ('regression', 'linear regression', 'decision tree regression'),
             ('clustering', 'k-means clustering', 'k-means clustering')) fallbacks (title, if_absent, if_unknown)
USING (title)
"""

JOB_VALIDATION_ERRORS = f"""WITH {_JOBS}
SELECT submission_id, 0 AS job_index, 'no_id' AS fault FROM playbooks
WHERE coalesce(database_id, '') = '' OR coalesce(analysis_id, '') = ''
UNION ALL SELECT submission_id, 0, 'no_jobs' FROM playbooks WHERE coalesce(len(jobs), 0) = 0
UNION ALL SELECT submission_id, job_index, 'no_step' FROM listed WHERE step IS NULL
UNION ALL SELECT submission_id, job_index, 'overridden' FROM listed ANTI JOIN winners USING (submission_id, job_index)
WHERE step IS NOT NULL
UNION ALL SELECT submission_id, job_index, 'unknown_title' FROM listed
WHERE NOT coalesce({_MODEL_JOBS} OR title IN ('data-load', 'cleaning', 'visualize'), false)
UNION ALL SELECT submission_id, job_index, 'bad_shrink' FROM listed
WHERE title = 'cleaning' AND (isnan(max_shrink) OR max_shrink < 0 OR max_shrink > 1)
UNION ALL SELECT submission_id, job_index, 'no_column' FROM listed
WHERE {_MODEL_JOBS} AND trim(coalesce(column_name, ''), ' ') = ''
UNION ALL SELECT submission_id, job_index, 'unknown_algorithm' FROM listed job
WHERE {_MODEL_JOBS} AND algorithm IS NOT NULL AND NOT {_IS_KNOWN}
"""

CANVAS_DIFFERENCES = f"""WITH {_JOBS},
pairs AS (
    SELECT links.submission_id, links.job_id AS from_id, winners.job_id AS to_id, 'jobs_only' AS side
    FROM links JOIN winners ON winners.submission_id = links.submission_id AND winners.step = target
    UNION
    SELECT submission_id, link.from_id, link.to_id, 'canvas_only'
    FROM (SELECT submission_id, unnest(connections) AS link FROM playbooks)
)
SELECT submission_id, from_id, to_id, min(side) AS side FROM pairs
WHERE from_id IS NOT NULL AND to_id IS NOT NULL GROUP BY ALL HAVING count(*) = 1
"""

UNUSED_UPLOADS = f"""{CURRENT_FILES}, {_LOADS}
SELECT * FROM (
    SELECT upload_id, uploads.file_path,
           CASE WHEN dir_path IS NULL THEN 'replaced'
                WHEN ending NOT IN ('txt', 'csv', 'tsv', 'jsonl') THEN 'unknown_format'
                WHEN dir_path NOT IN (SELECT raw_path FROM loads WHERE {_IS_LATEST}) THEN 'no_reader' END AS reason,
           coalesce(lines, 0) AS line_count, coalesce(bytes, 0)::BIGINT AS text_bytes
    FROM uploads LEFT JOIN files USING (upload_id)
    LEFT JOIN (SELECT upload_id, count(*) AS lines, sum(strlen(line_text)) AS bytes FROM raw_lines GROUP BY ALL)
    USING (upload_id)
) WHERE reason IS NOT NULL
"""
