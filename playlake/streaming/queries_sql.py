"""DuckDB reference queries over full tables that the tests use to verify the streaming aggregates."""

from playlake.operators.queries_sql import COMPLETE_REPORTS
from playlake.sources.queries_sql import TEXT_ROWS

FOLDER_TOTALS = f"""{TEXT_ROWS}
SELECT dir_path, count(*) FILTER (is_kept) AS loaded_rows, count(*) FILTER (NOT is_kept) AS rejected_lines,
       coalesce(sum(amount) FILTER (is_kept), 0)::BIGINT AS amount_sum
FROM text_rows GROUP BY dir_path
"""

CLEANED_REPORTS_BY_DAY = f"""
SELECT reported_at::DATE AS report_day, ship_type, count(*) AS row_count, count(DISTINCT ship_id) AS ship_count,
       sum(fuel_t) AS fuel_sum
FROM ({COMPLETE_REPORTS}) GROUP BY ALL
"""

ANALYSIS_PROGRESS = """
SELECT database_id, analysis_id, count(*) AS record_count, max(inserted_at) AS last_at,
       last(dir_path ORDER BY inserted_at, record_id) FILTER (dir_path IS NOT NULL) AS last_folder,
       last(kind IS NOT DISTINCT FROM 'metadata' ORDER BY inserted_at, record_id) AS ended,
       count(*) FILTER (kind = 'metadata') AS times_ended
FROM analysis_records GROUP BY ALL
"""
