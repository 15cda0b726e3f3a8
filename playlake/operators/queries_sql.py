"""DuckDB reference queries that the tests use to verify the cleaning jobs' results."""

# Shared CTEs that normalize all missing values in the ship reports and lab samples to null.
NORMALIZED_REPORTS = """
WITH reports AS (
    SELECT * REPLACE (
        nullif(trim(ship_type, ' '), '') AS ship_type, nullif(trim(remark, ' '), '') AS remark,
        if(isfinite(speed_kn), speed_kn, NULL) AS speed_kn, if(isfinite(draft_m), draft_m, NULL) AS draft_m,
        if(isfinite(wind_ms), wind_ms, NULL) AS wind_ms, if(isfinite(wave_m), wave_m, NULL) AS wave_m,
        if(isfinite(fuel_t), fuel_t, NULL) AS fuel_t)
    FROM ship_reports
)"""

NORMALIZED_SAMPLES = """
WITH samples AS (
    SELECT * REPLACE (
        nullif(trim(site, ' '), '') AS site, nullif(trim(quality, ' '), '') AS quality,
        if(isfinite(ph), ph, NULL) AS ph, if(isfinite(salinity), salinity, NULL) AS salinity,
        if(isfinite(oxygen), oxygen, NULL) AS oxygen, if(isfinite(turbidity), turbidity, NULL) AS turbidity,
        if(isfinite(temp_c), temp_c, NULL) AS temp_c, if(isfinite(nitrate), nitrate, NULL) AS nitrate)
    FROM lab_samples
)"""

COMPLETE_REPORTS = (
    f"{NORMALIZED_REPORTS} SELECT DISTINCT * FROM reports WHERE COLUMNS(*) IS NOT NULL"
)

NULL_PATTERNS = f"""{NORMALIZED_REPORTS}
SELECT concat_ws(',',
           if(alarms IS NULL, 'alarms', NULL), if(draft_m IS NULL, 'draft_m', NULL),
           if(fuel_t IS NULL, 'fuel_t', NULL), if(hull_days IS NULL, 'hull_days', NULL),
           if(laden IS NULL, 'laden', NULL), if(remark IS NULL, 'remark', NULL),
           if(reported_at IS NULL, 'reported_at', NULL), if(ship_id IS NULL, 'ship_id', NULL),
           if(ship_type IS NULL, 'ship_type', NULL), if(speed_kn IS NULL, 'speed_kn', NULL),
           if(wave_m IS NULL, 'wave_m', NULL), if(wind_ms IS NULL, 'wind_ms', NULL)) AS null_columns,
       count(*) AS row_count, count(DISTINCT reports) AS distinct_rows, count(*) / sum(count(*)) OVER () AS row_share
FROM reports GROUP BY null_columns
"""

_VISIT_CELLS = r"""
WITH texts AS (SELECT form_id, nullif(trim(COLUMNS(* EXCLUDE form_id), ' '), '') FROM visit_forms),
forms AS (
    SELECT *,
        if(regexp_full_match(age, '[+-]?[0-9]{1,9}'), try_cast(age AS INT), NULL) AS years,
        if(regexp_full_match(weight_kg, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
           AND isfinite(try_cast(weight_kg AS DOUBLE)), try_cast(weight_kg AS DOUBLE), NULL) AS kilos,
        if(regexp_full_match(visit_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND visit_date >= '0001',
           try_cast(visit_date AS DATE), NULL) AS visited,
        CASE lower(smoker) WHEN 'true' THEN true WHEN 'false' THEN false END AS smokes
    FROM texts
)"""

TYPED_VISIT_FORMS = f"""{_VISIT_CELLS}
SELECT DISTINCT * FROM (
    SELECT form_id, years AS age, kilos AS weight_kg, visited AS visit_date, smokes AS smoker, details FROM forms
) WHERE COLUMNS(*) IS NOT NULL
"""

SCHEMA_VIOLATIONS = f"""{_VISIT_CELLS}
SELECT column_name,
       CASE WHEN cell IS NULL THEN 'missing' WHEN fits IS NULL THEN 'wrong_type'
            WHEN NOT fits THEN 'out_of_range' ELSE 'valid' END AS outcome,
       count(*) AS cell_count, min(cell) AS example
FROM (
    SELECT 'age' AS column_name, age AS cell, years BETWEEN 0 AND 120 AS fits FROM forms
    UNION ALL SELECT 'weight_kg', weight_kg, kilos BETWEEN 1 AND 500 FROM forms
    UNION ALL SELECT 'visit_date', visit_date, if(visited IS NULL, NULL, true) FROM forms
    UNION ALL SELECT 'smoker', smoker, if(smokes IS NULL, NULL, true) FROM forms
) GROUP BY ALL
"""
