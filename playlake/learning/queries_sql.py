"""DuckDB reference queries used to test the feature tables and per-ship linear fits."""

from playlake.operators.queries_sql import NORMALIZED_REPORTS, NORMALIZED_SAMPLES

FEATURE_ROLES = f"""{NORMALIZED_REPORTS},
counts AS (
    UNPIVOT (SELECT [count(*) - count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM reports)
    ON COLUMNS(*) INTO NAME column_name VALUE found
)
SELECT column_name,
       CASE WHEN column_name = 'fuel_t' THEN 'target' WHEN column_name IN ('report_id', 'ship_id') THEN 'identifier'
            WHEN found[2] = 0 THEN 'left_out' WHEN column_name NOT IN ('ship_type', 'remark') THEN 'numeric'
            WHEN found[2] > 1000 THEN 'left_out' ELSE 'category' END AS feature_role,
       found[1] AS null_count, found[2] AS distinct_count,
       (CASE feature_role WHEN 'category' THEN found[2] WHEN 'numeric' THEN 1 ELSE 0 END)::INT AS width
FROM counts
"""

FEATURE_VECTORS = f"""{NORMALIZED_SAMPLES},
known AS (
    SELECT *,
           (SELECT list(DISTINCT site ORDER BY site) FROM samples WHERE site IS NOT NULL) AS sites,
           (SELECT list(DISTINCT quality ORDER BY quality) FROM samples WHERE quality IS NOT NULL) AS labels
    FROM (SELECT DISTINCT * FROM samples)
)
SELECT sample_id,
       if(len(sites) > 1000, [], list_transform(sites, lambda name: (name = site)::DOUBLE))
           || [ph, salinity, oxygen, turbidity, temp_c, stable::DOUBLE] AS features,
       list_position(labels, quality) - 1 AS label_index
FROM known
WHERE COLUMNS(['site', 'ph', 'salinity', 'oxygen', 'turbidity', 'temp_c', 'stable']) IS NOT NULL
"""

LINEAR_FIT_PER_SHIP = """
SELECT ship_id, count(x) AS row_count,
       if(min(x) < max(x), regr_slope(y, x), NULL) AS slope,
       if(min(x) < max(x), regr_intercept(y, x), NULL) AS intercept,
       if(min(x) < max(x) AND min(y) < max(y), regr_r2(y, x), NULL) AS r2
FROM (
    SELECT ship_id, isfinite(speed_kn) AND isfinite(fuel_t) AS usable,
           if(usable, speed_kn, NULL) AS x, if(usable, fuel_t, NULL) AS y
    FROM ship_reports WHERE ship_id IS NOT NULL
) GROUP BY ship_id
"""
