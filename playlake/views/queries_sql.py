"""DuckDB reference queries that the tests use to verify the exact (non-approximate) chart tables."""

from itertools import combinations

from playlake.views.queries import SHIP_MEASURES

HISTOGRAMS = """
WITH cells AS (
    SELECT *, min(number) OVER same AS low, max(number) OVER same - min(number) OVER same AS span
    FROM (
        UNPIVOT (SELECT speed_kn, draft_m, wind_ms, wave_m, hull_days, fuel_t, alarms FROM ship_reports)
        ON COLUMNS(*) INTO NAME column_name VALUE number
    )
    WHERE isfinite(number) WINDOW same AS (PARTITION BY column_name)
),
bins AS (
    SELECT *, unnest(range(if(span = 0, 1, 10)))::INT AS bin FROM (SELECT DISTINCT column_name, low, span FROM cells)
),
counts AS (
    SELECT column_name, if(span = 0, 0, least(9, floor((number - low) / span * 10)))::INT AS bin, count(*) AS found
    FROM cells GROUP BY ALL
)
SELECT column_name, bin, low + bin * span / 10 AS low_edge, low + (bin + 1) * span / 10 AS high_edge,
       coalesce(found, 0) AS row_count
FROM bins LEFT JOIN counts USING (column_name, bin)
"""

TOP_VALUES = """
SELECT column_name, (row_number() OVER (same ORDER BY count(*) DESC, value_text))::INT AS place, value_text,
       count(*) AS row_count, count(*) / sum(count(*)) OVER same AS row_share
FROM (
    UNPIVOT (SELECT COLUMNS(['ship_id', 'ship_type', 'laden', 'remark'])::VARCHAR FROM ship_reports)
    ON COLUMNS(*) INTO NAME column_name VALUE value_text
)
GROUP BY column_name, value_text WINDOW same AS (PARTITION BY column_name) QUALIFY place <= 10
"""

_NUMBER_PROFILE = """
SELECT '{name}' AS column_name, count(*) AS row_count, count(*) - count(x) AS missing_count,
       count(DISTINCT x) AS distinct_count, min(x) AS min_value, max(x) AS max_value, avg(x) AS mean_value,
       stddev_samp(x) AS deviation
FROM (SELECT if(isfinite({name}), {name}, NULL) AS x FROM lab_samples)
"""
_OTHER_PROFILE = """
SELECT '{name}', count(*), count(*) - count(x), count(DISTINCT x), NULL, NULL, NULL, NULL
FROM (SELECT if(trim({name}::VARCHAR, ' ') <> '', {name}, NULL) AS x FROM lab_samples)
"""
COLUMN_PROFILE = "UNION ALL".join(
    [
        _NUMBER_PROFILE.format(name=name)
        for name in ("ph", "salinity", "oxygen", "turbidity", "temp_c", "nitrate")
    ]
    + [_OTHER_PROFILE.format(name=name) for name in ("site", "stable", "quality")]
)

_CORRELATION = """
SELECT '{x}' AS column_name, '{y}' AS other_column, count(*) AS row_count,
       if(min({x}) < max({x}) AND min({y}) < max({y}), corr({x}, {y}), NULL) AS correlation
FROM ship_reports WHERE isfinite({x}) AND isfinite({y})
"""
CORRELATIONS = "UNION ALL".join(
    _CORRELATION.format(x=x, y=y) for x, y in combinations(SHIP_MEASURES, 2)
)
