"""DuckDB SQL stating the result of the record-level jobs."""

from propgrid.plans.common_sql import CURRENT_RECORDS, LEVELS

LATEST_PROPERTY_RECORDS = CURRENT_RECORDS

ACCEPTED_PROPERTY_RECORDS = """
SELECT *, TRUE AS ingest_ok FROM property_records
WHERE lat IS NOT NULL AND lon IS NOT NULL AND NOT isnan(lat) AND NOT isnan(lon)
  AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180 AND NOT (lat = 0 AND lon = 0)
"""

DUPLICATE_PROPID_REPORT = """
WITH g AS (
  SELECT propid, COUNT(*) AS n_rows, MIN(load_ts) AS first_load, MAX(load_ts) AS last_load,
         COUNT(DISTINCT condition_cat) + MAX(CASE WHEN condition_cat IS NULL THEN 1 ELSE 0 END) AS n_labels
  FROM property_records GROUP BY propid HAVING COUNT(*) > 1),
d AS (SELECT propid, COUNT(*) AS n_distinct FROM (SELECT DISTINCT * FROM property_records) GROUP BY propid)
SELECT g.propid, g.n_rows, d.n_distinct, g.first_load, g.last_load, g.n_labels > 1 AS label_changed
FROM g JOIN d USING (propid)
"""

INVALID_CONDITION_LABELS = f"""
SELECT condition_cat AS value, COUNT(*) AS n_rows, COUNT(DISTINCT propid) AS n_props
FROM property_records
WHERE condition_cat IS NOT NULL AND condition_cat NOT IN {LEVELS}
GROUP BY condition_cat
"""

COUNTY_LABEL_COVERAGE = f"""
WITH cur AS ({CURRENT_RECORDS})
SELECT county_fips, COUNT(*) AS n, COUNT(*) FILTER (WHERE condition_cat IN {LEVELS}) AS labelled,
       CAST(COUNT(*) FILTER (WHERE condition_cat IN {LEVELS}) AS DOUBLE) / COUNT(*) * 100 AS labelled_pct
FROM cur GROUP BY county_fips
"""
