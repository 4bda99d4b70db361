"""DuckDB SQL stating the result of the census-layer jobs."""

from propgrid.presets import BLOCK_GROUP_MEASURES, ELIGIBLE_STATEFP

RUCA_URBANICITY = """
SELECT CAST(geoid AS VARCHAR) AS geoid, CAST(NULLIF(ruca2010, 99) AS INTEGER) AS ruca2010,
       CASE WHEN ruca2010 = 1 THEN 'Urban' WHEN ruca2010 IN (2, 3) THEN 'Suburban'
            WHEN ruca2010 BETWEEN 4 AND 10 THEN 'Rural' END AS urbanicity
FROM ruca_codes
"""


def _measure(m):
    if m == "med_yr_built":
        return f"CASE WHEN {m} > 0 AND NOT isnan({m}) THEN {m} END AS {m}"
    return f"CASE WHEN isnan({m}) THEN NULL ELSE {m} END AS {m}"


CLEAN_BLOCK_GROUP_MEASURES = ("SELECT geoid AS geoid12, " + ", ".join(_measure(m) for m in BLOCK_GROUP_MEASURES)
                              + " FROM block_groups")

RUCA_LOOKUP_COVERAGE = """
WITH t AS (SELECT DISTINCT geoid10 AS geoid FROM tracts_2010),
     r AS (SELECT geoid, NULLIF(ruca2010, 99) AS code FROM ruca_codes)
SELECT COALESCE(t.geoid, r.geoid) AS geoid, t.geoid IS NOT NULL AS in_tracts, r.geoid IS NOT NULL AS in_ruca,
       CASE WHEN r.geoid IS NULL THEN 'missing_code' WHEN t.geoid IS NULL THEN 'orphan_code'
            WHEN r.code IS NULL THEN 'sentinel' ELSE 'ok' END AS status
FROM t FULL OUTER JOIN r ON t.geoid = r.geoid
"""

ELIGIBLE_STATES = ("SELECT statefp, stusps, name FROM state_shapes WHERE statefp IN ("
                   + ", ".join(f"'{s}'" for s in ELIGIBLE_STATEFP) + ")")
