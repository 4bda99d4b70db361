"""DuckDB SQL stating the result of profiles, cleaning, recoding and label coding."""

from propgrid.presets import CATEGORY_RENAMES, NUMERIC_BOUNDS, PROFILE_CATEGORICAL, PROFILE_NUMERIC

_NUMERIC_PROFILE_PART = """
SELECT '{c}' AS variable, AVG(v) AS mean, MIN(v) AS min, MAX(v) AS max, COUNT(*) AS total_rows,
       COUNT(v) AS notnull_rows, COUNT(*) - COUNT(v) AS null_rows,
       CAST(COUNT(*) - COUNT(v) AS DOUBLE) / COUNT(*) * 100 AS null_pct
FROM (SELECT CASE WHEN isnan(CAST({c} AS DOUBLE)) THEN NULL ELSE CAST({c} AS DOUBLE) END AS v FROM property_records)
"""
PROFILE_NUMERIC_COLUMNS = " UNION ALL ".join(_NUMERIC_PROFILE_PART.format(c=c) for c in PROFILE_NUMERIC)

_CATEGORICAL_PROFILE_PART = "SELECT '{c}' AS variable, {c} AS item, COUNT(*) AS freq FROM property_records GROUP BY {c}"
PROFILE_CATEGORICAL_COLUMNS = (
    "SELECT variable, item, freq, CAST(freq AS DOUBLE) / SUM(freq) OVER (PARTITION BY variable) * 100 AS pct FROM ("
    + " UNION ALL ".join(_CATEGORICAL_PROFILE_PART.format(c=c) for c in PROFILE_CATEGORICAL) + ")")


def _bounded(c, lo, hi):
    cond = " AND ".join(x for x in [f"{c} >= {lo}" if lo is not None else None,
                                    f"{c} <= {hi}" if hi is not None else None] if x)
    return f"CASE WHEN {cond} THEN {c} END AS {c}_cln"


CLEAN_NUMERIC_RANGES = ("SELECT propid, " + ", ".join(f"{c}, {_bounded(c, lo, hi)}" for c, (lo, hi) in NUMERIC_BOUNDS.items())
                        + " FROM property_records")


def _quote(s):
    return "'" + s.replace("'", "''") + "'"


def _recode(c, mapping):
    whens = " ".join(f"WHEN {_quote(k)} THEN {_quote(v)}" for k, v in mapping.items())
    return f"CASE {c} {whens} ELSE {c} END AS {c}"


RECODE_CATEGORIES = ("SELECT propid, " + ", ".join(_recode(c, m) for c, m in CATEGORY_RENAMES.items())
                     + " FROM property_records")

ENCODE_CONDITION_LABELS = """
SELECT propid, condition_cat, code AS condition_code,
       CASE code WHEN 0 THEN 'Unsound' WHEN 1 THEN 'Poor' WHEN 2 THEN 'Fair' WHEN 3 THEN 'Average'
                 WHEN 4 THEN 'Good' WHEN 5 THEN 'Excellent' END AS condition_label
FROM (SELECT propid, condition_cat, CAST(CASE condition_cat WHEN 'Unsound' THEN 0 WHEN 'Poor' THEN 1 WHEN 'Fair' THEN 2
      WHEN 'Average' THEN 3 WHEN 'Good' THEN 4 WHEN 'Excellent' THEN 5 END AS INTEGER) AS code FROM property_records)
"""
