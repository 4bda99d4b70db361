"""Shared parts of the DuckDB SQL that states what several jobs return.

Each constant is named for what it computes and reads the input tables as
views under their own names.
"""

LEVELS = "('Unsound', 'Poor', 'Fair', 'Average', 'Good', 'Excellent')"

CONDITION_CODE = ("CASE condition_cat WHEN 'Unsound' THEN 0 WHEN 'Poor' THEN 1 WHEN 'Fair' THEN 2 "
                  "WHEN 'Average' THEN 3 WHEN 'Good' THEN 4 WHEN 'Excellent' THEN 5 END")

_ALL_PROPERTY_COLUMNS = ["lat", "lon", "county_fips", "bedrooms", "bathrooms", "numfloors_num", "livingarea_num",
                         "numbldgs", "numunits_num", "yearbuilt", "renoyear", "numparksp", "totrooms",
                         "basmnttype_cat", "consttype_cat", "extcover_cat", "fueltype_cat", "heattype_cat",
                         "rooftype_cat", "assessed_date"]

# Current record per property: latest load, then larger tax amount, then larger label,
# then the remaining columns (NULL lowest throughout).
CURRENT_RECORDS = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, COUNT(*) OVER (PARTITION BY propid) AS n_versions,
         ROW_NUMBER() OVER (PARTITION BY propid ORDER BY load_ts DESC, taxamt DESC NULLS LAST,
             condition_cat DESC NULLS LAST, {", ".join(c + " DESC NULLS LAST" for c in _ALL_PROPERTY_COLUMNS)}) AS rn
  FROM property_records)
WHERE rn = 1
"""
