"""Housing-domain constants shared by the operators.

Operators take rules as arguments; these are the defaults the pipelines use.
"""

from __future__ import annotations

# Ordinal condition levels, worst to best; the list position is the code 0-5.
CONDITION_LEVELS = ["Unsound", "Poor", "Fair", "Average", "Good", "Excellent"]

# Inclusive plausibility bounds of the cleaned numeric columns; None is an open side.
NUMERIC_BOUNDS = {
    "taxamt": (10, 50000),
    "yearbuilt": (1600, 2024),
    "renoyear": (1800, 2024),
    "numparksp": (None, 10),
    "bedrooms": (0, 30),
    "bathrooms": (None, 20),
}

# Exact-match renames of raw category labels to short model labels.
# Note the trailing space in the second exterior-cover key.
CATEGORY_RENAMES = {
    "basmnttype_cat": {
        "Improved Basement": "Improved",
        "Unspecified Basement": "Unspecified",
        "Unfinished Basement": "Unfinished",
        "No Basement": "No",
        "Partial Basement": "Partial",
        "Full Basement": "Full",
        "Daylight, Full": "FullDaylight",
        "Daylight, Partial": "PartialDaylight",
    },
    "extcover_cat": {
        "Siding (Alum/Vinyl)": "Siding",
        "Siding Not (aluminum, vinyl, etc.) ": "SidingOthers",
        "Tilt-up (pre-cast concrete)": "Tilt_up",
        "Shingle (Not Wood)": "Shingle",
    },
    "heattype_cat": {
        "Forced air unit": "ForcedAirUnit",
        "Wood Burning": "WoodBurning",
    },
}

# Rural-urban commuting code to setting; 99 is the missing-code sentinel.
RUCA_MISSING = 99
RUCA_URBANICITY = {1: "Urban", 2: "Suburban", 3: "Suburban", 4: "Rural", 5: "Rural",
                   6: "Rural", 7: "Rural", 8: "Rural", 9: "Rural", 10: "Rural"}

# State FIPS codes of the 50 states and DC (territories and unused codes excluded).
ELIGIBLE_STATEFP = (
    ["01", "02", "04", "05", "06", "08", "09"]
    + [f"{i:02d}" for i in range(10, 14)]
    + [f"{i:02d}" for i in range(15, 43)]
    + [f"{i:02d}" for i in range(44, 52)]
    + [f"{i:02d}" for i in range(53, 57)]
)

# Raw property columns profiled before cleaning.
PROFILE_NUMERIC = ["lat", "lon", "taxamt", "numbldgs", "numunits_num", "yearbuilt", "renoyear",
                   "numfloors_num", "numparksp", "livingarea_num", "totrooms", "bedrooms", "bathrooms"]
PROFILE_CATEGORICAL = ["basmnttype_cat", "condition_cat", "consttype_cat", "extcover_cat",
                       "fueltype_cat", "heattype_cat", "rooftype_cat"]

# Block-group census measures carried into the model.
BLOCK_GROUP_MEASURES = ["med_hh_inc", "med_yr_built", "med_home_val", "low_home_quart",
                        "upp_home_quart", "home_owner_pct", "mobile_home_pct", "pop_dense"]

# Model features in the fixed order used for training and completion.
CATEGORICAL_FEATURES = ["ruca2010", "basmnttype_cat", "consttype_cat", "extcover_cat",
                        "heattype_cat", "rooftype_cat"]
NUMERIC_FEATURES = ["taxamt_cln", "yearbuilt_cln", "renoyear_cln", "numparksp_cln", "bedrooms_cln",
                    "bathrooms_cln"] + BLOCK_GROUP_MEASURES + ["poverty_pct"]

LABEL = "condition_cat"
LABEL_CODE = "condition_code"
KEY = "propid"

# Training-set rules: null budget on categorical features, sample share, test share, seed.
NULL_BUDGET = 4
SAMPLE_FRACTION = 0.8
TEST_FRACTION = 0.2
SPLIT_SEED = 133
N_FOLDS = 3

# Hexagon grid: equal-area cylindrical projection and the cell edge at resolution 6.
EARTH_RADIUS_KM = 6371.0072
STANDARD_PARALLEL_DEG = 37.5
EDGE_KM_RES6 = 3.729
HEX_RESOLUTION = 6
