"""The running profile of deliveries against a direct count of all rows so far."""

import datetime as dt
import random

from pyspark.sql import functions as F

from propgrid.plans.profiling import update_profile_history
from propgrid.presets import PROFILE_CATEGORICAL, PROFILE_NUMERIC
from propgrid.session import scratch_path


def deliveries(spark):
    rng, rows = random.Random(5), []
    for i in range(6000):
        time = dt.datetime(2024, rng.choice([1, 2, 4]), rng.randint(1, 28), 12, tzinfo=dt.timezone.utc)
        rows.append((time, rng.choice([None, float("nan"), *[float(rng.randint(0, 3000)) for _ in range(6)]]),
                     rng.choice([None, "", "a", "A", str(rng.randint(0, 500))])))
    rows.append((dt.datetime(2024, 1, 31, 23, 59, 59, tzinfo=dt.timezone.utc), -5.0, "last second"))
    df = spark.createDataFrame(rows, "load_ts timestamp, taxamt double, rooftype_cat string")
    empty = [F.lit(None).cast("double").alias(c) for c in PROFILE_NUMERIC if c != "taxamt"]
    empty += [F.lit(None).cast("string").alias(c) for c in PROFILE_CATEGORICAL if c != "rooftype_cat"]
    return rows, df.select("*", *empty)


def test_history_equals_a_count_of_all_rows_so_far(spark):
    rows, df = deliveries(spark)
    history = scratch_path(spark, "history")
    first = update_profile_history(df.where("load_ts < '2024-02-10'").where("month(load_ts) = 1"), history).collect()
    found = update_profile_history(df, history).collect()
    assert sorted(first) == sorted(r for r in found if r.month == dt.date(2024, 1, 1))
    assert sorted(update_profile_history(df, history).collect()) == sorted(found)  # nothing is added twice
    assert len(found) == 3 * len(PROFILE_NUMERIC + PROFILE_CATEGORICAL)
    for row in found:
        seen = [r for r in rows if r[0].month <= row.month.month]
        assert row.n_rows == len(seen)
        place = {"taxamt": 1, "rooftype_cat": 2}.get(row.variable)
        values = sorted(r[place] for r in seen if r[place] is not None and r[place] == r[place]) if place else []
        assert row.n_null == len(seen) - len(values)
        assert abs(row.n_distinct - len(set(values))) <= 0.05 * len(set(values))
        for share, value in ((0.25, row.q25), (0.5, row.q50), (0.75, row.q75)):
            if place != 1:
                assert value is None
                continue
            ranks = [i for i, v in enumerate(values, 1) if v == value]
            assert ranks and ranks[0] - 1 - 0.01 * len(values) <= share * len(values) <= ranks[-1] + 1 + 0.01 * len(values)


def test_history_without_rows_is_empty(spark):
    _, df = deliveries(spark)
    assert update_profile_history(df.limit(0), scratch_path(spark, "history")).count() == 0
