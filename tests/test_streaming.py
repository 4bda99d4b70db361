import datetime as dt
import os
from propgrid.operators.records import latest_records
from propgrid.sources.tables import PROPERTY_SCHEMA
from propgrid.streaming.deliveries import (LATEST_COLUMNS,
                                           stream_hex_cell_counts, stream_latest_property_records)


def deliveries(spark, start, n, version_day):
    base = dt.datetime(2024, 1, 1)
    rows = []
    for i in range(start, start + n):
        pid = i % 13
        rows.append(tuple([pid, 30.0 + pid * 0.1, -90.0 + pid * 0.1, "01001", float(i % 5)] + [None] * 10
                          + [["Good", None, "good"][i % 3]] + [None] * 6
                          + [None, base + dt.timedelta(days=version_day + i % 4)]))
    return spark.createDataFrame(rows, PROPERTY_SCHEMA)


def test_streams_read_a_file_and_a_folder_of_parts(spark, tmp_path):
    rows = deliveries(spark, 0, 60, 0)
    folder, single = tmp_path / "folder", tmp_path / "single"
    rows.repartition(4).write.parquet(str(folder / "property_records.parquet"))
    single.mkdir()
    rows.coalesce(1).write.parquet(str(tmp_path / "one"))
    next((tmp_path / "one").glob("part-*.parquet")).rename(single / "property_records.parquet")
    want = sorted(latest_records(rows.select(*LATEST_COLUMNS), count_col=None).collect())
    for source in (folder, single):
        assert sorted(stream_latest_property_records(spark, str(source)).collect()) == want
        assert sum(r.n_rows for r in stream_hex_cell_counts(spark, str(source)).collect()) == 60
