import itertools

from propgrid.plans.training import compact
from propgrid.presets import NUMERIC_FEATURES
from propgrid.sources.sinks import read_csv, write_csv


def test_csv_reads_back_exactly(spark, tmp_path):
    # Made-up texts with every character that a CSV file treats in its own way.
    parts = ["", " ", "a", ",", '"', "\\", "\n", "\r\n", "\r", "'", "\t", "é", "#"]
    texts = [None, "nan", "NULL", "x" * 5000, *map("".join, itertools.product(parts, repeat=2))]
    rows = [(i, t, texts[-1 - i], v) for i, t, v in zip(itertools.count(), texts, itertools.cycle([0.1, 1e-300, None, -3.0]))]
    df = spark.createDataFrame(rows, "id long, first string, last string, value double")
    path = write_csv(df.repartition(3), str(tmp_path))
    assert sorted(map(tuple, read_csv(spark, path, df.schema).collect())) == rows


def test_compact_rows_have_the_nearest_32_bit_numbers(spark):
    row = (2 ** 62 + 1, *[0.1] * len(NUMERIC_FEATURES))
    df = spark.createDataFrame([row], ["propid", *NUMERIC_FEATURES])
    once = compact(df).first()
    assert once.propid == row[0] and once.taxamt_cln == 0.10000000149011612
    assert compact(compact(df)).first() == once
