"""Writers for stage outputs: tables, dated CSV reports, JSON and text side files."""

from __future__ import annotations

import datetime as dt
import json
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def write_table(df: DataFrame, path: str, mode: str = "overwrite", partition_by: list[str] | None = None,
                fmt: str = "parquet") -> str:
    """Store a stage output; overwrite by default so a re-run never appends a second copy."""
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.format(fmt).save(path)
    return path


# Quotes are doubled, so backslashes stay plain; null is an empty field and empty text a quoted one.
CSV_FORMAT = {"header": True, "escape": '"', "lineSep": "\n",
              "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def write_csv(df: DataFrame, path: str, run_date: dt.date | None = None, name: str = "report") -> str:
    """A CSV report with header, in a folder stamped with the run date; text is written as stored."""
    stamp = (run_date or dt.date.today()).isoformat()
    out = os.path.join(path, f"{name}_{stamp}")
    df.write.mode("overwrite").options(**CSV_FORMAT, nullValue="", emptyValue='""', maxRecordsPerFile=1_000_000).csv(out)
    return out


def read_csv(spark: SparkSession, path: str, schema: str | T.StructType) -> DataFrame:
    """Read what ``write_csv`` wrote, with the same values, also where text holds line breaks."""
    # The reader puts this mark in place of empty fields, which tells them from quoted empty text.
    return spark.read.schema(schema).options(**CSV_FORMAT, nullValue="\0null", emptyValue="", multiLine=True,
                                             mode="FAILFAST").csv(path)


def write_json_rows(df: DataFrame, path: str) -> str:
    """Line-delimited JSON of a small side table (manifests, thresholds)."""
    df.coalesce(1).write.mode("overwrite").json(path)
    return path


def write_text_report(spark: SparkSession, lines: list[str], path: str) -> str:
    """A short text report (bounded by its line count) stored through Spark's writer."""
    spark.createDataFrame([(x,) for x in lines], "value string").coalesce(1).write.mode("overwrite").text(path)
    return path


def to_report_lines(row: dict) -> list[str]:
    return [f"{k}: {json.dumps(v) if isinstance(v, str) else v}" for k, v in row.items()]
