"""Small helpers shared by the training-data operators: stored intermediate tables and bounded text batches."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from propgrid.session import scratch_path

# Text handled at once inside a task; a batch with more text is cut between rows.
SLICE_BYTES = 2 << 20


# Size of a row group where single rows are large. Reader and writer hold one row group at a time.
LARGE_ROW_GROUP = 8 << 20


def stored(frame: DataFrame, name: str, large_rows: bool = False) -> DataFrame:
    """Write a frame to the shared scratch folder and read it back: cuts lineage and survives lost executors.

    Parquet looks at the size of a row group after 100 rows only. With ``large_rows``, for rows of a megabyte or more, it
    looks after each row and closes small row groups.
    """
    spark = frame.sparkSession
    path = scratch_path(spark, name)
    options = {"parquet.block.size": LARGE_ROW_GROUP, "parquet.page.size.row.check.min": 1} if large_rows else {}
    frame.write.options(**options).parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def text_slices(batches: Iterable[pa.RecordBatch], column: str = "text") -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """Cut batches between rows so that each piece has about ``SLICE_BYTES`` of text; null texts become empty."""
    for batch in batches:
        texts = pc.fill_null(batch.column(batch.schema.get_field_index(column)), "")
        sizes = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
        start = 0
        while start < batch.num_rows:
            done = sizes[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(sizes, done + SLICE_BYTES, side="right")))
            yield batch.slice(start, end - start), texts.slice(start, end - start)
            start = end
