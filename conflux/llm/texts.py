"""Helpers the corpus operators share: reading tables and mapping texts."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

#: Texts handed to an operator at once; bounds what a task holds beside its Arrow batch.
SLICE_ROWS = 512


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The corpus table ``name`` under ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def map_texts(
    df: DataFrame,
    text_col: str,
    make: Callable[[], Callable[[list[str]], list[list]]],
    added: T.StructType,
    keep: tuple[str, ...] = ("doc_id",),
) -> DataFrame:
    """``keep`` columns of every row and the columns ``added`` that a function gives for its text.

    ``make`` is called once in each task and returns the function, which takes
    a list of texts (null as empty) and returns one list per added column.  A
    text that is kept as well is sent once.
    """
    source = df.select(*keep, *(() if text_col in keep else (text_col,)))
    text_at = source.columns.index(text_col)
    schema = T.StructType([*(source.schema[c] for c in keep), *added.fields])
    arrow = to_arrow_schema(schema)
    n = len(keep)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score = make()
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(start, SLICE_ROWS)
                new = score([t or "" for t in part.column(text_at).to_pylist()])
                columns = [part.column(i).cast(arrow.field(i).type) for i in range(n)]
                columns += [pa.array(v, arrow.field(n + i).type) for i, v in enumerate(new)]
                yield pa.RecordBatch.from_arrays(columns, schema=arrow)

    return source.mapInArrow(run, schema)
