"""Running text functions inside Spark tasks, a bounded slice of a batch at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from strata.llm.text import text_slices
from strata.session import ship_library

TASK_SLICE_BYTES = 2 << 20


def column(name: str):
    """A column by its exact name, whatever characters it holds."""
    return F.col("`" + name.replace("`", "``") + "`")


def per_text(docs: DataFrame, build: Callable[[], Callable[[pa.Array], Sequence]], outputs: str,
             id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document with its id and the ``outputs`` (a DDL list of columns).

    ``build`` runs once in each task and returns the function that maps a
    column of texts to the output columns. Only the id and text columns are
    read; a null text counts as empty, and a null id stays null.
    """
    ship_library(docs.sparkSession)
    schema = StructType([StructField(id_column, docs.schema[id_column].dataType), *StructType.fromDDL(outputs).fields])
    names = [f.name for f in schema.fields]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = build()
        for part in text_slices(batches, "text", TASK_SLICE_BYTES):
            found = [x if isinstance(x, (pa.Array, pa.ChunkedArray)) else pa.array(x) for x in work(part.column("text"))]
            yield pa.RecordBatch.from_arrays([part.column("id"), *found], names)

    return docs.select(column(id_column).alias("id"), column(text_column).cast("string").alias("text")) \
        .mapInArrow(run, schema)
