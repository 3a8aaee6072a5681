"""Prefix computations over one global order, distributed across partitions."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from strata.session import ship_library, work_root

_MISSING = np.iinfo(np.int64).min


def _local_running_max(value_col: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part = TaskContext.get().partitionId()
        running = _MISSING
        for pdf in batches:
            values = pdf[value_col].to_numpy(dtype=np.int64)
            if len(values) == 0:
                continue
            cumulative = np.maximum.accumulate(np.maximum(values, running))
            before = np.concatenate(([running], cumulative[:-1]))
            running = int(cumulative[-1])
            yield pdf.assign(__part=np.int32(part), __before=before)
    return run


def max_before(df: DataFrame, order: list[str], value: str, out: str, partitions: int | None = None) -> DataFrame:
    """Add, for each row, the largest ``value`` among all rows earlier in the global ``order``.

    ``value`` must be a non-NULL integer column and ``order`` a total order.
    The rows are range-partitioned and sorted by ``order``; each partition
    computes its running maximum in one vectorized pass (no further shuffle),
    and the maxima of all earlier partitions -- one small row per partition --
    are carried in through a broadcast join. The tagged rows are checkpointed
    so both uses see the same partitioning. The first row gets NULL.
    """
    work_root(df.sparkSession)
    ship_library(df.sparkSession)
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    schema = StructType(ranged.schema.fields + [StructField("__part", IntegerType()),
                                               StructField("__before", LongType())])
    tagged = ranged.mapInPandas(_local_running_max(value), schema).checkpoint(eager=True)
    maxima = tagged.groupBy("__part").agg(F.max(value).alias("__part_max"))
    carry = maxima.select("__part", F.max("__part_max").over(
        Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)).alias("__carry"))
    # One row per partition: bounded by the partition count, safe to broadcast.
    joined = tagged.join(F.broadcast(carry), "__part", "left")
    local = F.when(F.col("__before") != F.lit(int(_MISSING)), F.col("__before"))
    return joined.withColumn(out, F.greatest(local, F.col("__carry"))).drop("__part", "__before", "__carry")
