"""Shared steps of the corpus operators: reading, staging, functions over texts."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T
from pyspark.sql.pandas.types import to_arrow_schema

from rallyscope.session import scratch_path

#: Spark's setting that removes a query's shuffle files when the query ends.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: Spark's setting for how many bytes of rows travel to Python at once.
BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
WHILE_STAGING = {FREE_SHUFFLES: "true", BATCH_BYTES: str(4 << 20)}


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once under the cluster's shared folder and read it back.

    Later stages start from the written files, so a lost executor costs a
    re-read and never a recomputation of what came before.  The shuffle files
    behind them are of no more use then and are freed at once.  Rows go to Python
    in small batches, as what comes back can be several times larger.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    before = {setting: spark.conf.get(setting, None) for setting in WHILE_STAGING}
    for setting, value in WHILE_STAGING.items():
        spark.conf.set(setting, value)
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        for setting, value in before.items():
            if value is None:
                spark.conf.unset(setting)
            else:
                spark.conf.set(setting, value)
    return spark.read.schema(df.schema).parquet(path)


def local_table(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Rows held by the driver as a table whose exact size the planner knows,
    so that it broadcasts the table in a join only while that is small."""
    fields = to_arrow_schema(T.StructType.fromDDL(schema))
    columns = list(zip(*rows)) or [()] * len(fields)
    return spark.createDataFrame(
        pa.table([pa.array(c, f.type) for c, f in zip(columns, fields)], schema=fields))


def slice_bounds(texts: pa.Array, max_bytes: int) -> Iterator[tuple[int, int]]:
    """Row ranges that hold about ``max_bytes`` of text each.

    A single longer text gets a range of its own; texts are never cut.
    """
    sizes = pc.binary_length(texts).fill_null(0).to_pylist()
    start, held = 0, 0
    for i, size in enumerate(sizes):
        if held and held + size > max_bytes:
            yield start, i
            start, held = i, 0
        held += size
    if start < len(sizes):
        yield start, len(sizes)


def release_memory() -> None:
    """Give back what a task no longer uses, as its Python process lives on after it."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def array_function(prepare: Callable[[], Callable[[pa.Array], pa.Array]], returns: str):
    """A column function over Arrow arrays: ``prepare()`` runs once per task and
    gives the function that maps an array of values to as many results.

    Only the function's own column travels to Python; a row's other columns
    stay where they are, whatever their names.
    """
    def run(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        apply = prepare()
        yield from map(apply, arrays)

    return F.arrow_udf(run, returns).asNondeterministic()


def text_function(prepare: Callable[[], Callable[[pa.Array], pa.Array]], returns: str,
                  max_bytes: int = 4 << 20):
    """As ``array_function``, for whole texts, about ``max_bytes`` of them at a time."""
    def run(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        apply = prepare()
        for texts in arrays:
            for start, end in slice_bounds(texts, max_bytes):
                yield apply(texts.slice(start, end - start))
        release_memory()

    return F.arrow_udf(run, returns).asNondeterministic()


def free_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it in any letter case."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
