"""Small helpers shared by the operators: staging tables and running batch functions."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import new_workspace, ship_package


#: Bytes of text whose tokens and places are held at a time.
PORTION = 1 << 21


_MEMORIES: list[dict] = []
_job = ""


def job_memory() -> dict:
    """A dictionary for what a Python worker loads; it is emptied when the worker turns to another job."""
    _MEMORIES.append({})
    return _MEMORIES[-1]


@contextmanager
def _task_of(job: str) -> Iterator[None]:
    """Surrounds a task in a Python worker.

    Spark keeps workers for later tasks, and the allocators keep what they freed;
    both would add to the memory that joins of later stages need.
    """
    global _job
    if job != _job:
        _job = job
        for memory in _MEMORIES:
            memory.clear()
    try:
        yield
    finally:
        pa.default_memory_pool().release_unused()
        trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only the GNU library has it
        if trim:
            trim(0)


def staged(df: DataFrame, name: str) -> DataFrame:
    """The rows written once to the shared folder and read back: cuts the lineage and survives lost executors."""
    spark = df.sparkSession
    path = f"{new_workspace(spark, name)}/{name}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _portions(batch: pa.RecordBatch, size: int) -> Iterator[pa.RecordBatch]:
    """The rows of a batch, about ``size`` bytes at a time."""
    step = max(1, batch.num_rows * size // max(batch.nbytes, size))
    for at in range(0, batch.num_rows, step):
        yield batch.slice(at, step)


def by_batch(df: DataFrame, columns: Sequence[str], schema: str, work: Callable[..., dict | None]) -> DataFrame:
    """Runs ``work(*lists)`` on each Arrow batch of the named columns; it returns the output columns as arrays.

    Only the named columns reach Python, so other columns of ``df`` can't clash
    with the output.  ``work`` must not depend on how rows fall into batches.
    """
    return by_arrow(df, columns, schema, lambda *arrays: work(*(a.to_pylist() for a in arrays)))


def by_arrow(df: DataFrame, columns: Sequence[str], schema: str, work: Callable[..., dict], portion: int = 2 * PORTION) -> DataFrame:
    """As ``by_batch``, but ``work`` gets the columns as Arrow arrays, which suits lists of numbers.

    It gets about ``portion`` bytes of a batch at a time, which bounds the memory that
    long texts take, and a worker keeps.
    """
    ship_package(df.sparkSession)
    empty = df.sparkSession.createDataFrame([], schema).schema
    from pyspark.sql.pandas.types import to_arrow_schema

    out, job = to_arrow_schema(empty), uuid4().hex

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with _task_of(job):
            for batch in batches:
                for part in _portions(batch, portion):
                    made = work(*part.columns)
                    yield pa.RecordBatch.from_arrays([pa.array(made[f.name], f.type) for f in out], schema=out)

    return df.select(*[F.col(c) for c in columns]).mapInArrow(run, empty)


def rows_where(df: DataFrame, column: str, keep: Callable[[list], Sequence[bool]]) -> DataFrame:
    """The rows whose value of ``column`` is kept by ``keep``, called on the values of each Arrow batch; no join is needed."""
    ship_package(df.sparkSession)
    at, job = df.columns.index(column), uuid4().hex

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with _task_of(job):
            for batch in batches:
                for part in _portions(batch, 2 * PORTION):
                    yield part.filter(pa.array(keep(part.column(at).to_pylist()), pa.bool_()))

    return df.mapInArrow(run, df.schema)


def key_type(df: DataFrame, column: str) -> str:
    return df.schema[column].dataType.simpleString()
