"""Run NumPy and Arrow code inside Spark tasks with bounded memory and disk usage."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from jobtide.llm.arrays import slice_by_size, byte_sizes, run_start_mask
from jobtide.operators.workers import ship_library
from jobtide.sources.scratch import materialize

Columns = Mapping[str, np.ndarray | pa.Array | list]

# Text is processed in slices of this size, since NumPy needs tens of bytes per input byte.
SLICE_BYTES = 1 << 20

_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_RESULTS_PER_BATCH = 256


def _prepare_workers(spark: SparkSession) -> None:
    """Ship the library to the executors and cap the Arrow batch size unless already configured."""
    if spark.conf.get(_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_KEY, "8m")
    ship_library(spark)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` to shared storage and clean up the upstream shuffle files."""
    conf = rows.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_KEY)
    conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        return materialize(rows)
    finally:
        conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)


def get_temp_column_name(rows: DataFrame) -> str:
    """Return a temporary column name that can't collide with any column of ``rows``."""
    return "_" * (1 + max(map(len, rows.columns)))


def sanitize_text(column_name: str = "text") -> Column:
    """Return a text column as valid UTF-8, replacing nulls with empty strings."""
    return F.make_valid_utf8(F.coalesce(F.col(column_name), F.lit("")))


def map_text(
    rows: DataFrame,
    transform: Callable[[pa.Array], pa.Array],
    data_type: str,
    column_name: str = "text",
) -> Column:
    """Apply ``transform`` as an Arrow UDF to size-limited batches of complete, non-null texts."""
    _prepare_workers(rows.sparkSession)

    def transform_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for text_slice in slice_by_size(byte_sizes(texts), SLICE_BYTES):
                yield transform(texts[text_slice])

    # Mark as nondeterministic so the optimizer doesn't duplicate the UDF in a filter on its result.
    return F.arrow_udf(transform_texts, data_type).asNondeterministic()(
        sanitize_text(column_name)
    )


def map_values(
    rows: DataFrame,
    transform: Callable[[pa.Array], pa.Array],
    data_type: str,
    values: Column,
) -> Column:
    """Apply ``transform`` as an Arrow UDF to batches of ``values``."""
    _prepare_workers(rows.sparkSession)

    def transform_values(batch: pa.Array) -> pa.Array:
        return transform(batch)

    return F.arrow_udf(transform_values, data_type).asNondeterministic()(values)


def map_partitions(
    rows: DataFrame,
    transform: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields columns by name, batching small results."""
    _prepare_workers(rows.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def transform_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for columns in transform(batches):
            buffer.append(pa.RecordBatch.from_pydict(columns, arrow_schema))
            buffered_bytes += buffer[-1].nbytes
            if buffered_bytes >= SLICE_BYTES or len(buffer) == _RESULTS_PER_BATCH:
                yield pa.concat_batches(buffer)
                buffer, buffered_bytes = [], 0
        if buffer:
            yield pa.concat_batches(buffer)

    return rows.mapInArrow(transform_partition, schema)


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    transform: Callable[[pa.RecordBatch], Columns],
    schema: str,
) -> DataFrame:
    """Group ``rows`` by ``keys``, which must be non-null, and apply ``transform`` to each group.

    The caller must ensure that each group fits in memory. Many groups share each Arrow batch, so
    small groups have far less overhead than with ``applyInArrow``.
    """

    def split_by_key(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[tuple, pa.RecordBatch]]:
        for batch in batches:
            key_columns = [np.asarray(batch[key]) for key in keys]
            starts = np.flatnonzero(
                np.logical_or.reduce([run_start_mask(column) for column in key_columns])
            )
            for start, stop in pairwise([*starts.tolist(), len(batch)]):
                yield tuple(column[start] for column in key_columns), batch.slice(
                    start, stop - start
                )

    def transform_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for _, group in groupby(split_by_key(batches), key=itemgetter(0)):
            parts = [part for _, part in group]
            yield transform(parts[0] if len(parts) == 1 else pa.concat_batches(parts))

    partitioned = rows.repartition(*keys).sortWithinPartitions(*keys)
    return map_partitions(partitioned, transform_groups, schema)
