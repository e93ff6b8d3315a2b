"""Running per-image Python kernels inside Spark tasks through Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

OUTPUT_BYTES = 8 << 20


def _value(scalar: pa.Scalar):
    """A Python value, or a NumPy array for a list of numbers."""
    if isinstance(scalar, pa.ListScalar) and scalar.is_valid and pa.types.is_primitive(scalar.type.value_type):
        return scalar.values.to_numpy(zero_copy_only=False)
    return scalar.as_py()


def map_rows(df: DataFrame, kernel: Callable[[dict], Iterable[dict]],
             schema: StructType | str, output_bytes: int = OUTPUT_BYTES) -> DataFrame:
    """Apply ``kernel`` to every row of ``df`` inside ``mapInArrow``.

    ``kernel`` takes one input row as a dict, with lists of numbers as NumPy arrays, and
    yields zero or more output rows as dicts matching ``schema``.  Rows stay in their partitions: no shuffle.  A batch is
    sent on as soon as its binary values and arrays reach ``output_bytes``, so small files that
    unpack to large images don't add up in memory.
    """
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(schema)

    def run(batches):
        for batch in batches:
            out, size = [], 0
            for i in range(batch.num_rows):
                for record in kernel({name: _value(column[i]) for name, column in zip(batch.schema.names, batch.columns)}):
                    out.append(record)
                    size += sum(memoryview(v).nbytes for v in record.values()
                                if isinstance(v, (bytes, np.ndarray)))
                    if size >= output_bytes:
                        yield pa.RecordBatch.from_pylist(out, schema=arrow_schema)
                        out, size = [], 0
            if out:
                yield pa.RecordBatch.from_pylist(out, schema=arrow_schema)

    return df.mapInArrow(run, schema)
