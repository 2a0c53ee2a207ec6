"""Save and load a fitted model's named arrays as a small Parquet table on any file system that Spark supports."""

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from darkhour.errors import InputError
from darkhour.sources import files

_SCHEMA = "name STRING, dtype STRING, shape ARRAY<BIGINT>, content BINARY"


def save_arrays(
    spark: SparkSession, arrays: Mapping[str, np.ndarray], path: str
) -> None:
    """Save arrays losslessly. Fails if the path exists, since earlier results may depend on the model stored there."""
    columns = {
        "name": list(arrays),
        "dtype": [array.dtype.str for array in arrays.values()],
        "shape": pa.array(
            [array.shape for array in arrays.values()], pa.list_(pa.int64())
        ),
        "content": [array.tobytes() for array in arrays.values()],
    }
    spark.createDataFrame(pa.table(columns)).coalesce(1).write.parquet(path)


def load_arrays(
    spark: SparkSession, path: str, names: Sequence[str], description: str
) -> list[np.ndarray]:
    """Load arrays in the order of ``names``. Raises InputError unless the table contains exactly those arrays."""
    rows = files.read_table(spark, path, _SCHEMA, description).take(len(names) + 1)
    if len(rows) != len(names) or {row.name for row in rows} != set(names):
        raise InputError(f"{path} holds no {description}.")
    arrays = {
        row.name: np.frombuffer(row.content, row.dtype).reshape(row.shape)
        for row in rows
    }
    return [arrays[name] for name in names]
