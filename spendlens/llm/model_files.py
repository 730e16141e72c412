"""Save and load fitted models as small Parquet tables of named arrays, on any storage that Spark supports.

Arrays are serialized in NumPy's format without pickle, so they round-trip exactly and loading never executes code.
"""

import io
from collections.abc import Mapping

import numpy as np
from numpy.typing import ArrayLike
from pyspark.sql import SparkSession

_SCHEMA = "model string, name string, array binary"


def save_arrays(
    spark: SparkSession, path: str, model_type: str, arrays: Mapping[str, ArrayLike]
) -> None:
    """Write ``arrays``, tagged with ``model_type``, to ``path``, which must not already exist."""
    rows = [
        (model_type, name, _serialize_array(array)) for name, array in arrays.items()
    ]
    spark.createDataFrame(rows, _SCHEMA).repartition(1).write.parquet(str(path))


def load_arrays(
    spark: SparkSession, path: str, model_type: str
) -> dict[str, np.ndarray]:
    """Load the arrays written by :func:`save_arrays`. Raise ``ValueError`` if ``path`` has none for ``model_type``."""
    df = spark.read.schema(_SCHEMA).parquet(str(path))
    rows = df.filter(df.model == model_type).collect()
    if not rows:
        raise ValueError(f"{path} holds no {model_type}.")
    return {
        row.name: np.load(io.BytesIO(row.array), allow_pickle=False) for row in rows
    }


def _serialize_array(array: ArrayLike) -> bytes:
    buffer = io.BytesIO()
    np.save(buffer, array, allow_pickle=False)
    return buffer.getvalue()
