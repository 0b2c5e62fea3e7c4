"""Intermediate tables and Arrow helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tidewater.plans.sinks import write_table
from tidewater.session import work_dir


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once under the session's checkpoint folder and read it back.

    Later branches then read the table instead of computing it again, a lost
    executor costs no recomputation, and joins on the table shuffle both
    sides directly, which lets Spark split a hot key.
    """
    return write_table(df, work_dir(df.sparkSession, label))


def utf8(texts: pa.Array) -> list[bytes | None]:
    """The texts of an Arrow string column as UTF-8 bytes."""
    return texts.cast(pa.large_binary()).to_pylist()


def binary_rows(parts: Iterable[np.ndarray]) -> pa.Array:
    """One binary value per numpy array."""
    return pa.array([p.tobytes() for p in parts], pa.binary())
