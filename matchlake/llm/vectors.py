"""Reading embedding tables: which vectors can be compared, and their matrix form."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def comparable(vector: Column) -> Column:
    """Whether a vector has only finite components, not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))))
    return F.coalesce(vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def comparable_vectors(table: DataFrame) -> DataFrame:
    """vec_id and embedding of all comparable vectors."""
    return table.select(F.col("vec_id").cast("bigint").alias("vec_id"), "embedding").where(comparable(F.col("embedding")))


def one_table_per_length(table: DataFrame) -> list[DataFrame]:
    """Comparable vectors, apart by length: only vectors of one length have a distance."""
    rows = comparable_vectors(table)
    lengths = [r.n for r in rows.select(F.size("embedding").alias("n")).distinct().orderBy("n").collect()]
    return [rows.where(F.size("embedding") == n) for n in lengths]


def matrix(column: pd.Series) -> np.ndarray:
    """Vectors as rows of doubles."""
    return np.stack(column.to_numpy()).astype(np.float64)
