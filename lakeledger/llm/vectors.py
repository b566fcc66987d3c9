"""Reading vector columns into matrices."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def usable(vector: Column) -> Column:
    """Whether a vector has components, all of them finite numbers."""
    limit = float(np.finfo(np.float64).max)
    ordinary = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) <= limit))
    return F.coalesce((F.size(vector) > 0) & ordinary, F.lit(False))


def matrix(vectors: pd.Series, kind: type = np.float64) -> np.ndarray:
    """One row for each vector of a column; all must have the same length."""
    return np.array(vectors.tolist(), kind) if len(vectors) else np.zeros((0, 0), kind)
