"""Logistic regression on kernel-generated sparse features, fit by MLlib and scored in tasks."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfworth.llm import arrays
from shelfworth.llm.tables import store

# Schema of the training examples a kernel returns: class label, holdout flag and feature vector.
EXAMPLE_SCHEMA = (
    StructType()
    .add("label", "double")
    .add("held", "boolean")
    .add("features", VectorUDT())
)


class SparseRows(NamedTuple):
    """A sparse matrix in coordinate (COO) format, with entries sorted by row, then column."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    @classmethod
    def counting(
        cls, rows: np.ndarray, columns: np.ndarray, shape: tuple[int, int]
    ) -> SparseRows:
        """Build a matrix that counts the occurrences of each (row, column) pair."""
        packed_coords = np.sort(rows << 32 | columns)
        run_bounds = arrays.find_run_bounds(packed_coords)
        packed_coords = packed_coords[run_bounds[:-1]]
        return cls(
            packed_coords >> 32,
            packed_coords & 0xFFFFFFFF,
            np.diff(run_bounds).astype(float),
            shape,
        )

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product with ``weights``."""
        return np.bincount(
            self.rows, self.values * weights[self.columns], self.shape[0]
        )

    def vectors(self) -> pa.Array:
        """Convert the rows to Arrow structs in MLlib's sparse vector layout."""
        num_rows, num_columns = self.shape
        bounds = np.searchsorted(self.rows, np.arange(num_rows + 1))
        list_arrays = [
            pa.ListArray.from_arrays(bounds, data)
            for data in (self.columns, self.values)
        ]
        fields = [
            np.zeros(num_rows, np.int8),
            np.full(num_rows, num_columns),
            *list_arrays,
        ]
        return pa.StructArray.from_arrays(fields, ["type", "size", "indices", "values"])


@dataclass(frozen=True)
class Calibration:
    """Platt scaling: a linear mapping from a model's margin to calibrated log-odds."""

    slope: float = 1.0
    intercept: float = 0.0

    def log_odds(self, margins: np.ndarray) -> np.ndarray:
        return self.slope * margins + self.intercept


def calibrate(model: LogisticRegressionModel, held_out: DataFrame) -> Calibration:
    """Fit Platt scaling to the model's log-odds of all other classes versus class 0.

    Return the identity calibration unless ``held_out`` contains both outcomes. Following Platt,
    targets are smoothed as if each outcome included one example of the other. This keeps the slope
    finite when the model separates the outcomes perfectly.
    """
    probs = vector_to_array(F.col("probability"))
    positive_prob = F.aggregate(
        F.slice(probs, 2, model.numClasses), F.lit(1e-15), lambda acc, x: acc + x
    )
    margins = store(
        model.transform(held_out).select(
            array_to_vector(F.array(F.log(positive_prob / (probs[0] + 1e-15)))).alias(
                "features"
            ),
            F.expr("label > 0 AS positive"),
        )
    )
    num_pos, num_neg = margins.selectExpr(
        "count_if(positive)", "count_if(NOT positive)"
    ).first()
    if not (num_pos and num_neg):
        return Calibration()
    target = f"if(positive, {(num_pos + 1) / (num_pos + 2)}D, {1 / (num_neg + 2)}D)"
    weighted_examples = margins.selectExpr(
        "*", f"stack(2, 1D, {target}, 0D, 1 - {target}) AS (label, weight)"
    )
    platt_model = LogisticRegression(weightCol="weight", maxIter=20, tol=1e-4).fit(
        weighted_examples
    )
    return Calibration(float(platt_model.coefficients[0]), platt_model.intercept)
