"""Logistic regression on sparse text features, trained with Spark ML and scored with NumPy."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from pictrawl.llm.arrays import to_list_column, iter_slices
from pictrawl.workspace import materialize

# Each training iteration is a Spark job, so smaller partitions are not worth the task overhead.
_EXAMPLES_PER_TASK = 10_000


@dataclass(frozen=True)
class SparseRows:
    """A CSR feature matrix: ascending ``columns`` and their ``values``, with row boundaries at ``offsets``."""

    offsets: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    width: int

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Multiply by the transpose of ``weights`` (classes by features), returning one column per class."""
        nonempty_rows = np.flatnonzero(np.diff(self.offsets))
        products = np.zeros((len(self.offsets) - 1, len(weights)))
        for i, class_weights in enumerate(weights):
            products[nonempty_rows, i] = np.add.reduceat(
                class_weights.take(self.columns) * self.values,
                self.offsets[nonempty_rows],
            )
        return products

    def vectors(self) -> pa.Array:
        """Convert the rows to the storage format of Spark ML sparse vectors."""
        n_rows = len(self.offsets) - 1
        fields = {
            "type": np.zeros(n_rows, np.int8),
            "size": np.full(n_rows, self.width, np.int32),
            "indices": to_list_column(self.columns.astype(np.int32), self.offsets),
            "values": to_list_column(self.values.astype(np.float64), self.offsets),
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert each row of logits to probabilities."""
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def fit_logistic(
    examples: DataFrame,
    featurize: Callable[[pa.Array], SparseRows],
    family: str,
    penalty: float,
    steps: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit a model that predicts ``label`` from the featurized ``text``, and return its weights and intercepts.

    The ``binomial`` family has one row of weights; ``multinomial`` has one per label. Features are not
    standardized, since their scale is meant to control how strongly the L2 ``penalty`` regularizes them.
    """

    def to_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_slices(batch["text"]):
                vectors = featurize(batch["text"][row_slice]).vectors()
                yield pa.record_batch(
                    {
                        "label": batch["label"][row_slice].cast(pa.float64()),
                        "features": vectors,
                    }
                )

    schema = StructType().add("label", "double").add("features", VectorUDT())
    train_df = materialize(
        examples.select("label", "text").mapInArrow(to_vectors, schema)
    )
    estimator = LogisticRegression(
        family=family, regParam=penalty, maxIter=steps, tol=1e-5, standardization=False
    )
    model = estimator.fit(train_df.coalesce(train_df.count() // _EXAMPLES_PER_TASK + 1))
    return (
        np.ascontiguousarray(model.coefficientMatrix.toArray()),
        model.interceptVector.toArray(),
    )
