"""The training set, output column names and fitted model type shared by all algorithms."""

from dataclasses import dataclass

from pyspark.ml import Transformer
from pyspark.sql import DataFrame

from playlake.learning.encoding import VECTOR, Encoding
from playlake.session import materialize_bounded

SEED = 42

# Per-task limit on MLlib's cached training data, and the estimated size of a row and of each vector element.
TASK_BYTES = 128 << 20
_BYTES_PER_ROW, _BYTES_PER_PLACE = 300, 8

LABEL = "_label"
PREDICTION = "_prediction"
PROBABILITY = "_probability"
LEAF = "_leaf"
# Column prefix, followed by a label index, for the raw prediction of that label's one-vs-rest classifier.
MARGIN = "_margin"

# A fitted model: a SQL expression over the encoded columns, or MLlib stages that read the feature vector.
type Fitted = str | list[Transformer]


@dataclass(frozen=True)
class TrainingSet:
    """Training data: encoded feature columns and ``LABEL``, the target or its index among ``label_count`` classes."""

    rows: DataFrame
    encoding: Encoding
    label_count: int = 0
    shared_vectors: DataFrame | None = None

    def vectors(self, *extra_cols: str) -> DataFrame:
        """Return the feature vector, label and ``extra_cols``, partitioned for iterative MLlib training.

        Each iteration waits for its slowest task, so the rows are rebalanced to avoid skew. They are then
        materialized to truncate the lineage, so that losing an executor costs only a re-read.

        MLlib caches rows as objects many times their stored size, so partitions are sized by row count to at
        most ``TASK_BYTES`` of cached data. No shuffle may follow the scan: MLlib zips separate reads of a
        partition by position, and row order after a shuffle is nondeterministic.
        """
        if self.shared_vectors is not None:
            return self.shared_vectors
        max_rows_per_task = max(
            1, TASK_BYTES // (_BYTES_PER_ROW + _BYTES_PER_PLACE * self.encoding.width)
        )
        vectors_df = self.encoding.with_vector(self.rows).select(
            VECTOR, LABEL, *extra_cols
        )
        return materialize_bounded(vectors_df.hint("rebalance"), max_rows_per_task)
