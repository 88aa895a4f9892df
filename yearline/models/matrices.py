"""Convert Arrow list arrays to dense NumPy matrices for per-task linear algebra."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from yearline.session import register_pickle_by_value

register_pickle_by_value(__name__)


def to_dense_matrix(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pivot lists of (label, value) into a matrix with one row per list and one column per label.

    Returns the labels in ascending order, the values with 0 where missing, and a presence mask.
    """
    labels, flat_values = lists.flatten().flatten()
    unique_labels = labels.unique().sort()
    rows = np.repeat(np.arange(len(lists)), lists.value_lengths())
    columns = pc.index_in(labels, unique_labels).to_numpy()
    values = np.zeros((len(lists), len(unique_labels)))
    present = np.zeros(values.shape, dtype=bool)
    values[rows, columns] = flat_values.to_numpy()
    present[rows, columns] = True
    return unique_labels.to_numpy(zero_copy_only=False), values, present
