"""Save named NumPy arrays to files in shared storage for tasks to memory-map."""

import uuid
from collections.abc import Mapping

import numpy as np
import pyarrow as pa

from panelmend import task_files
from panelmend.llm.arrays import to_list_array


def save_arrays(directory: str, arrays: Mapping[str, np.ndarray]) -> str:
    """Write 1-D ``arrays`` to a new file and return its path.

    Each call generates a unique file name, so a retried task never collides with earlier attempts.
    """
    path = f"{directory}/{uuid.uuid4().hex}.arrow"
    batch = pa.record_batch(
        {name: to_list_array(arr, [0, len(arr)]) for name, arr in arrays.items()}
    )
    with task_files.create(path) as stream, pa.ipc.new_file(
        stream, batch.schema
    ) as writer:
        writer.write_batch(batch)
    return path


def load_arrays(path: str) -> dict[str, np.ndarray]:
    """Load saved arrays as read-only: memory-mapped if the storage is mounted, else downloaded."""
    with task_files.open_file(path, mapped=True) as source:
        batch = pa.ipc.open_file(source).get_batch(0)
    return {name: batch[name].values.to_numpy() for name in batch.schema.names}
