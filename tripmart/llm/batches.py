"""Batch many small groups into one Python call to amortize the per-call overhead."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def map_whole_groups(
    df: DataFrame, func: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """Apply `func` to Arrow batches sorted by the numeric `group` column, never splitting a group across batches.

    The caller must bound the group size.
    """

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_group = [], None
        for batch in batches:
            group_ids = batch["group"].to_numpy()
            last_group_start = int(np.searchsorted(group_ids, group_ids[-1]))
            if last_group_start or (buffer and buffered_group != group_ids[-1]):
                yield func(pa.concat_batches([*buffer, batch[:last_group_start]]))
                buffer = []
            buffer.append(batch[last_group_start:])
            buffered_group = group_ids[-1]
        if buffer:
            yield func(pa.concat_batches(buffer))

    return (
        df.repartition("group")
        .sortWithinPartitions("group")
        .mapInArrow(map_partition, schema)
    )
