"""Apply a function per group, optimized for a large number of small groups."""

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wardledger.llm.text_batches import Batches

GroupFunction = Callable[[pa.RecordBatch], pa.RecordBatch]


def apply_per_group(
    df: DataFrame, keys: Sequence[str], function: GroupFunction, schema: str
) -> DataFrame:
    """Apply `function` to each group. Groups must have bounded size and non-null integer keys.

    This replaces `applyInArrow`, which opens a stream to Python for every group, an overhead that
    dominates for small groups. Instead, sorted rows are sent in large batches, and each task
    splits them at key boundaries.
    """
    sorted_df = df.repartition(*keys).sortWithinPartitions(*keys)
    return sorted_df.mapInArrow(partial(_apply_to_groups, keys, function), schema)


def _apply_to_groups(
    keys: Sequence[str], function: GroupFunction, batches: Batches
) -> Batches:
    for _, chunks in groupby(_split_batches_by_key(keys, batches), itemgetter(0)):
        yield function(pa.concat_batches([chunk for _, chunk in chunks]))


def _split_batches_by_key(
    keys: Sequence[str], batches: Batches
) -> Iterator[tuple[list[int], pa.RecordBatch]]:
    for batch in filter(len, batches):
        key_values = np.column_stack([batch[key].to_numpy() for key in keys])
        boundaries = np.flatnonzero((key_values[1:] != key_values[:-1]).any(axis=1)) + 1
        for start, end in pairwise([0, *boundaries, len(batch)]):
            yield key_values[start].tolist(), batch.slice(start, end - start)
