"""Training sets for MLlib's iterative estimators."""

import math
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from orderloom.sources.scratch import materialize, scratch_scope

WEIGHT_COLUMN = "weight"

_CELLS_PER_TASK = 200_000


@contextmanager
def weighted_cells(examples: DataFrame) -> Iterator[DataFrame]:
    """Yield the deduplicated examples, with their counts in `WEIGHT_COLUMN`.

    With quantised features, the orders are read once and training iterates over far fewer rows.
    The result is partitioned and sorted by value, so a fit does not depend on the input's
    partitioning or row order. It is valid only inside the `with` block.
    """
    columns = examples.columns
    with scratch_scope():
        cells = materialize(
            examples.groupBy(*columns).agg(count("*").alias(WEIGHT_COLUMN))
        )
        num_partitions = max(1, math.ceil(cells.count() / _CELLS_PER_TASK))
        yield cells.repartition(num_partitions, *columns).sortWithinPartitions(*columns)
