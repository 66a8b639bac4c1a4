"""Helpers for running NumPy and Arrow code on size-bounded text batches inside Spark tasks."""

import io
import zipfile
from collections.abc import Callable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

import orderloom
from orderloom.sources.files import TemporaryFolder
from orderloom.sources.scratch import get_scratch_root

TextFunction = Callable[[Column | str], Column]

_PACKAGE_ARCHIVE = "orderloom-modules.zip"


def distribute_package(spark: SparkSession) -> None:
    """Make this package importable on the executors, including those that start later."""
    sc = spark.sparkContext
    if any(name.endswith(_PACKAGE_ARCHIVE) for name in sc.listFiles):
        return
    package_dir = Path(orderloom.__file__).parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    temp_dir = TemporaryFolder(spark, get_scratch_root(spark))
    temp_dir.write_bytes(_PACKAGE_ARCHIVE, buffer.getvalue())
    sc.addPyFile(f"{temp_dir.qualified_path}/{_PACKAGE_ARCHIVE}")


def whole_text(text: Column | str) -> Column:
    """Normalize text for all operators: null becomes empty and invalid UTF-8 becomes U+FFFD."""
    return make_valid_utf8(coalesce(text, lit("")))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def make_text_udf(
    spark: SparkSession,
    batch_func: Callable[[pa.StringArray], pa.Array],
    return_type: str,
    slice_bytes: int = 4 * 2**20,
) -> TextFunction:
    """Wrap `batch_func`, which returns one value per normalized text, in an Arrow UDF."""
    distribute_package(spark)

    @arrow_udf(return_type)
    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [batch_func(part) for part in split_text_batch(texts, slice_bytes)]
        )

    return lambda text: process_batch(whole_text(text))


def split_text_batch(texts: pa.Array, slice_bytes: int) -> Iterator[pa.StringArray]:
    """Split a batch into evenly sized slices without splitting any text.

    Each slice is at most `slice_bytes` plus the size of its last text.
    """
    texts = texts.cast(pa.string())
    _, offsets = utf8_bytes(texts)
    split_points = np.linspace(
        0, offsets[-1], offsets[-1] // slice_bytes + 1, endpoint=False
    )
    for start, end in pairwise(
        np.union1d(np.searchsorted(offsets, split_points), len(texts))
    ):
        yield texts[start:end]


def utf8_bytes(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the bytes, and each text's start offset plus the end offset."""
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(texts) + 1, 4 * texts.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]
