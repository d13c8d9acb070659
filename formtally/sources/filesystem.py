"""File access from Python workers, where Hadoop's Java API is unavailable."""

import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame

from formtally.runtime import limit_arrow_batch_size, pickle_module_by_value

pickle_module_by_value(__name__)

# Reads the files referenced by a task's record batches and appends a ``file_bytes`` column.
ByteReader = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def map_files(df: DataFrame, func: Callable, schema: str) -> DataFrame:
    """Run ``mapInArrow`` on file contents or references in size-capped batches, as Spark defaults to 10,000 rows."""
    limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(func, schema)


def resolve_arrow_path(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified Hadoop path to an Arrow file system and path."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), re.sub(r"\Afile:/+", "/", uri)
    return fs.FileSystem.from_uri(re.sub(r"\As3a:", "s3:", uri))
