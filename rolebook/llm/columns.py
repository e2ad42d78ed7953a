"""Column expressions shared by the corpus operators."""

from collections.abc import Callable
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    isnull,
    lit,
    make_valid_utf8,
    shiftrightunsigned,
    size,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20
_MAX_BUFFERED_RESULTS = 256
_SLICE_BYTES = 1 << 18


def whole_text(name: str = "text") -> Column:
    """Sanitize a text column for Python: null becomes an empty string and invalid UTF-8 becomes U+FFFD."""
    return coalesce(make_valid_utf8(name), lit(""))


def document_key() -> Column:
    """Return a key that identifies documents and sorts by ID (nulls last), even if IDs are duplicated or null.

    Rows with the same ID and text count as one document. The key is never null, so it is safe to use as a join key.
    """
    return struct(
        isnull("doc_id").alias("no_id"), "doc_id", xxhash64("text").alias("text_hash")
    )


def uniform_draw(seed: int, *columns: Column | str) -> Column:
    """Hash the seed and column values to a uniform number in [0, 1) that is deterministic across task retries."""
    return shiftrightunsigned(xxhash64(lit(seed), *columns), 11) / float(2**53)


def make_arrow_udf(
    func: Callable[..., pa.Array], return_type: DataType | str
) -> Callable[..., Column]:
    """Wrap ``func``, which operates on Arrow arrays, as a UDF.

    Spark's default batch size suits narrow rows. With full documents, the JVM and Python copies use hundreds of
    megabytes of off-heap memory per task, so this sets a lower limit unless the session already configures one.
    """
    conf = SparkSession.active().conf
    if conf.get(_BATCH_SETTING, None) is None:
        conf.set(_BATCH_SETTING, _BATCH_BYTES)
    return arrow_udf(func, return_type)


def apply_per_row(func: Callable, return_type: str, *columns: Column) -> Column:
    """Apply ``func`` to each row through an Arrow UDF, holding only a few rows as Python objects at a time."""
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(*arrays: pa.Array) -> pa.Array:
        results = (func(*(value.as_py() for value in row)) for row in zip(*arrays))
        chunks = [
            pa.array(batch, arrow_type)
            for batch in batched(results, _MAX_BUFFERED_RESULTS)
        ]
        return pa.chunked_array(chunks, arrow_type).combine_chunks()

    return make_arrow_udf(apply, spark_type)(*columns)


def apply_vectorized(
    func: Callable[[list[str]], list], return_type: str, text: Column
) -> Column:
    """Like :func:`apply_per_row`, but call a vectorized ``func`` on batches of texts sized to fit the CPU cache."""
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(texts: pa.Array) -> pa.Array:
        slice_ids = np.cumsum(pc.binary_length(texts).to_numpy()) // _SLICE_BYTES
        bounds = [*np.flatnonzero(np.diff(slice_ids, prepend=-1)), len(texts)]
        chunks = [
            pa.array(func(texts[start:stop].to_pylist()), arrow_type)
            for start, stop in pairwise(bounds)
        ]
        return pa.chunked_array(chunks, arrow_type).combine_chunks()

    return make_arrow_udf(apply, spark_type)(text)


def replace_ranges(text: Column, ranges: Column, replacement: str) -> Column:
    """Replace each span of ``text`` covered by ``ranges`` (start and end, in code points) with ``replacement``.

    Ranges may overlap and be unsorted. Text with no ranges is returned unchanged and is not sent to Python.
    """

    def replace(value: str | None, spans: list[dict] | None) -> str | None:
        if value is None:
            return None
        segments, cursor = [], 0
        for start, end in sorted((span["start"], span["end"]) for span in spans):
            if start >= cursor:
                segments.append(value[cursor:start])
            cursor = max(cursor, end)
        return replacement.join([*segments, value[cursor:]])

    affected_text = when(size(ranges) > 0, make_valid_utf8(text))
    return coalesce(apply_per_row(replace, "string", affected_text, ranges), text)
