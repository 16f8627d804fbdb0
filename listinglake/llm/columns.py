"""Arrow UDF column helpers and the binary serialization format for token ids."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    lit,
    make_valid_utf8,
    octet_length,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from listinglake.session import register_module_by_value

register_module_by_value(__name__)

# Token ids are serialized as binary values of little-endian uint32. Spark copies binary values in
# bulk, whereas it converts arrays element by element.
TOKEN_ID_DTYPE = np.dtype("<u4")


def sanitize_text(text: Column | str) -> Column:
    """Prepare text for Python UDFs: null becomes empty, and invalid UTF-8 becomes U+FFFD."""
    return coalesce(make_valid_utf8(text), lit(""))


def map_column(
    func_factory: Callable[[], Callable[[Any], Any]], column: Column, return_type: str
) -> Column:
    """Apply a function to every value. ``func_factory`` creates that function once per task."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    @arrow_udf(return_type)
    def map_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        func = func_factory()
        for batch in batches:
            yield pa.array([func(value) for value in batch.to_pylist()], arrow_type)

    # Mark as nondeterministic, or Spark may inline the UDF into every filter and column that uses it.
    return map_batches.asNondeterministic()(column)


def token_id_count(ids: Column | str) -> Column:
    """Return the number of token ids in a binary value."""
    return (octet_length(ids) / TOKEN_ID_DTYPE.itemsize).cast("long")


def token_id_array(ids: Column | str) -> Column:
    """Deserialize binary token ids to an integer array; null becomes an empty array."""
    non_null_ids = coalesce(ids, lit(b""))
    return map_column(
        lambda: lambda raw: np.frombuffer(raw, TOKEN_ID_DTYPE),
        non_null_ids,
        "array<bigint>",
    )
