"""Small DataFrame helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added while ``df`` already has such a column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def text_size(df: DataFrame, text_col: str = "text") -> int:
    """Total UTF-8 bytes of a text column, read in one pass."""
    return df.agg(F.sum(F.octet_length(text_col).cast("long"))).first()[0] or 0


def slices(batches, text_col: str, limit: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut record batches into runs of rows with at most ``limit`` bytes of text, one row at least."""
    for batch in batches:
        size = pc.fill_null(pc.binary_length(batch.column(text_col)), 0).to_numpy(zero_copy_only=False)
        upto = np.cumsum(size, dtype=np.int64)
        at = 0
        while at < len(size):
            before = upto[at - 1] if at else 0
            end = max(at + 1, int(np.searchsorted(upto, before + limit, side="right")))
            yield batch.slice(at, end - at)
            at = end
