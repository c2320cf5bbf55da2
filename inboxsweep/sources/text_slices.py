"""Record batches cut by the size of their texts, so that parsing holds little at once.

A parsed text takes about ten times its size in a Python worker, and Spark hands a worker up to
``spark.sql.execution.arrow.maxBytesPerBatch`` (64 MB) of rows together.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Python workers run this module's code; ship it with the task so that
# executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Bytes of text that are parsed together.
SLICE_BYTES = 1_000_000


def text_slices(batches: Iterable[pa.RecordBatch], column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """All rows of ``batches`` in order, in slices of up to ``limit`` bytes of text in ``column``; a longer text is alone."""
    for batch in batches:
        start = held = 0
        for row, size in enumerate(pc.binary_length(batch.column(column)).to_pylist()):
            size = size or 0
            if row > start and held + size > limit:
                yield batch.slice(start, row - start)
                start, held = row, 0
            held += size
        yield batch.slice(start)
