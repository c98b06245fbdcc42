"""Batch-wise processing of texts in Python, a bounded part of a batch at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lotlens.session import JOB_SETTINGS

# Texts handed to one Python call together, in bytes. A longer text goes alone.
SLICE_BYTES = 1 << 20
BATCH_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"


def map_batches(df: DataFrame, run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
                schema: T.StructType | str) -> DataFrame:
    """``mapInArrow`` over batches of bounded size, a setting that stays for the session."""
    df.sparkSession.conf.set(BATCH_LIMIT, JOB_SETTINGS[BATCH_LIMIT])
    return df.mapInArrow(run, schema)


def slices(batch: pa.RecordBatch, column: str | int) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose ``column`` holds about SLICE_BYTES."""
    start, size = 0, 0
    for i, n in enumerate(pc.binary_length(batch.column(column)).to_pylist()):
        if size and size + (n or 0) > SLICE_BYTES:
            yield batch.slice(start, i - start)
            start, size = i, 0
        size += n or 0
    if start < batch.num_rows:
        yield batch.slice(start)


def with_text_columns(docs: DataFrame, compute: Callable[..., list], fields: str,
                      inputs: tuple[str, ...] = ("text",), keep: tuple[str, ...] | None = None) -> DataFrame:
    """Add the columns that ``compute`` derives from each row's text.

    ``compute`` gets the values of ``inputs`` for some rows, one list each; the
    first must be a text and comes as UTF-8 bytes. It returns one list or array
    for each column of ``fields`` (a DDL string). The columns ``keep`` of
    ``docs``, by default all, are kept, save those that ``fields`` names anew.
    No shuffle.
    """
    added = T.StructType.fromDDL(fields)
    kept = [c for c in (docs.columns if keep is None else keep) if c not in added.names]
    # A text that is kept goes to Python once.
    sent = kept + [c for c in inputs if c not in kept]
    frame = docs.select(*[F.col(f"`{c}`") for c in sent])
    places = [sent.index(c) for c in inputs]
    schema = T.StructType(frame.schema.fields[:len(kept)] + added.fields)

    def run(batches):
        from pyspark.sql.pandas.types import to_arrow_type
        types = [to_arrow_type(f.dataType) for f in added.fields]
        for batch in batches:
            for part in slices(batch, places[0]):
                texts, *others = (part.column(i) for i in places)
                made = compute(texts.cast(pa.binary()).to_pylist(), *[c.to_pylist() for c in others])
                new = [pa.array(v, type=t) for v, t in zip(made, types)]
                yield pa.RecordBatch.from_arrays(part.columns[:len(kept)] + new, names=schema.names)

    return map_batches(frame, run, schema)
