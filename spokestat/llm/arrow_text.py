"""Running a Python function over the whole texts of a DataFrame in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Documents can be very long, so few of them travel in one Arrow batch.
ROWS_PER_BATCH = 250


def texts_of(column: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of a string column; a null text is an empty one."""
    return [text or b"" for text in column.cast(pa.binary()).to_pylist()]


def bounded_batches(df: DataFrame) -> None:
    """Make Spark hand the Python functions of ``df`` small Arrow batches."""
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(ROWS_PER_BATCH))


def append_columns(df: DataFrame, schema: str, compute: Callable[[list[bytes]], dict[str, list]],
                   text: str = "text") -> DataFrame:
    """``df`` with the columns of ``schema``, which ``compute`` derives from a list of texts.

    An input column of the same name as a new one (in any case) is replaced.
    """
    bounded_batches(df)
    added = StructType.fromDDL(schema)
    taken = {name.lower() for name in added.names}
    kept = df.select(*[df[name] for name in df.columns if name.lower() not in taken or name == text])
    arrow_types = to_arrow_schema(added)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            result = compute(texts_of(batch.column(text)))
            new = [pa.array(result[field.name], field.type) for field in arrow_types]
            yield pa.RecordBatch.from_arrays([*batch.columns, *new], [*batch.schema.names, *arrow_types.names])

    return kept.mapInArrow(run, StructType(kept.schema.fields + added.fields))
