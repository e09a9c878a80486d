"""Running a text function over Arrow batches of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickframe.sources.tables import new_run_dir

SLICE_BYTES = 8 << 20
_SOURCE = "_source_text"


def slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that one slice holds at most ``limit`` bytes of text, or a single longer row."""
    start, held = 0, 0
    for i, n in enumerate(pc.binary_length(batch.column(column)).to_pylist()):
        if held and held + (n or 0) > limit:
            yield batch.slice(start, i - start)
            start, held = i, 0
        held += n or 0
    if start < batch.num_rows:
        yield batch.slice(start)


def texts(column: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of a string column, with nulls as empty texts."""
    return [x or b"" for x in column.cast(pa.binary()).to_pylist()]


def add_columns(df: DataFrame, source: str, added: StructType,
                kernel: Callable[[], Callable[[list[bytes]], list]]) -> DataFrame:
    """Append columns computed from the bytes of ``source``.

    ``kernel`` runs once per task and returns a function from a list of texts to
    one list or Arrow array per added column.  An existing column with the name
    of an added one is replaced, as ``withColumn`` does.
    """
    names = {f.name.lower() for f in added}
    kept = [c for c in df.columns if c.lower() not in names]
    rows = df.select(*kept, F.coalesce(F.col(source), F.lit("")).alias(_SOURCE))
    schema = StructType(df.select(*kept).schema.fields + added.fields)
    types = {f.name: t for f, t in zip(added, _arrow_types(added))}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        apply = kernel()
        for batch in batches:
            for part in slices(batch, _SOURCE):
                made = apply(texts(part.column(_SOURCE)))
                yield pa.RecordBatch.from_arrays(
                    [part.column(c) for c in kept]
                    + [x if isinstance(x, pa.Array) else pa.array(x, types[n])
                       for n, x in zip(types, made)],
                    names=[*kept, *types])

    return rows.mapInArrow(run, schema)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores before it as long as ``df`` has such a column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = "_" + name
    return name


def _arrow_types(schema: StructType) -> list[pa.DataType]:
    from pyspark.sql.pandas.types import to_arrow_type

    return [to_arrow_type(f.dataType) for f in schema]


def store(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared stage folder and read it back.

    Later steps then start from the written rows, whatever executors are lost.
    """
    spark = df.sparkSession
    path = f"{new_run_dir(spark, 'llm')}/{name}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
