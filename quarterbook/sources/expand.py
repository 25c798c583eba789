"""Flat-map each input row, such as a file, to many output rows without holding them all in memory."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quarterbook.batches import map_batches

_BATCH_BYTES = 4 << 20
_ROW_BYTES = 256


def expand_rows(
    df: DataFrame,
    input_columns: Sequence[str],
    generate_rows: Callable[..., Iterable[tuple]],
    schema: str,
    size_of: Callable[[tuple], int] = lambda row: 0,
) -> DataFrame:
    """Replace ``input_columns`` with the tuples ``generate_rows`` yields for them, passing other columns through.

    Input and output are streamed in batches of a few megabytes. ``size_of`` estimates the size in bytes of a tuple's
    large values.
    """
    passthrough_fields = [
        field for field in df.schema if field.name not in input_columns
    ]
    passthrough_names = [field.name for field in passthrough_fields]
    generated_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(generated_schema)

    def build_output_batch(
        batch: pa.RecordBatch, source_indices: list[int], output_rows: list[tuple]
    ) -> pa.RecordBatch:
        passthrough_columns = (
            batch.select(passthrough_names).take(source_indices).columns
        )
        generated_columns = [
            pa.array(values, field.type)
            for values, field in zip(zip(*output_rows), arrow_schema)
        ]
        return pa.record_batch(
            passthrough_columns + generated_columns,
            names=passthrough_names + arrow_schema.names,
        )

    def expand_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            source_indices = []
            output_rows = []
            buffered_bytes = 0
            for source_index, values in enumerate(
                zip(*batch.select(input_columns).columns)
            ):
                for row in generate_rows(*(value.as_py() for value in values)):
                    source_indices.append(source_index)
                    output_rows.append(row)
                    buffered_bytes += _ROW_BYTES + size_of(row)
                    if buffered_bytes >= _BATCH_BYTES:
                        yield build_output_batch(batch, source_indices, output_rows)
                        source_indices = []
                        output_rows = []
                        buffered_bytes = 0
            if output_rows:
                yield build_output_batch(batch, source_indices, output_rows)

    return map_batches(
        df, expand_batches, StructType(passthrough_fields + generated_schema.fields)
    )
