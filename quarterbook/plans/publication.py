"""Publish the current panel as a plain Parquet dataset for pandas, Polars, DuckDB or any other reader.

A store's internal files are unsafe to read directly: they include superseded and uncommitted writes, and their column
types differ.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from quarterbook.functions.cells import CELL_TYPES, cast_cell, type_rank
from quarterbook.functions.sql import exprs, quoted
from quarterbook.operators.wide import StoredVariables
from quarterbook.sources.publications import publish
from quarterbook.sources.schemas import schema_to_columns

CURRENT_DIR = "current"

# A separate partition column keeps the date in the data files. Variable columns never contain a hyphen, so this name
# cannot collide with one.
_QUARTER_PARTITION_COLUMN = "report-quarter"


def publish_panel(panel: DataFrame, output_dir: str) -> DataFrame:
    """Publish a full panel to ``OUTPUT_DIR/current``, partitioned by quarter, and return a scan of the output.

    All files share the same schema. String variables whose current values are all numeric are cast to a numeric type.
    """
    quarter = expr("concat(year(callymd), 'Q', quarter(callymd))")
    rows = _with_narrowest_types(panel).withColumn(_QUARTER_PARTITION_COLUMN, quarter)
    (published,) = publish(
        panel.sparkSession,
        output_dir,
        {CURRENT_DIR: rows},
        partition_by=_QUARTER_PARTITION_COLUMN,
    )
    return published.drop(_QUARTER_PARTITION_COLUMN)


def compute_control_totals(panel: DataFrame) -> DataFrame:
    """Compute the type, counts and total per date and populated variable, for downstream reconciliation.

    ``control_total`` is the sum of absolute values, or the sum of lengths for string variables.
    """
    variables = StoredVariables(schema_to_columns(panel.schema))
    # Position 0 is a non-null sentinel in every row, so its count is the row count for the date.
    magnitudes = panel.selectExpr(
        "callymd",
        f"posexplode(concat(array(0D), {variables.magnitudes()})) AS (place, size)",
    )
    by_position = magnitudes.where("size IS NOT NULL").groupBy("callymd", "place")
    totals = by_position.agg(
        *exprs("count(*) AS value_count", "sum(size) AS control_total")
    )
    summary = totals.selectExpr(
        "*", "max(value_count) OVER (PARTITION BY callymd) AS row_count"
    ).where("place > 0")
    metadata_expr = f"inline(array(element_at({variables.catalog()}, place)))"
    return summary.selectExpr(
        "callymd", metadata_expr, "row_count", "value_count", "control_total"
    )


def _with_narrowest_types(panel: DataFrame) -> DataFrame:
    string_columns = [
        name
        for name, dtype in StoredVariables(
            schema_to_columns(panel.schema)
        ).types.items()
        if dtype == "string"
    ]
    if not string_columns:
        return panel
    cells = panel.selectExpr(
        f"posexplode(array({', '.join(map(quoted, string_columns))})) AS (place, cell)"
    )
    ranks = cells.groupBy("place").agg(*exprs(f"max({type_rank('cell')}) AS rank"))
    numeric_ranks = ranks.where(f"rank < {CELL_TYPES.index('string')}").collect()
    cast_exprs = {
        string_columns[i]: cast_cell(quoted(string_columns[i]), CELL_TYPES[rank])
        for i, rank in numeric_ranks
    }
    return panel.withColumns(dict(zip(cast_exprs, exprs(*cast_exprs.values()))))
