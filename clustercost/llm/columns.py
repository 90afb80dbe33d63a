"""Pass input columns through an operator without name collisions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline_outer, struct


def wrap_row() -> Column:
    """Pack all input columns into a ``row`` struct to avoid collisions with temporary columns."""
    return struct("*").alias("row")


def unwrap_row(df: DataFrame) -> DataFrame:
    """Flatten ``row`` and append the other columns, which replace fields of the same name."""
    added_cols = [name for name in df.columns if name != "row"]
    passthrough_cols = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in added_cols
    ]
    return df.select(
        *(col("row")[name].alias(name) for name in passthrough_cols), *added_cols
    )


def with_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of an expensive struct expression as columns.

    Using a generator stops the optimizer from duplicating the expression in downstream filters.
    """
    return unwrap_row(df.select(wrap_row(), inline_outer(array(struct_col))))
