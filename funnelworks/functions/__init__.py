"""Column expressions that use only Spark built-in functions."""

from pyspark.sql import Column
from pyspark.sql.functions import col

ColumnOrName = Column | str


def column(value: ColumnOrName) -> Column:
    """Convert a column name or expression to a Column, as Spark's own functions do."""
    return col(value) if isinstance(value, str) else value
