"""Native Spark column expressions, evaluated row by row in the JVM."""

from pyspark.sql import Column
from pyspark.sql.functions import col

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Accept a column name wherever a column is expected, as Spark's own functions do."""
    return col(value) if isinstance(value, str) else value


def quoted(text: str) -> str:
    """Escape and quote text as a Spark SQL string literal."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'").replace("{", "\\{")
    return f"'{escaped}'"
