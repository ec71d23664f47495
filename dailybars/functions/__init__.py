"""Column expressions shared by all jobs. They use Spark's built-in functions and run in the JVM."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def column(value: ColumnOrName) -> Column:
    """Return a Column from either a Column or a column name, as Spark's functions do."""
    return F.col(value) if isinstance(value, str) else value


def quoted(*path: str) -> Column:
    """Reference a column or struct field by its exact name, which may contain dots, spaces or backticks."""
    return F.col(".".join("`" + name.replace("`", "``") + "`" for name in path))
