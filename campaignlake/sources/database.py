"""Parallel JDBC reads of relational database tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def read_database_table(
    spark: SparkSession,
    jdbc_options: Mapping[str, str],
    table: str,
    schema: StructType,
    partition_column: str,
    connections: int = 8,
) -> DataFrame:
    """Read ``table`` over JDBC, range-partitioned on the integer ``partition_column``, and cast it to ``schema``.

    ``jdbc_options`` holds Spark's JDBC options, such as ``url`` and the credentials. ``connections``
    caps the concurrent connections to limit the load on a production database. Filters on the result,
    such as a high-water mark, are pushed down to the database.
    """

    def read_jdbc(**options: str) -> DataFrame:
        return spark.read.format("jdbc").options(**jdbc_options, **options).load()

    low, high = read_jdbc(
        query=f"SELECT MIN({partition_column}) AS low, MAX({partition_column}) AS high FROM {table}"
    ).first()
    partition_options = (
        {}
        if low is None
        else build_jdbc_partition_options(
            partition_column, int(low), int(high), connections
        )
    )
    df = read_jdbc(dbtable=table, fetchsize="10000", **partition_options)
    return df.select(
        *[F.col(field.name).cast(field.dataType).alias(field.name) for field in schema]
    )


def build_jdbc_partition_options(
    column: str, low: int, high: int, connections: int
) -> dict[str, str]:
    """Build the JDBC options that partition the inclusive range ``low`` to ``high`` across the connections."""
    return {
        "partitionColumn": column,
        "lowerBound": str(low),
        "upperBound": str(high + 1),
        "numPartitions": str(min(connections, high + 1 - low)),
    }
