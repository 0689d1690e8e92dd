"""Schema shorthands and helpers for small DataFrames that can be read without a Python worker."""

from collections.abc import Iterable, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)
from pyspark.sql.pandas.types import to_arrow_schema

BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
TEXT = StringType()
TEXT_LIST = ArrayType(TEXT)
TIMESTAMP = TimestampType()


def build_schema(*parts: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``parts``, followed by ``columns`` as nullable fields."""
    base_fields = [field for part in parts for field in part.fields]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


def to_arrow_table(rows: Iterable[Mapping], schema: StructType) -> pa.Table:
    """Convert a small set of rows to an Arrow table using a Spark schema. Missing fields are null."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Mapping], schema: StructType
) -> DataFrame:
    return spark.createDataFrame(to_arrow_table(rows, schema), schema)
