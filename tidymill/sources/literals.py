"""Build small DataFrames and schemas from Python literals."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType


def schema_of(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def from_columns(
    spark: SparkSession,
    columns: Mapping[str, Sequence[object]],
    schema: StructType | str | None = None,
) -> DataFrame:
    """Create a DataFrame from equal-length lists or NumPy arrays. NaN becomes null; `schema` is inferred if omitted."""
    arrays = {
        name: pa.array([None if v != v else v for v in values])
        for name, values in columns.items()
    }
    return spark.createDataFrame(pa.table(arrays), schema)


def from_records(
    spark: SparkSession,
    records: Sequence[Mapping[str, object]],
    schema: StructType | str | None = None,
) -> DataFrame:
    """Create a DataFrame with one row per mapping. Missing keys become null."""
    if isinstance(schema, str):
        schema = DataType.fromDDL(schema)
    names = (
        schema.names
        if schema
        else dict.fromkeys(name for record in records for name in record)
    )
    return from_columns(
        spark,
        {name: [record.get(name) for record in records] for name in names},
        schema,
    )


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    return (
        spark.range(1)
        .select(
            *[F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
        )
        .limit(0)
    )
