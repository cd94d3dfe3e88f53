"""Spark-to-Arrow type mappings for code that builds Arrow batches directly."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    ByteType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructType,
    TimestampNTZType,
)

_SIMPLE_TYPES = {
    BooleanType: pa.bool_(),
    ByteType: pa.int8(),
    ShortType: pa.int16(),
    IntegerType: pa.int32(),
    LongType: pa.int64(),
    FloatType: pa.float32(),
    DoubleType: pa.float64(),
    StringType: pa.string(),
    BinaryType: pa.binary(),
    DateType: pa.date32(),
    TimestampNTZType: pa.timestamp("us"),
}


def arrow_type(data_type: DataType) -> pa.DataType:
    if isinstance(data_type, ArrayType):
        return pa.list_(pa.field("element", arrow_type(data_type.elementType)))
    if isinstance(data_type, StructType):
        return pa.struct(arrow_schema(data_type))
    if type(data_type) not in _SIMPLE_TYPES:
        raise TypeError(f"no Arrow type is set for {data_type.simpleString()}")
    return _SIMPLE_TYPES[type(data_type)]


def arrow_schema(schema: StructType) -> pa.Schema:
    return pa.schema([(field.name, arrow_type(field.dataType)) for field in schema])
