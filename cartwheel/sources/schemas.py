"""Bringing tables of differing column types under one schema without loss."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartwheel.functions.text import float_text

# Number types from narrow to wide; each holds every value of those before it.
WHOLE = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
REAL = (T.ByteType, T.ShortType, T.IntegerType, T.DoubleType)


def widest(a: T.DataType, b: T.DataType) -> T.DataType:
    """The type that holds all values of both: a wider number, a record of all fields, else text."""
    if a == b or isinstance(b, T.NullType):
        return a
    if isinstance(a, T.NullType):
        return b
    if isinstance(a, T.StructType) and isinstance(b, T.StructType):
        return merged(a, b)
    if isinstance(a, T.ArrayType) and isinstance(b, T.ArrayType):
        return T.ArrayType(widest(a.elementType, b.elementType))
    if {type(a), type(b)} == {T.FloatType, T.DoubleType}:
        return T.DoubleType()
    for order in (WHOLE, REAL):
        if type(a) in order and type(b) in order:
            return max(a, b, key=lambda t: order.index(type(t)))
    return T.StringType()


def merged(a: T.StructType, b: T.StructType) -> T.StructType:
    """All fields of both records, those of ``a`` first; fields of one name get the widest type."""
    other = {f.name: f.dataType for f in b.fields}
    fields = [T.StructField(f.name, widest(f.dataType, other.get(f.name, T.NullType()))) for f in a.fields]
    return T.StructType(fields + [T.StructField(f.name, f.dataType) for f in b.fields if f.name not in a.names])


def converted(value: Column, given: T.DataType, wanted: T.DataType) -> Column:
    """``value`` in a type that :func:`widest` chose; records become JSON text where text is wanted."""
    if isinstance(wanted, T.StructType) and isinstance(given, T.StructType):
        fields = [
            (converted(value[f.name], given[f.name].dataType, f.dataType) if f.name in given.names else F.lit(None).cast(f.dataType)).alias(f.name)
            for f in wanted.fields
        ]
        return F.when(value.isNotNull(), F.struct(*fields))
    if isinstance(wanted, T.ArrayType) and isinstance(given, T.ArrayType):
        return F.transform(value, lambda x: converted(x, given.elementType, wanted.elementType))
    if isinstance(wanted, T.StringType):
        if isinstance(given, (T.StructType, T.ArrayType, T.MapType)):
            return F.to_json(value, {"ignoreNullFields": "false"})
        if isinstance(given, (T.FloatType, T.DoubleType)):
            return float_text(value.cast("double"))
    return value.cast(wanted)


def appended(tables: list[DataFrame]) -> DataFrame:
    """All rows of the tables, columns matched by name and widened; a column that a table lacks is NULL there."""
    schema = reduce(merged, (t.schema for t in tables))
    aligned = [
        t.select(*(
            (converted(F.col(f"`{f.name}`"), t.schema[f.name].dataType, f.dataType) if f.name in t.columns else F.lit(None).cast(f.dataType)).alias(f.name)
            for f in schema.fields
        ))
        for t in tables
    ]
    return reduce(DataFrame.unionByName, aligned)
