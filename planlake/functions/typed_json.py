"""JSON text read into a Spark schema without bending types.

``from_json`` reads the number 5 as the text "5", the text "NaN" as a number, and drops a whole list for one
element of another type.  Here every value keeps its JSON type: one that does not fit its field reads as null,
and everything around it is kept.  Scalars are parsed as Variants and checked one by one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

NUMERIC = r"^(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL)"


def text_value(v: Column) -> Column:
    """The Variant's text if it is a JSON string, else null."""
    return F.when(F.schema_of_variant(v) == "STRING", F.try_variant_get(v, "$", "string"))


def number_value(v: Column) -> Column:
    """The Variant's value if it is a JSON number, else null."""
    return F.when(F.schema_of_variant(v).rlike(NUMERIC), F.try_variant_get(v, "$", "double"))


def _unchecked(schema: T.DataType) -> T.DataType:
    """The schema with a Variant in place of every scalar and list element."""
    if isinstance(schema, T.StructType):
        return T.StructType([T.StructField(f.name, _unchecked(f.dataType)) for f in schema.fields])
    return T.ArrayType(T.VariantType()) if isinstance(schema, T.ArrayType) else T.VariantType()


def parse_unchecked(text: Column, schema: T.StructType) -> Column:
    """The text's fields as ``checked`` takes them."""
    return F.from_json(text, _unchecked(schema))


def checked(
    value: Column,
    schema: T.DataType,
    text: Callable[[Column], Column] = text_value,
    number: Callable[[Column], Column] = number_value,
) -> Column:
    """A parsed value in the types of ``schema``; ``text`` and ``number`` read the scalars."""
    if isinstance(schema, T.StructType):
        fields = [checked(value[f.name], f.dataType, text, number).alias(f.name) for f in schema.fields]
        return F.when(value.isNotNull(), F.struct(*fields))
    if isinstance(schema, T.ArrayType):
        element = schema.elementType
        items = F.transform(value, lambda v: F.try_variant_get(v, "$", _unchecked(element).simpleString()))
        return F.transform(items, lambda item: checked(item, element, text, number))
    return text(value) if isinstance(schema, T.StringType) else number(value).cast(schema)


def read_json(text: Column, schema: T.StructType) -> Column:
    """JSON text as a struct of ``schema``."""
    # The one-element array has the text parsed once for all fields.
    return F.transform(F.array(parse_unchecked(text, schema)), lambda value: checked(value, schema))[0]
