"""Strict, schema-driven JSON parsing with Spark's built-in JSON functions.

``from_json`` alone is too lenient for external service responses: it ignores trailing content
after the first value, accepts any token as a string, and drops a whole array if one element is
invalid. Scalars that need type validation are therefore parsed as variants, which preserve their
JSON type, and then checked.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    array_size,
    col,
    concat,
    from_json,
    get,
    lit,
    map_entries,
    map_from_entries,
    map_keys,
    reverse,
    schema_of_variant,
    struct,
    substring_index,
    transform,
    transform_values,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    LongType,
    MapType,
    StructField,
    StructType,
    VariantType,
)

from funnelworks.operators.frames import with_pushdown_barrier

_SENTINEL_FIELD = "_end_of_text"

# Spark has no per-call option for this. It only permits input that would otherwise be an error.
_ALLOW_DUPLICATE_KEYS_SETTING = "spark.sql.variant.allowDuplicateKeys"

_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "misfit",
}

# The JSON value types accepted for each Spark scalar type.
_JSON_TYPES = {
    "string": ["STRING"],
    "boolean": ["BOOLEAN"],
    "bigint": ["BIGINT"],
    "double": ["BIGINT", "DOUBLE", "DECIMAL"],
}


def with_parsed_json(
    df: DataFrame, output_col: str, text: Column, schema: str
) -> DataFrame:
    """Parse ``text`` into a struct column of ``schema``; null unless it is exactly one JSON object.

    A missing or mistyped field or array element becomes null without affecting the others. Text
    that matches the schema is parsed once; only corrupt records go through a fallback parse.
    To verify that the whole input was consumed, it is wrapped in an array with a sentinel object
    holding its hash, which must be parsed back intact. For duplicate keys, the last value is kept.
    """
    df.sparkSession.conf.set(_ALLOW_DUPLICATE_KEYS_SETTING, "true")
    target_schema = StructType.fromDDL(schema)
    pair_type = ArrayType(
        StructType([*target_schema.fields, StructField(_SENTINEL_FIELD, LongType())])
    )
    sentinel = xxhash64(text)
    wrapped = concat(
        lit('{"pair":['), text, lit(f',{{"{_SENTINEL_FIELD}":'), sentinel, lit("}]}")
    )

    def unwrap(pair: Column, variant_types: Collection[str]) -> Column:
        parsed_sentinel = get(pair, 1)[_SENTINEL_FIELD].try_cast("bigint")
        is_complete = (array_size(pair) == 2) & (parsed_sentinel == sentinel)
        return when(
            is_complete,
            _cast_struct_variants(get(pair, 0), target_schema, variant_types),
        )

    first_pass_schema = (
        StructType()
        .add("pair", _to_variant_schema(pair_type, ["string"]))
        .add("misfit", "string")
    )
    fallback_variant = try_variant_get(
        try_parse_json("_first.misfit"), "$.pair", "variant"
    )
    parsed = with_pushdown_barrier(
        df, "_first", from_json(wrapped, first_pass_schema, _JSON_OPTIONS)
    )
    parsed = parsed.withColumn(
        "_second", fallback_variant.try_cast(_to_variant_schema(pair_type, _JSON_TYPES))
    )

    document = when(
        col("_first.misfit").isNull(), unwrap(col("_first.pair"), ["string"])
    ).otherwise(unwrap(col("_second"), _JSON_TYPES))
    return with_pushdown_barrier(parsed, output_col, document).drop("_first", "_second")


def may_contain_string(document: Column, value: str) -> Column:
    """Cheaply prefilter raw JSON for the string ``value``, allowing only false positives."""
    return document.contains(f'"{value}"') | document.contains("\\")


def _to_variant_schema(dtype: DataType, variant_types: Collection[str]) -> DataType:
    """Recursively replace the scalar types listed in ``variant_types`` with ``VariantType``."""
    match dtype:
        case StructType():
            fields = (
                StructField(f.name, _to_variant_schema(f.dataType, variant_types))
                for f in dtype
            )
            return StructType(list(fields))
        case ArrayType():
            return ArrayType(_to_variant_schema(dtype.elementType, variant_types))
        case MapType():
            return MapType(
                dtype.keyType, _to_variant_schema(dtype.valueType, variant_types)
            )
    return VariantType() if dtype.simpleString() in variant_types else dtype


def _cast_variants(
    value: Column, dtype: DataType, variant_types: Collection[str]
) -> Column:
    """Cast a value parsed with :func:`_to_variant_schema` to ``dtype``.

    Mistyped scalars become null.
    """
    if (
        _to_variant_schema(dtype, variant_types) == dtype
        and "map<" not in dtype.simpleString()
    ):
        return value
    match dtype:
        case StructType():
            return _cast_struct_variants(value, dtype, variant_types)
        case ArrayType():
            return transform(
                value,
                lambda item: _cast_variants(item, dtype.elementType, variant_types),
            )
        case MapType():
            deduplicated = _deduplicate_map_keys(value)
            return transform_values(
                deduplicated,
                lambda _, v: _cast_variants(v, dtype.valueType, variant_types),
            )
    json_type = substring_index(schema_of_variant(value), "(", 1)
    return when(
        json_type.isin(_JSON_TYPES[dtype.simpleString()]), value.try_cast(dtype)
    )


def _cast_struct_variants(
    value: Column, dtype: StructType, variant_types: Collection[str]
) -> Column:
    fields = (
        _cast_variants(value[f.name], f.dataType, variant_types).alias(f.name)
        for f in dtype
    )
    return when(value.isNotNull(), struct(*fields))


def _deduplicate_map_keys(map_col: Column) -> Column:
    """Remove the duplicate map keys left by ``from_json``, keeping the last value for each."""
    keys = map_keys(map_col)
    reversed_entries = reverse(map_entries(map_col))
    last_entries = F.filter(
        reversed_entries,
        lambda entry, i: array_position(reverse(keys), entry.key) == i + 1,
    )
    has_duplicates = array_size(array_distinct(keys)) < array_size(keys)
    return when(has_duplicates, map_from_entries(last_entries)).otherwise(map_col)
