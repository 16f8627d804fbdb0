"""Schema validation and normalization for landed JSON listing records.

Checks are generated from ``schemas.LISTING`` as expressions on Spark's VARIANT type. Unlike a typed
JSON reader, VARIANT distinguishes strings from other types and explicit nulls from missing fields.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, expr, size, transform_values, when
from pyspark.sql.types import ArrayType, DataType, MapType, StructType, VariantType

from listinglake.functions.money import DEFAULT_CURRENCY
from listinglake.functions.text import PLACEHOLDER
from listinglake.ingest.batches import Batch, quarantine_invalid_rows
from listinglake.schemas import DOUBLE, BOOLEAN, INT, LISTING, STRING, TIMESTAMP, struct
from listinglake.sources.tables import read_table, spread
from listinglake.sources.warehouse import Warehouse

REQUIRED_FIELDS = ("url", "scraped_at")
# Defaults for missing fields, keyed by path. Arrays and maps default to empty, and structs in
# DEFAULT_BLOCKS use their fields' defaults. Other optional fields may be missing or null.
DEFAULTS = {
    "price.currency": f"'{DEFAULT_CURRENCY}'",
    "price.is_bargain_price": "false",
    "shipping.options[].currency": f"'{DEFAULT_CURRENCY}'",
    "similar_items[].currency": f"'{DEFAULT_CURRENCY}'",
    "reviews.reviews_scraped": "0",
    "reviews.reviews[].verified_buyer": "false",
}
DEFAULT_BLOCKS = ("price", "shipping")

# Formats accepted when coercing values to booleans, numbers and timestamps.
TRUE_PATTERN = "true|t|yes|y|on|1"
FALSE_PATTERN = "false|f|no|n|off|0"
NUMBER_PATTERN = r"^ *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"
DATE_TIME_PATTERN = (
    r"^([0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2})"
    r"(:[0-9]{2}(\.[0-9]+)?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?\z"
)
TYPE_DESCRIPTIONS = {
    DOUBLE: "a number",
    INT: "a whole number",
    BOOLEAN: "a boolean",
    TIMESTAMP: "a date-time",
}


def validate(landed: DataFrame) -> DataFrame:
    """Validate each JSON ``payload``, adding either a typed ``record`` or a rejection ``reason``.

    For valid records, apply defaults, coerce values to the schema's types, drop unknown keys
    and replace placeholder specifications with null.
    """
    # The parser ignores content after the first JSON value. To detect it, wrap the payload in an
    # array with its checksum, which is the second element only if the payload is exactly one value.
    wrapped_sql = "concat('[', payload, ',', xxhash64(payload), ']')"
    parsed_sql = f"try_cast(try_parse_json({wrapped_sql}) AS array<variant>)"
    is_json_sql = "try_cast(get(_json, 1) AS bigint) = xxhash64(payload)"
    error_sql = _value_error_sql("_json[0]", LISTING, "")
    string_record_sql = (
        f"try_cast(_json[0] AS {_with_string_leaves(LISTING).simpleString()})"
    )
    validated = (
        landed.withColumn("_json", expr(parsed_sql))
        .withColumn("reason", expr(f"if({is_json_sql}, {error_sql}, 'not valid JSON')"))
        .withColumn("_texts", expr(f"if(reason IS NULL, {string_record_sql}, NULL)"))
        .withColumn("record", expr(_cast_nested_sql("_texts", LISTING, "")))
    )
    specifications = nullify_placeholders(col("record.specifications"))
    normalized_record = (
        col("record").withField("specifications", specifications).cast(LISTING)
    )
    return validated.withColumn("record", normalized_record).drop("_json", "_texts")


def screen_payloads(warehouse: Warehouse, landed: DataFrame) -> Batch:
    """Parse ``(record_id, payload)`` rows into records and quarantine invalid payloads unchanged."""
    validated = validate(landed).selectExpr(
        "record_id",
        "if(reason IS NULL, NULL, payload) AS payload",
        "reason",
        "record.*",
    )
    return quarantine_invalid_rows(warehouse, validated, "rejected_payloads")


def nullify_placeholders(specifications: Column) -> Column:
    """Replace specification values that are exactly a dash with null, preserving their keys."""
    return transform_values(
        specifications, lambda _, value: when(value != PLACEHOLDER, value)
    )


def list_lengths() -> list[Column]:
    """Return sizes of a record's specifications and arrays; null ``reviews`` gives a null count."""
    return [
        size("specifications").alias("spec_count"),
        array_size("images").alias("image_count"),
        array_size("shipping.options").alias("shipping_count"),
        array_size("similar_items").alias("similar_count"),
        array_size("reviews.reviews").alias("review_count"),
    ]


def _value_error_sql(value_sql: str, data_type: DataType, path: str) -> str:
    """Build SQL returning the first validation error for a present VARIANT, or null if valid."""

    def type_error_sql(expected: str) -> str:
        return f"'{path or 'the payload'} is not {expected}'"

    def first_error_sql(items_sql: str, item_error_sql: str, expected: str) -> str:
        errors_sql = f"array_compact(transform({items_sql}, item -> {item_error_sql}))"
        return f"get(coalesce({errors_sql}, array({type_error_sql(expected)})), 0)"

    if isinstance(data_type, StructType):
        error_sql = _struct_error_sql("block", data_type, path)
        return f"transform(array(try_cast({value_sql} AS {_variant_struct_ddl(data_type)})), block -> {error_sql})[0]"
    if isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, StructType
    ):
        # Each cast to VARIANT copies the value, so unpack an array of objects in a single cast.
        structs_sql = f"try_cast({value_sql} AS array<{_variant_struct_ddl(data_type.elementType)}>)"
        return first_error_sql(
            structs_sql,
            _struct_error_sql("item", data_type.elementType, f"{path}[]"),
            "a list",
        )
    if isinstance(data_type, ArrayType):
        item_error_sql = _value_error_sql("item", data_type.elementType, f"{path}[]")
        return first_error_sql(
            f"try_cast({value_sql} AS array<variant>)", item_error_sql, "a list"
        )
    if isinstance(data_type, MapType):
        map_values_sql = f"map_values(try_cast({value_sql} AS map<string,variant>))"
        return first_error_sql(
            map_values_sql,
            _field_error_sql("item", data_type.valueType, f"{path}[]"),
            "an object",
        )
    if data_type == STRING:
        return f"if(schema_of_variant({value_sql}) = 'STRING', NULL, {type_error_sql('text')})"
    is_invalid_sql = f"exists(array(string({value_sql})), leaf -> {_cast_scalar_sql('leaf', data_type)} IS NULL)"
    return f"if({is_invalid_sql}, {type_error_sql(TYPE_DESCRIPTIONS[data_type])}, NULL)"


def _struct_error_sql(struct_sql: str, schema: StructType, path: str) -> str:
    """Build SQL returning the first error in a value already cast to its ``_variant_struct_ddl``."""
    checks_sql = ", ".join(
        _field_error_sql(
            f"{struct_sql}.{field.name}", field.dataType, _child_path(path, field.name)
        )
        for field in schema
    )
    return f"if({struct_sql} IS NULL, '{path or 'the payload'} is not an object', coalesce({checks_sql}))"


def _variant_struct_ddl(schema: StructType) -> str:
    return struct(**dict.fromkeys(schema.names, VariantType())).simpleString()


def _field_error_sql(value_sql: str, data_type: DataType, path: str) -> str:
    has_default = (
        path in DEFAULTS
        or path in DEFAULT_BLOCKS
        or isinstance(data_type, (ArrayType, MapType))
    )
    missing_error_sql = f"'{path} is missing'" if path in REQUIRED_FIELDS else "NULL"
    null_error_sql = (
        f"'{path} is null'" if path in REQUIRED_FIELDS or has_default else "NULL"
    )
    return (
        f"CASE WHEN {value_sql} IS NULL THEN {missing_error_sql} WHEN is_variant_null({value_sql}) THEN {null_error_sql} "
        f"ELSE {_value_error_sql(value_sql, data_type, path)} END"
    )


def _cast_nested_sql(value_sql: str, data_type: DataType, path: str) -> str:
    """Build SQL to cast a valid value with string leaves to ``data_type``, applying defaults."""
    if isinstance(data_type, StructType):
        fields_sql = ", ".join(
            f"'{field.name}', "
            + _cast_nested_sql(
                f"{value_sql}.{field.name}",
                field.dataType,
                _child_path(path, field.name),
            )
            for field in data_type
        )
        struct_sql = f"named_struct({fields_sql})"
        return (
            struct_sql
            if path in DEFAULT_BLOCKS
            else f"if({value_sql} IS NULL, NULL, {struct_sql})"
        )
    if isinstance(data_type, ArrayType):
        element_sql = _cast_nested_sql("item", data_type.elementType, f"{path}[]")
        return f"coalesce(transform({value_sql}, item -> {element_sql}), array())"
    if isinstance(data_type, MapType):
        return f"coalesce({value_sql}, map())"
    number_sql = (
        f"try_cast(try_cast({value_sql} AS double) AS {data_type.simpleString()})"
    )
    cast_sql = (
        number_sql
        if data_type in (DOUBLE, INT)
        else _cast_scalar_sql(value_sql, data_type)
    )
    return f"coalesce({cast_sql}, {DEFAULTS[path]})" if path in DEFAULTS else cast_sql


def _cast_scalar_sql(value_sql: str, data_type: DataType) -> str:
    """Build SQL to parse a string expression as ``data_type``, returning null if it is invalid."""
    number_sql = f"if({value_sql} RLIKE r'{NUMBER_PATTERN}', try_cast({value_sql} AS double), NULL)"
    if data_type == DOUBLE:
        return f"if(abs(try_cast({value_sql} AS double)) < double('inf'), {number_sql}, NULL)"
    if data_type == INT:
        return f"if(try_cast({value_sql} AS double) % 1 = 0, try_cast({number_sql} AS int), NULL)"
    if data_type == BOOLEAN:
        return (
            rf"CASE WHEN {value_sql} RLIKE r'(?i)^({TRUE_PATTERN})\z' THEN true "
            rf"WHEN {value_sql} RLIKE r'(?i)^({FALSE_PATTERN})\z' THEN false END"
        )
    if data_type == TIMESTAMP:
        with_seconds_sql = f"regexp_replace({value_sql}, '^(.{{16}})(?!:)', '$1:00')"
        timestamp_sql = f"try_cast({with_seconds_sql} AS timestamp)"
        return f"if({value_sql} RLIKE r'{DATE_TIME_PATTERN}' AND year({timestamp_sql}) BETWEEN 1 AND 9999, {timestamp_sql}, NULL)"
    return value_sql


def _with_string_leaves(data_type: DataType) -> DataType:
    if isinstance(data_type, StructType):
        return struct(
            **{field.name: _with_string_leaves(field.dataType) for field in data_type}
        )
    if isinstance(data_type, ArrayType):
        return ArrayType(_with_string_leaves(data_type.elementType))
    return data_type if isinstance(data_type, MapType) else STRING


def _child_path(path: str, name: str) -> str:
    return f"{path}.{name}" if path else name


def validate_listings(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Validate landed records, quarantine invalid ones and return the result for each record."""
    landed = spread(read_table(spark, data_dir, "listing_feed"))
    return screen_payloads(Warehouse(spark, location), landed).checked.selectExpr(
        "record_id",
        "reason IS NULL AS is_valid",
        "reason",
        "url",
        "scraped_at",
        "ref_no",
        "people_viewing_now",
        "price.currency",
        "price.current_price",
        "price.is_bargain_price",
        "array_size(images) AS image_count",
    )
