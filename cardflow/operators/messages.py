"""Serialise and parse JSON payment messages, in both batch and streaming DataFrames."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardflow.functions.dates import LOCAL_ZONE, local_date
from cardflow.functions.formats import (
    JSON_OPTIONS,
    quote_json_numbers,
    parse_single_json_object,
)
from cardflow.operators.evaluation import with_column_once
from cardflow.operators.payments import normalize_missing, with_parsed_columns
from cardflow.schemas import WIRE_FIELDS

_STRING_FIELD_NAMES = [
    field.wire_name for field in WIRE_FIELDS if field.type == "string"
]

# Matches a numeric literal, such as 12.50, that may not round-trip when parsed as a string.
_LOSSY_NUMBER_PATTERN = r"\s*+(?:-0|-?[0-9]++[.eE])"

# Matches a flat object with no such literal. In Java, atomic groups scan faster than possessive
# character classes.
_FLAT_JSON_PATTERN = rf'\A(?:(?>[^\[}}:]*):(?>(?!{_LOSSY_NUMBER_PATTERN})|(?<="Zip":)))*+(?>[^\[}}:]*)\}}\z'


def encode_payment() -> Column:
    """Serialise a row's wire fields as a UTF-8 JSON object, writing missing fields as null."""
    fields = F.struct(
        *(F.col(field.name).alias(field.wire_name) for field in WIRE_FIELDS)
    )
    return F.to_json(fields, {"ignoreNullFields": "false"}).cast("binary")


def message_text() -> Column:
    """Decode ``msg_value`` as a string, or null if it is missing or not valid UTF-8."""
    return F.try_validate_utf8(F.col("msg_value").cast("string"))


def parse_messages(messages: DataFrame) -> DataFrame:
    """Add the ``corrupt`` flag and the typed wire fields to each message.

    A message is corrupt unless its value is exactly one JSON object. All fields of a corrupt
    message are null, whereas a type mismatch nulls only the affected field.
    """
    parsed = with_column_once(messages, "_typed", _parse_typed_json())
    validated = with_column_once(parsed, "_fields", _parse_and_validate_json())
    fields = (f"_fields.`{field.wire_name}` AS {field.name}" for field in WIRE_FIELDS)
    flattened = validated.selectExpr("*", "_fields IS NULL AS corrupt", *fields)
    finite_zip = F.when(F.abs("zip") < float("inf"), F.col("zip"))
    return normalize_missing(
        flattened.drop("_typed", "_fields").withColumn("zip", finite_zip)
    )


def read_payments(messages: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Parse messages and add the derived columns and ``ingest_date``, the local send date."""
    payments = with_parsed_columns(parse_messages(messages))
    return payments.withColumn("ingest_date", local_date("msg_ts", zone))


@cache
def _parse_typed_json() -> Column:
    schema = ", ".join(f"`{field.wire_name}` {field.type}" for field in WIRE_FIELDS)
    options = JSON_OPTIONS | {"columnNameOfCorruptRecord": "_flawed"}
    return F.from_json(message_text(), f"{schema}, _flawed string", options)


@cache
def _parse_and_validate_json() -> Column:
    """Return the ``from_json`` result, strictly reparsing the few ambiguous messages.

    ``from_json`` reports syntax errors and numeric type mismatches alike, ignores trailing content,
    accepts unquoted infinity, reformats numbers in string fields, and coerces booleans, arrays and
    objects to strings.
    """
    parsed = F.col("_typed")
    text = F.col("msg_value").cast("string")
    use_fast_path = (
        parsed.isNotNull() & parsed["_flawed"].isNull() & text.rlike(_FLAT_JSON_PATTERN)
    )
    for token in ("true", "false", "Inf", "INF"):
        use_fast_path &= ~text.contains(token)

    def replace_string_fields(variants: Column) -> Column:
        fields = parsed
        for name in _STRING_FIELD_NAMES:
            is_string = F.schema_of_variant(variants[name]) == "STRING"
            fields = fields.withField(
                f"`{name}`", F.when(is_string, variants[name].cast("string"))
            )
        return F.when(variants.isNotNull(), fields)

    schema = ", ".join(f"`{name}`: variant" for name in _STRING_FIELD_NAMES)
    # Bind values through transform() so they are evaluated once rather than once per reference.
    quoted = F.array(quote_json_numbers(message_text()))
    variants = F.transform(
        quoted, lambda json_text: parse_single_json_object(json_text, schema)
    )
    reparsed = F.transform(variants, replace_string_fields)[0]
    return F.when(use_fast_path, parsed).otherwise(reparsed)
