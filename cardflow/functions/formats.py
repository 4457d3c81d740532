"""Strict parsing of individual CSV lines and JSON strings.

Spark's built-in readers are permissive: they close unterminated quotes and ignore content after a
JSON object. Malformed payment records must be detected instead.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "true"}

ESCAPED_COLUMN = "Percent Encoded"
_ESCAPES = (("%", "%25"), ("\n", "%0A"), ("\r", "%0D"))

# JSON token patterns.
_STRING = r'"(?:[^"\\]++|\\.)*+"'
_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+"
_BARE_INFINITY = rf'\A(?:{_STRING}|[^"I])*+I'

# Matches a quoted cell (inner quotes doubled), a cell with no leading quote, or an empty cell.
_CELL = r'"(?:[^"]++|"")*+"|[^",][^,]*+|'


def parse_csv_line(line: Column) -> Column:
    """Split a line into unquoted cells; null if a quoted cell is unclosed or has trailing text."""
    cells = F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(f"({_CELL}),"), 1)
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(rf"\A(?:{_CELL})(?:,(?:{_CELL}))*+\z"),
        F.transform(cells, _unquote_cell),
    )


def _unquote_cell(cell: Column) -> Column:
    inner = F.substring(cell, 2, F.length(cell) - 2)
    return F.when(
        cell.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(cell)


def escape_line_breaks(df: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Escape line breaks so each CSV record is one line, and add the flag :data:`ESCAPED_COLUMN`.

    The flag is ``yes`` for records with a line break, and only their strings are percent-encoded.
    ``keep_empty`` also flags and encodes records with an empty string, which becomes a lone ``%``.
    """
    string_cols = [name for name, dtype in df.dtypes if dtype == "string"]
    concatenated = F.concat_ws("", *string_cols)
    needs_escaping = concatenated.contains("\n") | concatenated.contains("\r")
    if keep_empty:
        needs_escaping |= F.array_contains(F.array(*string_cols), "")

    def escape_column(name: str) -> Column:
        text = F.col(name)
        for char, encoded in _ESCAPES:
            text = F.replace(text, F.lit(char), F.lit(encoded))
        return (
            F.when(F.isnull(ESCAPED_COLUMN), F.col(name))
            .when(F.col(name) == "", "%")
            .otherwise(text)
        )

    flagged_df = df.withColumn(ESCAPED_COLUMN, F.when(needs_escaping, "yes"))
    return flagged_df.withColumns({name: escape_column(name) for name in string_cols})


def unescape_cell(cell: Column) -> Column:
    """Decode a cell from a record whose :data:`ESCAPED_COLUMN` flag is ``yes``."""
    text = cell
    for char, encoded in reversed(_ESCAPES):
        text = F.replace(text, F.lit(encoded), F.lit(char))
    return F.when(cell == "%", "").otherwise(text)


def parse_single_json_object(text: Column, fields: str) -> Column:
    """Parse the given fields into a struct; null unless the text is exactly one JSON object.

    The text is parsed as the first of two array elements, which makes trailing content a syntax
    error. The second is a sentinel holding the text's hash, so the input cannot forge it and
    close the array early. ``NaN`` is the only non-standard literal allowed.
    """
    digest = F.sha1(text)
    wrapped = F.concat(F.lit("["), text, F.lit(',{"_seal":"'), digest, F.lit('"}]'))
    elements = F.from_json(
        wrapped, f"array<struct<{fields}, _seal: string>>", JSON_OPTIONS
    )

    def extract_object(parsed: Column) -> Column:
        has_sentinel = (F.size(parsed) == 2) & (F.get(parsed, 1)["_seal"] == digest)
        return F.when(has_sentinel & ~text.rlike(_BARE_INFINITY), F.get(parsed, 0))

    # Pass the elements through transform() so the JSON is parsed only once.
    return F.transform(F.array(elements), extract_object)[0]


def quote_json_numbers(text: Column) -> Column:
    """Quote every number in a JSON string to preserve its original representation."""
    return F.regexp_replace(
        text, rf'\G((?:{_STRING}|[^"0-9-])*+)({_NUMBER})(?!\s*:)', '$1"$2"'
    )


def is_json_number(value: Column) -> Column:
    """Check whether a variant value is numeric."""
    return F.schema_of_variant(value).rlike(r"\A(?:BIGINT|DECIMAL|DOUBLE)")
