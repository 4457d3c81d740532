"""Parse CSV records by column name from files whose headers may differ."""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardflow.functions.formats import ESCAPED_COLUMN, parse_csv_line, unescape_cell
from cardflow.functions.text import strict_cast
from cardflow.operators.evaluation import isolate_codegen, with_column_once
from cardflow.operators.joins import broadcast_if_small, lookup_join
from cardflow.schemas import Field
from cardflow.sources.textfiles import TextFiles

_IS_WELL_FORMED = "coalesce(_cells IS NOT NULL AND size(_cells) = _width, false)"

# SQL template for the cell at a given index; null if the cell is empty or the line is malformed.
_CELL_TEMPLATE = (
    "if(" + _IS_WELL_FORMED + " AND get(_cells, {0}) <> '', get(_cells, {0}), NULL)"
)

# Best-effort value of the first declared field in a malformed line, ignoring CSV quoting.
_FIRST_CELL_GUESS = """replace(get(split(line_text, ','), _positions[0]), '"')"""


def read_records(files: TextFiles, fields: tuple[Field, ...]) -> DataFrame:
    """Parse each non-empty line after the header into a record with its file metadata.

    ``cells`` is a struct of the declared fields as strings, null if empty or not in the header.
    ``extras`` maps undeclared column names to their values. A record is ``malformed`` if it has an
    unclosed quote, its cell count differs from the header's, or its file has no header. Malformed
    records populate ``first_cell_guess`` instead of ``cells`` and ``extras``.
    See also :func:`with_decoded_values`.
    """
    layouts = (
        with_header_names(files.headers)
        .withColumns(_header_layout_columns(fields))
        .drop("header", "names")
    )
    lines = files.lines.filter("line_no > 0 AND line_text <> ''")
    lines_with_layout = lookup_join(lines, broadcast_if_small(layouts), ["file_id"])
    parsed = with_column_once(
        lines_with_layout, "_cells", parse_csv_line(F.col("line_text"))
    )
    cell_exprs = (
        f"{_CELL_TEMPLATE.format(f'_positions[{i}]')} AS {f.name}"
        for i, f in enumerate(fields)
    )
    extras_expr = f"transform_values(_others, (name, position) -> {_CELL_TEMPLATE.format('position')})"
    records = parsed.selectExpr(
        "*",
        f"NOT {_IS_WELL_FORMED} AS malformed",
        f"struct({', '.join(cell_exprs)}) AS cells",
        f"if({_IS_WELL_FORMED}, {extras_expr}, NULL) AS extras",
        f"if({_IS_WELL_FORMED}, NULL, {_FIRST_CELL_GUESS}) AS first_cell_guess",
    ).drop("_cells", *_header_layout_columns(fields))
    return with_decoded_values(records, fields)


def with_decoded_values(records: DataFrame, fields: tuple[Field, ...]) -> DataFrame:
    """Add ``values``, a copy of ``cells`` with escaped line breaks decoded."""
    return records.withColumn("values", _decode_cells(fields))


@cache
def typed_cells(fields: tuple[Field, ...]) -> dict[str, Column]:
    """Cast each field of ``values`` to its declared type; missing or invalid values become null."""
    return {field.name: strict_cast(cell_value(field), field.type) for field in fields}


def cell_value(field: Field) -> Column:
    return F.col("values")[field.name]


def with_header_names(headers: DataFrame) -> DataFrame:
    """Add ``names``, the parsed header: empty if the header is malformed, null if it is missing."""
    header = F.col("header")
    names = F.when(header.isNotNull(), F.coalesce(parse_csv_line(header), F.array()))
    return with_column_once(headers, "names", names)


def wire_names(fields: Sequence[Field]) -> Column:
    return F.lit([field.wire_name for field in fields])


@cache
def _decode_cells(fields: tuple[Field, ...]) -> Column:
    cells = F.col("cells")
    decoded = F.struct(
        *(unescape_cell(cells[field.name]).alias(field.name) for field in fields)
    )
    is_escaped = isolate_codegen(
        F.try_element_at("extras", F.lit(ESCAPED_COLUMN)) == "yes"
    )
    return F.when(is_escaped, decoded).otherwise(cells)


@cache
def _header_layout_columns(fields: tuple[Field, ...]) -> dict[str, Column]:
    """Build expressions that resolve field positions once per file rather than once per line."""
    header_names = F.col("names")
    declared_names = wire_names(fields)
    extra_names = F.array_except(header_names, declared_names)

    def index_of(name: Column) -> Column:
        return F.array_position(header_names, name).cast("int") - 1

    return {
        "_width": F.size(header_names),
        "_positions": F.transform(declared_names, index_of),
        "_others": F.map_from_arrays(extra_names, F.transform(extra_names, index_of)),
    }
