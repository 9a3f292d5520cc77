"""Parse raw text cells into typed values and validate them against column constraints.

An empty cell becomes null in every column. String columns keep all other text unchanged. For other types, leading
and trailing spaces are ignored and the text must be one of:

* a number: an optional sign, ASCII digits, and an optional decimal point followed by digits. Identifiers and
  quantities are truncated; ages and amounts are rounded half away from zero;
* a boolean: ``true`` or ``false`` (case-insensitive), or a number, which is true if its integer part is nonzero;
* a valid date in ``YYYY-MM-DD`` format.

Malformed values and numbers that overflow their type become null. Spark's casts are more permissive (they accept
``1e3``, or ``2024`` as a date), so each cast is guarded by a regex.

These functions take and return SQL expression strings, which are generated for every column of a table and passed
to a single ``selectExpr``.
"""

from __future__ import annotations

from trastienda.schema import ColumnSpec

_NUMBER_PATTERN = r"r'\A *[+-]?[0-9]++(\.[0-9]++)? *\z'"
_DATE_PATTERN = r"r'\A *(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} *\z'"
_BOOLEAN_PATTERN = r"r'(?i)\A *(true|false) *\z'"


def to_text_sql(value: str, value_type: str) -> str:
    """Build SQL that converts a value of any type to a string. NaN becomes null."""
    if value_type in ("float", "double"):
        return f"CASE WHEN {value} IS NOT NULL AND NOT isnan({value}) THEN format_string('%.10f', {value}) END"
    return f"CAST({value} AS string)"


def parse_cell_sql(text: str, column: ColumnSpec) -> str:
    """Build SQL that parses a cell as the column's type. Empty or unparseable cells become null."""
    if column.type == "string":
        return f"nullif({text}, '')"
    if column.type == "date":
        return (
            f"CASE WHEN {text} RLIKE {_DATE_PATTERN} THEN try_cast({text} AS date) END"
        )
    integer_part = f"substring_index({text}, '.', 1)"
    if column.type == "boolean":
        return (
            f"CASE WHEN {text} RLIKE {_NUMBER_PATTERN} THEN {integer_part} RLIKE '[1-9]' "
            f"WHEN {text} RLIKE {_BOOLEAN_PATTERN} THEN try_cast({text} AS boolean) END"
        )
    if column.type.startswith("decimal"):
        number = text
    else:
        number = (
            f"try_cast({text} AS decimal(19,0))" if column.rounded else integer_part
        )
    return f"CASE WHEN {text} RLIKE {_NUMBER_PATTERN} THEN try_cast({number} AS {column.type}) END"


def violation(text: str, value: str, column: ColumnSpec) -> str:
    """Build SQL for a cell's first violation: ``type``, ``required``, ``length`` or ``range``; null if valid."""
    cases = [f"WHEN {value} IS NULL AND {text} <> '' THEN 'type'"]
    if column.required:
        cases.append(f"WHEN {value} IS NULL THEN 'required'")
    if column.max_length:
        cases.append(
            f"WHEN char_length(rtrim({value})) > {column.max_length} THEN 'length'"
        )
    if column.check:
        cases.append(f"WHEN NOT ({value} {column.check}) THEN 'range'")
    return f"CASE {' '.join(cases)} END"


def trim_to_length_sql(value: str, column: ColumnSpec) -> str:
    """Build SQL that truncates a value to the column's maximum length. Valid values lose only trailing spaces."""
    return f"left({value}, {column.max_length})" if column.max_length else value
