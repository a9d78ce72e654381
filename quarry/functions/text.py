"""Column expressions for parsing raw lines and tidying text, all JVM-side."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A comma and the field after it. Quoted parts may stand anywhere in a field and hold commas; a doubled quote ends one
# part and begins the next. A part that is never closed reaches to the end of the line.
CSV_FIELD = r',((?:[^,"]++|"[^"]*+(?:"|$))*+)'

NUL = "\u0000"
CTRL_A = "\u0001"


def split_fields(line: Column, sep: str) -> Column:
    """Split at every ``sep`` character, keeping trailing empty fields."""
    return F.split(line, _regex_literal(sep), -1)


def _regex_literal(sep: str) -> str:
    if len(sep) == 1 and sep in r".$|()[]{}^?*+\\":
        return "\\" + sep
    return sep


def unquote(field: Column) -> Column:
    """A CSV field without its enclosing double quotes, doubled quotes undone; empty is NULL."""
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.regexp_replace(F.substring(field, 2, F.length(field) - 2), '""', '"')
    value = F.when(quoted, inner).otherwise(field)
    return F.when(field == "", F.lit(None)).otherwise(value)


def split_quoted_csv(line: Column) -> Column:
    """Fields of one CSV line, read from left to right and unquoted."""
    return F.transform(F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(CSV_FIELD), F.lit(1)), unquote)


def na_to_null(field: Column, token: str = "NA") -> Column:
    """NULL where the field holds the missing-value token."""
    return F.when(field == token, F.lit(None)).otherwise(field)


def title_case(col: Column) -> Column:
    """First letter of each space-separated word upper case, the rest lower case."""
    return F.initcap(F.lower(col))


def collapse_spaces(col: Column) -> Column:
    """Trim spaces at both ends and reduce inner runs of spaces to one."""
    return F.regexp_replace(F.trim(col), " {2,}", " ")


def replace_line_breaks(col: Column, replacement: str = "") -> Column:
    """Replace LF, CR and Ctrl-A inside a string (they break line-oriented text tables)."""
    return F.regexp_replace(col, "[\n\r\u0001]", replacement.replace("\\", "\\\\").replace("$", "\\$"))
