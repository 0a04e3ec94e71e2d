"""Parsing of ``name, roast`` text lines.

Two parsers exist. ``delimited_fields`` is the typed reader used to publish the
roast dataset; ``parse_roast_line`` is the strict line parser with a fixed
fallback for anything malformed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Surrounding white space; Java's \s plus the no-break space.
_EDGE_SPACE = r"^[\s\u00a0]+|[\s\u00a0]+$"
# A number in plain decimal notation: optional sign, digits, optional fraction.
PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
# A whole number: optional sign and digits only.
WHOLE_NUMBER = r"^[+-]?[0-9]+$"


def strip_space(col: Column) -> Column:
    return F.regexp_replace(col, _EDGE_SPACE, "")


def field(col: Column, index: int) -> Column:
    """The ``index``-th comma-separated field (0-based) of a line, null when absent."""
    return F.get(F.split(col, ",", -1), index)


def csv_name_roast_text(line: Column) -> dict[str, Column]:
    """Headerless CSV fields as written: text before the first comma, and between first and second."""
    return {"name": field(line, 0), "roast": field(line, 1)}


def delimited_fields(line: Column) -> dict[str, Column]:
    """Typed ``name, roast``: trimmed name; roast a plain decimal number, else null."""
    name = strip_space(field(line, 0))
    roast_text = strip_space(field(line, 1))
    roast = F.when(roast_text.rlike(PLAIN_DECIMAL), roast_text.cast("double"))
    return {"name": name, "roast": roast}


def is_blank(line: Column) -> Column:
    return strip_space(line) == F.lit("")


def parse_roast_line(line: Column, fallback_name: str = "unknown", fallback_roast: int = 0) -> dict[str, Column]:
    """Strict parse: exactly two fields after dropping trailing commas and a whole-number roast.

    Anything else (blank lines, one or three fields, decimal or word roasts,
    numbers beyond 32 bits) gives the fallback pair.
    """
    trimmed = F.regexp_replace(line, ",+$", "")
    parts = F.split(trimmed, ",", -1)
    roast_text = strip_space(F.get(parts, 1))
    roast = F.when(roast_text.rlike(WHOLE_NUMBER), roast_text.try_cast("int"))
    ok = (F.size(parts) == 2) & roast.isNotNull()
    return {
        "name": F.when(ok, F.get(parts, 0)).otherwise(F.lit(fallback_name)),
        "roast": F.when(ok, roast).otherwise(F.lit(fallback_roast)),
    }
