"""Parsers that turn scraped label text into numbers.

Each parser is a column expression that yields NULL where the text does
not parse, so callers can tell "absent" (the raw value is NULL) from
"unparsable" (raw value present, parsed value NULL) and report either.
All of them run inside whole-stage code generation; none calls Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as the site writes it: ASCII white space plus every Unicode
# space separator, which includes the no-break space U+00A0.
WS = r"[\s\p{Z}]"


def trim_ws(col: Column) -> Column:
    """Strip white space, including no-break spaces, from both ends."""
    return F.regexp_replace(col, rf"^{WS}+|{WS}+$", "")


def strict_int(col: Column) -> Column:
    """The whole text, trimmed, must be an optionally signed 32-bit integer."""
    t = trim_ws(col)
    return F.when(t.rlike(r"^[+-]?[0-9]+$"), t.try_cast("int"))


def digits_to_int(col: Column) -> Column:
    """Concatenate every ASCII digit: ``'85 000'`` gives 85000, ``'1.5'`` gives 15."""
    d = F.regexp_replace(col, "[^0-9]", "")
    return F.when(d != "", d.try_cast("int"))


def first_int(col: Column) -> Column:
    """The first run of digits: ``'3 / 9'`` gives 3 and ``'-1 / 9'`` gives 1."""
    d = F.regexp_extract(col, "[0-9]+", 0)
    return F.when(d != "", d.try_cast("int"))


def first_decimal(col: Column) -> Column:
    """The first run of digits and dots: ``'54.3 м²'`` gives 54.3, ``'2,7 м'`` gives 2.0.

    A run that is not a number (``'.'`` in ``'ок. 45'``, or ``'2.7.'``) gives NULL.
    """
    d = F.regexp_extract(col, "[0-9.]+", 0)
    return F.when(d.rlike(r"^[0-9]*\.?[0-9]*$") & d.rlike("[0-9]"), d.try_cast("double"))


def zero_to_null(col: Column) -> Column:
    """Zero means "not given" for ceiling height, kitchen area and year."""
    return F.when(col != 0, col)


PARSERS = {
    "strict_int": strict_int,
    "digits": digits_to_int,
    "first_int": first_int,
    "first_decimal": first_decimal,
}


def parse(parser: str, col: Column) -> Column:
    """Apply the parser named in a field rule; ``'text'`` passes the value through."""
    if parser == "text":
        return col
    return PARSERS[parser](col)
