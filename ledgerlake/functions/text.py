"""Text normalisation expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_blanks(c) -> Column:
    """Remove leading and trailing spaces and tabs (``trim`` removes spaces only)."""
    return F.regexp_replace(_col(c), r"^[ \t]+|[ \t]+$", "")


def strip_line(c) -> Column:
    """Remove leading and trailing spaces, tabs and carriage returns of a line."""
    return F.regexp_replace(_col(c), r"^[ \t\r]+|[ \t\r]+$", "")


def normalize_name(c) -> Column:
    """Blank-stripped, full Unicode upper case ('ß' becomes 'SS'); inner spaces kept."""
    return F.upper(strip_blanks(c))


def normalize_code(c) -> Column:
    """Space-trimmed upper case, for short codes such as a country."""
    return F.upper(F.trim(_col(c)))


def normalize_status(c) -> Column:
    """Space-trimmed lower case, so 'Paid ' and 'paid' compare equal."""
    return F.lower(F.trim(_col(c)))


def full_name(first, last) -> Column:
    """First name, a space, last name."""
    return F.concat_ws(" ", _col(first), _col(last))
