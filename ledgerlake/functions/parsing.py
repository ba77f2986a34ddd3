"""Column expressions that turn raw landed text into typed values.

Everything here is a built-in Spark expression, so it runs inside whole-stage
code generation; nothing calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A money amount as landed: an optional minus sign, digits, and optionally a
# dot with one or two digits.  Anything else ("12,50", "1.2e3", "NaN", "€45")
# is not an amount.
AMOUNT_PATTERN = r"^-?[0-9]+(\.[0-9]{1,2})?\z"
# A whole number written with digits and an optional minus sign.
INTEGER_PATTERN = r"^-?[0-9]+\z"
# Date spellings accepted from landed files: ISO and day.month.year.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
DOTTED_DATE_PATTERN = r"^[0-9]{2}\.[0-9]{2}\.[0-9]{4}\z"

MONEY = "decimal(18,2)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_amount(c, type_name: str = MONEY) -> Column:
    """The amount as a decimal, or NULL when missing or not an amount.

    Only spaces around the value are ignored.  ``try_cast`` keeps an amount too
    large for the type from failing the job; it becomes NULL like any other
    value that does not parse.
    """
    text = F.trim(_col(c))
    return F.when(text.rlike(AMOUNT_PATTERN), text.try_cast(type_name))


def amount_parses(c) -> Column:
    """True when ``parse_amount`` yields a value (never NULL itself)."""
    return parse_amount(c).isNotNull()


def parse_long(c) -> Column:
    """A whole number written as plain digits, else NULL."""
    text = _col(c)
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def parse_iso_date(c) -> Column:
    """A real calendar date written yyyy-MM-dd, else NULL (2023-02-30 is NULL)."""
    text = _col(c)
    return F.when(text.rlike(ISO_DATE_PATTERN), F.try_to_date(text, "yyyy-MM-dd"))


def parse_dotted_date(c) -> Column:
    """A real calendar date written dd.MM.yyyy, else NULL."""
    text = _col(c)
    return F.when(text.rlike(DOTTED_DATE_PATTERN), F.try_to_date(text, "dd.MM.yyyy"))


def parse_order_date(c) -> Column:
    """A real date written either yyyy-MM-dd or dd.MM.yyyy, else NULL."""
    return F.coalesce(parse_iso_date(c), parse_dotted_date(c))


def strict_cast(c, type_name: str) -> Column:
    """A cast that fails the job on a bad value (ANSI mode), for trusted inputs."""
    return _col(c).cast(type_name)


def landing_day(path_col) -> Column:
    """The landing date in a path such as ``raw/orders/2024-03-09/orders-1.csv``."""
    day = F.regexp_extract(_col(path_col), r"/([0-9]{4}-[0-9]{2}-[0-9]{2})/", 1)
    return parse_iso_date(day)


def parse_whole_json(c) -> Column:
    """The value of a text that is one complete JSON value and nothing else, or else NULL.

    The parser stops after the first value, so text behind it shows only when
    the whole is set inside an array and inside an object.
    """
    text = _col(c)
    in_array = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    in_object = F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}")))
    return F.when(in_array.isNotNull() & in_object.isNotNull(), F.try_parse_json(text))
