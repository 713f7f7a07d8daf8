"""Parsing of the raw text columns of listings and reviews.

Everything here is a built-in Spark expression, so it runs inside whole-stage codegen and is
safe under ANSI mode: bad text gives null instead of an error. The accepted number formats are
stricter than Spark's casts (which also accept ``1d`` or ``Infinity``), so each parser checks
the text against a pattern before casting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Euros per US dollar used for all published prices.
EUR_PER_USD = 0.9
# Kilobytes per megabyte when sizes are normalized.
KB_PER_MB = 1000.0

# A plain decimal number: optional sign, digits with an optional fraction, no exponent.
_PLAIN_DECIMAL = r"^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+))\s*\z"
# A decimal number with an optional exponent.
_DECIMAL_WITH_EXPONENT = r"^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*\z"

# English month names, January to December, as written in listing update dates.
MONTH_NAMES = [
    "january", "february", "march", "april", "may", "june",
    "july", "august", "september", "october", "november", "december",
]
_LONG_DATE = r"^(?i)(" + "|".join(MONTH_NAMES) + r") ([0-9]{1,2}), ([0-9]{4})\z"


def _as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def quote_name(name: str) -> str:
    """A column name as a Spark SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def _fill(template: str, x: str) -> str:
    return template.replace("{x}", x)


# Spark SQL spellings of the parsers. ``{x}`` stands for any SQL expression; the functions
# below fill it with a column name. Building each parser as one SQL expression keeps plan
# construction to a single call instead of a tree of Column calls.
_PLAIN_FLOAT_SQL = (
    "CASE WHEN regexp_extract({x}, r'" + _PLAIN_DECIMAL + "', 1) != '' "
    "THEN CAST(try_cast(regexp_extract({x}, r'" + _PLAIN_DECIMAL + "', 1) AS FLOAT) AS DOUBLE) END"
)
_MONTHS_SQL = "array(" + ", ".join(f"'{m}'" for m in MONTH_NAMES) + ")"
LONG_DATE_SQL = (
    "CASE WHEN regexp_extract({x}, r'" + _LONG_DATE + "', 1) != '' THEN try_to_date(concat_ws('-', "
    "regexp_extract({x}, r'" + _LONG_DATE + "', 3), CAST(array_position(" + _MONTHS_SQL
    + ", lower(regexp_extract({x}, r'" + _LONG_DATE + "', 1))) AS STRING), "
    "regexp_extract({x}, r'" + _LONG_DATE + "', 2)), 'yyyy-M-d') END"
)
NUMERIC_SQL = (
    "CASE WHEN regexp_extract({x}, r'" + _DECIMAL_WITH_EXPONENT + "', 1) != '' "
    "THEN try_cast(regexp_extract({x}, r'" + _DECIMAL_WITH_EXPONENT + "', 1) AS DOUBLE) "
    "WHEN lower(trim({x})) = 'nan' THEN CAST('NaN' AS DOUBLE) END"
)
_INSTALL_DIGITS = "regexp_replace(replace({x}, ',', ''), r'\\+\\z', '')"
INSTALLS_SQL = (
    "CASE WHEN " + _INSTALL_DIGITS + " rlike r'^[0-9]+\\z' "
    "THEN try_cast(" + _INSTALL_DIGITS + " AS BIGINT) END"
)
LEADING_VERSION_SQL = "nullif(regexp_extract({x}, r'^([0-9]+(?:\\.[0-9]+)*)', 1), '')"


def price_sql(rate: float = EUR_PER_USD) -> str:
    return "(" + _fill(_PLAIN_FLOAT_SQL, "translate({x}, '$', '')") + f" * {float(rate)!r}D)"


def size_sql(kb_per_mb: float = KB_PER_MB) -> str:
    return ("CASE WHEN endswith({x}, 'M') THEN " + _fill(_PLAIN_FLOAT_SQL, "replace({x}, 'M', '')")
            + " WHEN endswith({x}, 'k') THEN " + _fill(_PLAIN_FLOAT_SQL, "replace({x}, 'k', '')")
            + f" / {float(kb_per_mb)!r}D END")


def _expr(template: str, name: str) -> Column:
    if not isinstance(name, str):
        raise TypeError("parsers take a column name")
    return F.expr(_fill(template, quote_name(name)))


def plain_decimal_as_float(name: str) -> Column:
    """Text holding a plain decimal number, rounded to single precision and widened to double.

    Anything else gives null. The round trip through float mirrors how the marketplace job
    has always parsed prices and sizes, so ``4.99`` becomes 4.989999771118164.
    """
    return _expr(_PLAIN_FLOAT_SQL, name)


def convert_price(name: str, rate: float = EUR_PER_USD) -> Column:
    """Dollar price text to euros: drop every ``$``, parse as float, widen, multiply by ``rate``."""
    return _expr(price_sql(rate), name)


def size_in_mb(name: str, kb_per_mb: float = KB_PER_MB) -> Column:
    """Size text to megabytes. ``19M`` is 19.0 and ``500k`` is 0.5; other suffixes give null.

    The suffix test is case-sensitive. Every occurrence of the suffix letter is removed before
    the rest is parsed, as the original job did.
    """
    return _expr(size_sql(kb_per_mb), name)


def has_known_size_unit(name: str) -> Column:
    """True when the size text ends in ``k`` or ``M`` (case-sensitive); null text gives null."""
    return _expr("(endswith({x}, 'k') OR endswith({x}, 'M'))", name)


def parse_long_date(name: str) -> Column:
    """``January 7, 2018`` style text to a date; the month name's case is ignored.

    Abbreviated months, ISO dates, padded text and impossible dates give null.
    """
    return _expr(LONG_DATE_SQL, name)


def parse_numeric(name: str) -> Column:
    """Text to double: decimal numbers (optionally signed, with exponent) parse, ``nan`` in any
    case is NaN, and anything else is null."""
    return _expr(NUMERIC_SQL, name)


def is_real_number(value) -> Column:
    """True for a double that is neither null nor NaN."""
    value = _as_col(value)
    return value.isNotNull() & ~F.isnan(value)


def parse_installs(name: str) -> Column:
    """Install bucket text such as ``10,000+`` to its lower bound; anything else gives null."""
    return _expr(INSTALLS_SQL, name)


def leading_version(name: str) -> Column:
    """The leading dotted version number of text like ``4.0.3 and up``; null if none."""
    return _expr(LEADING_VERSION_SQL, name)


def zero_if_missing(name: str) -> Column:
    """Null or NaN become 0 (NaN only applies to floating-point columns)."""
    return _expr("CASE WHEN {x} IS NULL OR isnan({x}) THEN 0 ELSE {x} END", name)


# DuckDB spellings of the parsers above, used by the reference SQL of the queries.
SQL_PLAIN_DECIMAL_FLOAT = (
    "CAST(CAST(NULLIF(regexp_extract({x}, '^\\s*([+-]?(?:[0-9]+\\.?[0-9]*|\\.[0-9]+))\\s*$', 1),"
    " '') AS FLOAT) AS DOUBLE)"
)
SQL_CONVERT_PRICE = "(" + SQL_PLAIN_DECIMAL_FLOAT.format(x="replace({x}, '$', '')") + " * 0.9)"
SQL_SIZE_MB = (
    "CASE WHEN suffix({x}, 'M') THEN " + SQL_PLAIN_DECIMAL_FLOAT.format(x="replace({x}, 'M', '')")
    + " WHEN suffix({x}, 'k') THEN " + SQL_PLAIN_DECIMAL_FLOAT.format(x="replace({x}, 'k', '')")
    + " / 1000.0 END"
)
SQL_LONG_DATE = (
    "TRY_CAST(NULLIF(regexp_extract({x}, '" + _LONG_DATE.replace("\\z", "$") + "', 3), '') || '-' ||"
    " list_position(['" + "','".join(MONTH_NAMES) + "'], lower(regexp_extract({x}, '"
    + _LONG_DATE.replace("\\z", "$") + "', 1))) || '-' || regexp_extract({x}, '"
    + _LONG_DATE.replace("\\z", "$") + "', 2) AS DATE)"
)
SQL_PARSE_NUMERIC = (
    "CASE WHEN regexp_matches({x}, '^\\s*[+-]?(?:[0-9]+\\.?[0-9]*|\\.[0-9]+)(?:[eE][+-]?[0-9]+)?\\s*$')"
    " THEN CAST(trim({x}, ' \t\n\r\f' || chr(11)) AS DOUBLE)"
    " WHEN lower(trim({x}, ' \t\n\r\f' || chr(11))) = 'nan' THEN CAST('NaN' AS DOUBLE) END"
)


def sql(template: str, x: str) -> str:
    """Fill a DuckDB expression template with a column expression."""
    return template.replace("{x}", x)
