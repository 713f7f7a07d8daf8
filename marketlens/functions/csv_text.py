"""Splitting raw CSV export lines into fields with built-in regular expressions.

Rules: fields are separated by commas; a field that starts with ``"`` is quoted and ends at the
next lone ``"`` (``""`` inside it stands for one quote), and any text after the closing quote
up to the next comma stays part of the field; quotes elsewhere are literal. A quoted field that
never closes runs to the end of the line. Possessive quantifiers keep the regex engine from
backtracking into a doubled quote, so a line's fields are found in one linear pass.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_QUOTED_BODY = r'(?:[^"]|"")*+'
# Matched against the line with a comma in front, so every field match starts with its comma
# and is never empty (an empty match would make the scan skip the next character).
_FIELD = r',("' + _QUOTED_BODY + r'"[^,]*|"' + _QUOTED_BODY + r'\z|[^,]*)'
_CLOSED = r'(?s)^"(' + _QUOTED_BODY + r')"(.*)\z'
_UNCLOSED = r'(?s)^"(' + _QUOTED_BODY + r')\z'


def _as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_carriage_return(line) -> Column:
    """The line without one trailing carriage return."""
    return F.regexp_replace(_as_col(line), r"\r\z", "")


def raw_fields(line) -> Column:
    """The line's fields as written, quotes included (array of strings)."""
    return F.regexp_extract_all(F.concat(F.lit(","), _as_col(line)), F.lit(_FIELD), 1)


def _field_value(raw: Column) -> Column:
    closed = F.concat(
        F.replace(F.regexp_extract(raw, _CLOSED, 1), F.lit('""'), F.lit('"')),
        F.regexp_extract(raw, _CLOSED, 2))
    unclosed = F.replace(F.regexp_extract(raw, _UNCLOSED, 1), F.lit('""'), F.lit('"'))
    value = (F.when(raw.rlike(_CLOSED), closed)
             .when(raw.startswith('"'), unclosed)
             .otherwise(raw))
    return F.when(value != "", value)


def split_fields(line) -> Column:
    """Field values: quotes removed and unescaped; empty fields are null."""
    return F.transform(raw_fields(line), _field_value)


def has_unclosed_quote(line) -> Column:
    """True when some quoted field of the line never closes."""
    return F.exists(raw_fields(line), lambda raw: raw.rlike(_UNCLOSED))
