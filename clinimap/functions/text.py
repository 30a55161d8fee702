"""String expressions for names, addresses and search text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing white space as a browser's String.trim sees it:
# ASCII white space, Unicode space separators and the byte-order mark.
_OUTER_WHITESPACE = r"^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_whitespace(c) -> Column:
    """Remove leading and trailing white space of any kind (not only spaces)."""
    return F.regexp_replace(_col(c), _OUTER_WHITESPACE, "")


def standardize_text(c, upper: bool = False) -> Column:
    """Staging standardization: trim U+0020 spaces only, optionally upper-case."""
    trimmed = F.trim(_col(c))
    return F.upper(trimmed) if upper else trimmed


def clean_address_text(c) -> Column:
    """Delete '.' and ',', turn '#' into a space, trim spaces, upper-case.

    Inner spaces are kept and a null stays null.
    """
    return F.upper(F.trim(F.translate(_col(c), "#.,", " ")))


def zip5(c) -> Column:
    """First five characters of the trimmed postal code, without padding."""
    return F.substring(F.trim(_col(c)), 1, 5)


def full_name(first, last) -> Column:
    """First name, a space and last name, nulls as empty, outer white space removed."""
    joined = F.concat_ws(" ", F.coalesce(_col(first), F.lit("")), F.coalesce(_col(last), F.lit("")))
    return strip_whitespace(joined)


def search_blob(*parts) -> Column:
    """Lower-cased fields joined by single spaces, nulls as empty strings."""
    return F.lower(F.concat_ws(" ", *[F.coalesce(_col(p), F.lit("")) for p in parts]))


def normalize_query(q) -> Column:
    """Search text as matched: null as '', outer white space removed, lower-cased."""
    return F.lower(strip_whitespace(F.coalesce(_col(q), F.lit(""))))


def rtrim_spaces(c) -> Column:
    """Remove trailing U+0020 spaces only."""
    return F.rtrim(_col(c))


def to_number(c) -> Column:
    """A decimal number written as text; anything else, such as ``42d`` or ``NaN``, is null."""
    written = F.trim(_col(c))
    return F.when(written.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"), written.try_cast("double"))


def is_json(c) -> Column:
    """True for text that is one JSON value and nothing else; false for null.

    Spark's JSON functions stop after the first value. Text that goes on can't
    be a single element of an array and a field of an object as well.
    """
    text = _col(c)
    element = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    field = F.json_object_keys(F.concat(F.lit('{"value":'), text, F.lit("}"))).isNotNull()
    return F.coalesce(element & field, F.lit(False))
