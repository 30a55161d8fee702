"""Display text for listings and result cards."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def distance_label(distance) -> Column:
    """``1,234.3 mi``: rounded half up to one decimal, no trailing ``.0``.

    Rounding happens before formatting, since ``format_number`` alone
    rounds half to even.  Null without a distance.
    """
    d = _col(distance)
    rounded = F.round(d, 1)
    return F.when(d.isNotNull(), F.concat(F.call_function("format_number", rounded, F.lit("#,##0.#")), F.lit(" mi")))


def address_line(addr1, city, state, zip_) -> Column:
    """``addr1, city, state zip`` with nulls as empty strings."""
    parts = [F.coalesce(_col(c), F.lit("")) for c in (addr1, city, state, zip_)]
    return F.concat(parts[0], F.lit(", "), parts[1], F.lit(", "), parts[2], F.lit(" "), parts[3])


def card_title(name, org) -> Column:
    """The name, plus `` — org`` when an organisation is given."""
    n = F.coalesce(_col(name), F.lit(""))
    o = F.coalesce(_col(org), F.lit(""))
    return F.when(o != "", F.concat(n, F.lit(" — "), o)).otherwise(n)
