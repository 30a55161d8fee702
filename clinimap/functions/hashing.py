"""Row keys and change-detection hashes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def address_key(addr1, city, state, zip5) -> Column:
    """Canonical key ``addr1|city|state|zip5``; a null keeps its empty slot."""
    return F.concat_ws("|", *[F.coalesce(_col(c), F.lit("")) for c in (addr1, city, state, zip5)])


def source_hash(*cols) -> Column:
    """SHA-256 over the UTF-16LE bytes of the fields joined by '|'.

    Null fields are skipped together with their separator, as a
    ``CONCAT_WS`` over national-character columns does.  The digest is
    returned as 32 raw bytes.
    """
    text = F.concat_ws("|", *[_col(c) for c in cols])
    return F.unhex(F.sha2(F.encode(text, "UTF-16LE"), 256))
