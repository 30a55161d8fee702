"""Small hand-built registry rows for tests.

All names, streets and numbers here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from clinimap.schemas import REGISTRY_RECORD

NEURO = "2084N0400X"


def ts(month: int, year: int = 2024) -> dt.datetime:
    return dt.datetime(year, month, 1, 5, 0, 0)


def tax(code=NEURO, primary=True, desc="Neurology"):
    return (code, desc, primary, "MA", "L1")


def addr(street="1 Main St", suite=None, city="Boston", state="MA", zip_="02114", purpose="LOCATION",
         lat=42.36, lon=-71.06):
    dec = (lambda v: None if v is None else Decimal(str(v)).quantize(Decimal("0.000001")))
    return (street, suite, city, state, zip_, purpose, "555-0100", dec(lat), dec(lon))


def record(number="1000000001", first="Ana", last="Doe", taxonomies=(tax(),), addresses=(addr(),),
           extracted=None, kind="NPI-1"):
    basic = (first, last, None, None, None, "2024-01-01")
    return (number, kind, basic, None if taxonomies is None else list(taxonomies),
            None if addresses is None else list(addresses), extracted or ts(1))


def registry(spark, rows):
    return spark.createDataFrame(rows, REGISTRY_RECORD)


def counting_reads(spark, df):
    """``df``, and a counter of how many of its rows were computed so far."""
    read = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            read.add(len(batch))
            yield batch

    return df.mapInPandas(count, df.schema), read
