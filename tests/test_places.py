"""Nearest places, positions, sites and counts within reach against plain versions on small made-up rows."""

from __future__ import annotations

import math
import random
from statistics import median

import pytest
from pyspark.sql import functions as F

from builders import addr, counting_reads, record, registry, tax
from clinimap.operators import areas
from clinimap.operators.registry import current_records
from clinimap.operators.staging import registry_addresses, stage_addresses


def miles(a, b, c, d):
    h = math.sin(math.radians(c - a) / 2) ** 2 + math.cos(math.radians(a)) * math.cos(math.radians(c)) * math.sin(math.radians(d - b) / 2) ** 2
    return 2 * 3958.7613 * math.asin(min(1.0, math.sqrt(h)))


def _positions(draw, count):
    """Around one city, across the date line, near a pole and anywhere."""
    spots = [lambda: (42 + draw.gauss(0, 1), -71 + draw.gauss(0, 1)), lambda: (draw.uniform(-10, 10), draw.choice([-179.9, 179.9, 180.0, -180.0])),
             lambda: (draw.uniform(88, 90), draw.uniform(-180, 180)), lambda: (draw.uniform(-90, 90), draw.uniform(-180, 180))]
    return [tuple(round(x, 3) for x in spots[i % 4]()) for i in range(count)]


def _crowd(spark, draw, count, columns):
    return spark.createDataFrame([(42 + draw.uniform(0, 0.2), -71 + draw.uniform(0, 0.2)) for _ in range(count)], columns)


def test_addresses_take_the_nearest_kind_of_position(spark):
    rows = [record("1", addresses=[addr("1 Main St.", lat=None), addr("2 Elm St", lat=0, lon=0), addr("9 Far Rd", zip_="99999", lat=None),
                                   addr("8 Lost Rd", city="Nowhere", zip_=None, lat=None), addr("5 Own Rd", lat=41.5, lon=-70.5)]),
            record("2", addresses=[addr("1 MAIN ST", lat=42.1, lon=-71.1), addr("1 main st", purpose="MAILING", zip_="02114-7777", lat=42.3, lon=-71.5)]),
            record("3", addresses=[addr("7 Oak St", lat=44.0, lon=-73.0), addr("6 Oak St", lat=95, lon=-73.0)])]
    current = registry(spark, rows)
    found = areas.locate_addresses(stage_addresses(current), registry_addresses(current)).where("number = '1'").collect()
    own = [(42.1, -71.1), (42.3, -71.5), (44.0, -73.0), (41.5, -70.5)]
    middle = tuple(median(at[k] for at in own) for k in (0, 1))
    got = {r.address_1: (r.source, r.latitude and round(r.latitude, 6), r.longitude and round(r.longitude, 6)) for r in found}
    assert got == {"1 Main St.": ("address", 42.2, -71.3), "2 Elm St": ("zip", *(round(x, 6) for x in middle)), "5 Own Rd": ("own", 41.5, -70.5),
                   "9 Far Rd": ("city", *(round(x, 6) for x in middle)), "8 Lost Rd": ("none", None, None)}


def test_practice_sites_join_spellings_but_not_suites(spark):
    rows = [("1", "75 HARBOR PLAZA", "BOSTON", 42.0), ("2", "75 HARBOR PLZ", "BOSTON ", 42.2), ("3", "75  HARBOR PLZ", "BOSTON", None),
            ("3", "75 HARBOR PLZ", "BOSTON", 43.0), ("4", "75 HARBOR PLZ STE 2", "BOSTON", 42.0), ("5", "7 HARBOR PLZ", "BOSTON", 0.0), ("6", "1 STREETER DRIVE", "BOSTON", 1.0)]
    table = spark.createDataFrame(rows, "npi string, addr1 string, city string, lat double").select(
        "npi", "addr1", "city", F.lit("MA").alias("state"), F.lit("02114").alias("zip5"), "lat", (F.col("lat") * 0).alias("lon"),
        F.concat("addr1", F.lit("|"), "city", F.lit("|MA|02114")).alias("address_key"))
    got = {r.site_key.split("|")[0]: (r.address_key.split("|")[0], r.spellings, r.providers, r.lat) for r in areas.practice_sites(table).collect()}
    assert got == {"75 HARBOR PLZ": ("75  HARBOR PLZ", 4, 3, 42.2), "75 HARBOR PLZ STE 2": ("75 HARBOR PLZ STE 2", 1, 1, 42.0),
                   "7 HARBOR PLZ": ("7 HARBOR PLZ", 1, 1, None), "1 STREETER DR": ("1 STREETER DRIVE", 1, 1, 1.0)}


def test_underserved_areas_equal_all_pairs(spark):
    draw = random.Random(9)
    rows = [record(str(i), taxonomies=[tax()], addresses=[addr(f"{i} A St", zip_=f"0{i % 7}111-22", lat=round(42 + draw.gauss(0, 1), 6), lon=round(-71 + draw.gauss(0, 1), 6)),
                                                          addr(f"{i} B St", zip_="x", lat=43, lon=-71)]) for i in range(60)]
    searches = [(i, 42 + draw.gauss(0, 1), -71 + draw.gauss(0, 1)) for i in range(50)]
    current = current_records(registry(spark, rows))
    every, practices = registry_addresses(current), stage_addresses(current.where("number < '3'"))
    found = areas.underserved_areas(every, practices, spark.createDataFrame(searches, "request_id long, lat double, lon double")).collect()
    of = lambda table: [(r.number, (r.postal_code or "")[:5], float(r.latitude), float(r.longitude)) for r in table.collect()]
    every, practices = of(every), of(practices)
    assert len(found) == 7
    for r in found:
        own = [at for at in every if at[1] == r.zip5]
        assert (r.lat, r.lon) == pytest.approx((median(at[2] for at in own), median(at[3] for at in own)))
        assert r.nearest_miles == pytest.approx(min(miles(r.lat, r.lon, *at[2:]) for at in practices))
        assert r.providers == len({at[0] for at in practices if miles(r.lat, r.lon, *at[2:]) <= 50})
        assert r.searches == sum(miles(r.lat, r.lon, *at[1:]) <= 50 for at in searches)


def test_locating_addresses_reads_the_registry_once(spark):
    rows = [record(f"{i}", addresses=(addr(street=f"{i % 3} Main St", lat=None if i % 2 else 42.0 + i, lon=-71.0),)) for i in range(12)]
    records = current_records(registry(spark, rows))
    every, read = counting_reads(spark, registry_addresses(records))
    assert len(areas.locate_addresses(stage_addresses(records), every).collect()) == 12
    assert read.value == 12
