"""Column functions: distance, cleaning, keys, hashes and labels."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from clinimap.functions.formatting import address_line, card_title, distance_label
from clinimap.functions.geo import haversine_miles
from clinimap.functions.hashing import address_key, source_hash
from clinimap.functions.text import clean_address_text, full_name, normalize_query, standardize_text, zip5


def one(spark, expr, schema="x int", row=(1,)):
    return spark.createDataFrame([row], schema).select(expr.alias("v")).first()["v"]


@pytest.mark.parametrize("a,b,expected", [
    ((42.362, -71.069), (42.362, -71.069), 0.0),
    ((42.362, -71.069), (41.82, -71.41), 41.3290),
    ((0.0, 179.5), (0.0, -179.5), 69.0934),
    ((0.0, 0.0), (0.0, 180.0), 12436.8154),
])
def test_haversine_known_distances(spark, a, b, expected):
    d = one(spark, haversine_miles(F.lit(a[0]), F.lit(a[1]), F.lit(b[0]), F.lit(b[1])))
    assert round(d, 4) == expected


def test_haversine_is_symmetric(spark):
    ab = one(spark, haversine_miles(F.lit(42.1), F.lit(-71.2), F.lit(41.7), F.lit(-70.9)))
    ba = one(spark, haversine_miles(F.lit(41.7), F.lit(-70.9), F.lit(42.1), F.lit(-71.2)))
    assert ab == pytest.approx(ba, abs=1e-9)


@pytest.mark.parametrize("lat", [None, float("nan"), float("inf")])
def test_haversine_needs_finite_inputs(spark, lat):
    df = spark.createDataFrame([(lat,)], "lat double")
    assert df.select(haversine_miles(F.col("lat"), F.lit(-71.0), F.lit(42.0), F.lit(-71.0))).first()[0] is None


@pytest.mark.parametrize("d,label", [(0.25, "0.3 mi"), (3.0, "3 mi"), (1234.25, "1,234.3 mi"), (0.04, "0 mi"),
                                     (None, None)])
def test_distance_label(spark, d, label):
    assert one(spark, distance_label(F.col("d")), "d double", (d,)) == label


def test_clean_address_text(spark):
    assert one(spark, clean_address_text(F.lit("1 Main St., #2"))) == "1 MAIN ST  2"
    assert one(spark, clean_address_text(F.lit(None).cast("string"))) is None


@pytest.mark.parametrize("raw,expected", [("021141234", "02114"), ("02114-1234", "02114"), ("211", "211"),
                                          (" 02114 ", "02114")])
def test_zip5(spark, raw, expected):
    assert one(spark, zip5(F.lit(raw))) == expected


def test_address_key_keeps_empty_slots(spark):
    row = ("1 A ST", None, "MA", "02114")
    df = spark.createDataFrame([row], "a string, c string, s string, z string")
    assert df.select(address_key("a", "c", "s", "z")).first()[0] == "1 A ST||MA|02114"


def test_source_hash_skips_nulls_over_utf16(spark):
    df = spark.createDataFrame([("a", None, "b", None, None)], "a string, b string, c string, d string, e string")
    digest = df.select(source_hash("a", "b", "c", "d", "e")).first()[0]
    assert bytes(digest).hex() == "969ed0c21015bf9da6875d5118184f284dfe66d643ed853d82b3770fd04e1514"


def test_source_hash_matches_python_for_non_ascii(spark):
    # Made-up address text with a no-break space and an accent.
    text = "12 Rue Café\xa0|BOSTON"
    df = spark.createDataFrame([(text,)], "t string")
    digest = bytes(df.select(source_hash("t")).first()[0]).hex()
    assert digest == hashlib.sha256(text.encode("utf-16-le")).hexdigest()


def test_full_name_and_query(spark):
    df = spark.createDataFrame([(None, "Doe "), ("Ana", None), (" Bo", "Li")], "f string, l string")
    names = [r[0] for r in df.select(full_name("f", "l")).collect()]
    assert names == ["Doe", "Ana", "Bo Li"]
    assert one(spark, normalize_query(F.lit("  BOSTON ma \t"))) == "boston ma"
    assert one(spark, normalize_query(F.lit(None).cast("string"))) == ""


def test_standardize_trims_spaces_only(spark):
    assert one(spark, standardize_text(F.lit(" boston\t "), upper=True)) == "BOSTON\t"
    assert one(spark, standardize_text(F.lit("straße"), upper=True)) == "STRASSE"


def test_card_text(spark):
    df = spark.createDataFrame([("Jane Doe", "Clinic", "1 A St", None, "MA", "02114"),
                                ("Bo", "", "2 B St", "Boston", "MA", "02115")],
                               "n string, o string, a string, c string, s string, z string")
    rows = df.select(card_title("n", "o"), address_line("a", "c", "s", "z")).collect()
    assert rows[0][0] == "Jane Doe — Clinic" and rows[0][1] == "1 A St, , MA 02114"
    assert rows[1][0] == "Bo" and rows[1][1] == "2 B St, Boston, MA 02115"
