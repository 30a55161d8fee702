"""Searches that name a place: the providers around it, and the cities that would serve most searches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinimap.functions.text import clean_address_text, zip5
from clinimap.operators.areas import REACH_MILES, median_position
from clinimap.operators.directory import DIRECTORY_STATES
from clinimap.operators.nearest import usable_coordinates
from clinimap.operators.service import any_within, groups_within, index_directory, nearest_pages
from clinimap.session import checkpoint_dir

SHOWN = 100
CITIES = 15


def registry_places(addresses: DataFrame) -> DataFrame:
    """``place, terms, rows, lat, lon``: every ZIP code and city of the registry with its centre and the texts that mean it."""
    located = addresses.where(usable_coordinates("latitude", "longitude")).select(
        clean_address_text("city").alias("city"), F.upper(F.trim("state")).alias("state"), zip5("postal_code").alias("zip5"), "latitude", "longitude")
    area = F.when(F.col("zip5").rlike(r"^[0-9]{5}\z"), F.struct(F.col("zip5").alias("place"), F.array("zip5").alias("terms")))
    city = F.when((F.col("city") != "") & (F.col("state") != ""), F.struct(
        F.concat_ws(", ", "city", "state").alias("place"), F.array("city", F.concat_ws(" ", "city", "state")).alias("terms")))
    rows = located.select(F.explode(F.array_compact(F.array(area, city))).alias("p"), "latitude", "longitude")
    keys = ["place", "terms"]
    return median_position(rows.select("p.*", "latitude", "longitude"), keys).select(
        *keys, "rows", F.col("median_lat").alias("lat"), F.col("median_lon").alias("lon"))


def answer_places(texts: DataFrame, addresses: DataFrame, directory: DataFrame, n: int = SHOWN, reach: float = REACH_MILES) -> DataFrame:
    """The ``n`` nearest directory rows around the place that each text names.

    ``texts`` has distinct, cleaned ``text`` and ``requests``.  Of several
    places with that name, the one with most addresses counts among those with
    a provider within reach.
    """
    checkpoint_dir(texts.sparkSession)
    indexed = index_directory(directory)
    places = registry_places(addresses).withColumn("text", F.explode("terms")).drop("terms")
    named = texts.join(places, "text").checkpoint()
    origins = named.select(F.col("place").alias("id"), F.col("lat").alias("origin_lat"), F.col("lon").alias("origin_lon"),
                           F.lit(reach).alias("radius")).distinct()
    served = any_within(origins, indexed.select("lat", "lon"))
    meant = (named.join(served.select(F.col("id").alias("place")), "place").groupBy("text", "requests")
             .agg(F.min(F.struct((-F.col("rows")).alias("rows"), "place", "lat", "lon")).alias("best"))
             .select("text", "requests", "best.place", "best.lat", "best.lon").checkpoint())
    # Several texts may mean one place.
    asked = meant.select(
        F.col("place").alias("request_id"), F.lit("").alias("needle"), F.col("lat").alias("origin_lat"), F.col("lon").alias("origin_lon"),
        F.lit(True).alias("has_origin"), F.lit(reach).alias("radius"), F.lit(n).cast("long").alias("page_limit"),
        F.lit(0).cast("long").alias("page_offset")).distinct()
    around = nearest_pages(asked, indexed).withColumnRenamed("request_id", "place").join(indexed.drop("lat", "lon"), "tie_rank")
    return meant.join(around, "place").select(
        "text", F.col("position").cast("int").alias("rank"), "place", "requests", "name", "addr1", "city", "state", "zip", "distance_miles")


def choose_cities(searches: DataFrame, practices: DataFrame, n: int = CITIES, reach: float = REACH_MILES) -> DataFrame:
    """``rank, city, state, gained, served``: up to ``n`` cities, each the one that serves most searches left unserved.

    ``searches`` are distinct searches with finite ``lat`` and ``lon``,
    ``practices`` staged practice addresses.  Searches near a practice in the
    directory's states are served from the start.  Ties go to the city with
    most providers.
    """
    spark = searches.sparkSession
    checkpoint_dir(spark)
    placed = practices.where(usable_coordinates("latitude", "longitude")).select(
        "number", F.col("state").isin(list(DIRECTORY_STATES)).alias("listed"), clean_address_text("city").alias("city"),
        F.upper(F.trim("state")).alias("state"), F.col("latitude").cast("double").alias("lat"), F.col("longitude").cast("double").alias("lon")).checkpoint()
    others = placed.where("not coalesce(listed, false) and city != '' and state != ''")
    origins = searches.groupBy("lat", "lon").agg(F.count("*").alias("searches")).select(
        F.struct("lat", "lon").alias("id"), F.col("lat").alias("origin_lat"), F.col("lon").alias("origin_lon"),
        F.lit(reach).alias("radius"), "searches").checkpoint()
    near_listed = any_within(origins.drop("searches"), placed.where("listed").select("lat", "lon"))
    left = origins.join(near_listed, "id", "left_anti").checkpoint()
    served = origins.agg(F.coalesce(F.sum("searches"), F.lit(0))).first()[0] - left.agg(F.coalesce(F.sum("searches"), F.lit(0))).first()[0]
    # Positions that the same cities reach are one row, so that rounds needn't look at positions again.
    reached = groups_within(left.drop("searches"), others, ["state", "city"]).groupBy("id").agg(
        F.sort_array(F.collect_list(F.struct("state", "city"))).alias("cities"))
    open_ = reached.join(left, "id").groupBy("cities").agg(F.sum("searches").alias("searches")).checkpoint()
    providers = others.groupBy("state", "city").agg(F.countDistinct("number").alias("providers")).checkpoint()
    chosen = []
    for rank in range(1, n + 1):
        gains = open_.select(F.explode("cities").alias("c"), "searches").groupBy("c.state", "c.city").agg(F.sum("searches").alias("gained"))
        best = gains.join(providers, ["state", "city"]).orderBy(F.desc("gained"), F.desc("providers"), "state", "city").first()
        if best is None:
            break
        served += best.gained
        chosen.append((rank, best.city, best.state, best.gained, served))
        open_ = open_.where(~F.exists("cities", lambda c: (c["state"] == F.lit(best.state)) & (c["city"] == F.lit(best.city))))
    return spark.createDataFrame(chosen, "rank int, city string, state string, gained long, served long")
