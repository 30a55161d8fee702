"""Where people search from, published without giving away a single position."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinimap.session import checkpoint_dir

SIDES = (1 / 64, 1 / 8, 1.0, 8.0)  # in degrees; each square lies wholly in one of the next size
FEWEST_POSITIONS = 20


def search_areas(searches: DataFrame, positions: int = FEWEST_POSITIONS) -> DataFrame:
    """``side, south, west, searches``: squares whose searches come from at least ``positions`` different positions.

    ``searches`` has distinct ``request_id`` with ``lat`` and ``lon``.  A
    search counts in the smallest square that has enough positions; what a
    square can't publish goes on to the next size, and what is left at the end is withheld.
    """
    checkpoint_dir(searches.sparkSession)
    side = SIDES[0]
    at = [F.floor(F.col(c) / side).alias(name) for c, name in (("lat", "y"), ("lon", "x"))]
    # Positions are counted before they meet in their square, where one position may hold very many searches.
    squares = (searches.groupBy("lat", "lon").agg(F.count("*").alias("searches"))
               .groupBy(*at).agg(F.count("*").alias("positions"), F.sum("searches").alias("searches")).checkpoint())
    found = None
    for side, wider in zip(SIDES, (*SIDES[1:], None)):
        published = squares.where(F.col("positions") >= positions).select(
            F.lit(side).alias("side"), (F.col("y") * side).alias("south"), (F.col("x") * side).alias("west"), "searches")
        found = published if found is None else found.unionByName(published)
        if wider:
            up = [F.floor(F.col(c) / (wider / side)).alias(c) for c in ("y", "x")]
            squares = squares.where(F.col("positions") < positions).groupBy(*up).agg(
                F.sum("positions").alias("positions"), F.sum("searches").alias("searches"))
    return found
