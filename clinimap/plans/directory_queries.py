"""Directory queries: build, search by text and distance, rank, page, format and publish.

Every function takes ``(spark, root)`` where ``root`` is the folder holding
the input tables, and returns a DataFrame.  The default origin is a point in
central Boston and the default radius 50 miles, as on the search page.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clinimap.operators import directory as d
from clinimap.plans.sql_common import DIRECTORY_CTES, haversine_sql
from clinimap.plans.staging_flow import staged
from clinimap.schemas import S
from clinimap.session import working_dir
from clinimap.sources.json_arrays import read_json_arrays, write_json_arrays
from clinimap.sources.versioned import VersionedTable

# Default search origin (central Boston) and radius in miles.
ORIGIN = (42.362, -71.069)
RADIUS_MILES = 50.0
TOP_N = 100


def directory(spark: SparkSession, root: str) -> DataFrame:
    """The directory as a lazy plan over the registry."""
    return staged(spark, root).directory()


def publish_directory(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Build the directory and commit it as the table's new version; return what was written."""
    table = VersionedTable(spark, out or working_dir(spark, "directory"))
    version = table.write(directory(spark, root))
    return table.read(version)


def build_directory(spark: SparkSession, root: str) -> DataFrame:
    return publish_directory(spark, root)


BUILD_DIRECTORY_SQL = f"WITH {DIRECTORY_CTES} SELECT * FROM directory"


def distance_to_origin(spark: SparkSession, root: str) -> DataFrame:
    return d.with_distance(directory(spark, root), *ORIGIN)


DISTANCE_TO_ORIGIN_SQL = (f"WITH {DIRECTORY_CTES} SELECT *, "
                          f"{haversine_sql('42.362', '-71.069', 'lat', 'lon')} AS distance_miles FROM directory")


def nearest_within_radius(spark: SparkSession, root: str) -> DataFrame:
    """Flagship: practitioners within 50 miles of the origin, nearest first."""
    return d.nearest_within_radius(directory(spark, root), *ORIGIN, RADIUS_MILES)


_TIES_SQL = "name, addr1, city, state, zip, first_name, last_name, lat, lon"
_TIES_SQL_NF = ", ".join(f"{c} ASC NULLS FIRST" for c in _TIES_SQL.split(", "))

NEAREST_WITHIN_RADIUS_SQL = f"""
WITH {DIRECTORY_CTES},
measured AS (SELECT *, {haversine_sql('42.362', '-71.069', 'lat', 'lon')} AS distance_miles FROM directory)
SELECT row_number() OVER (ORDER BY distance_miles ASC NULLS FIRST, {_TIES_SQL_NF}) AS rank,
       first_name, last_name, name, addr1, city, state, zip, lat, lon, distance_miles
FROM measured WHERE distance_miles <= 50
"""


def text_search_directory(spark: SparkSession, root: str, q: str = "main st") -> DataFrame:
    return d.search_text(directory(spark, root), q)


TEXT_SEARCH_DIRECTORY_SQL = f"""
WITH {DIRECTORY_CTES}
SELECT * FROM directory
WHERE contains(lower(concat_ws(' ', coalesce(name, ''), '', coalesce(addr1, ''), coalesce(city, ''),
                               coalesce(state, ''), coalesce(zip, ''))), 'main st')
"""


def top_n_nearest(spark: SparkSession, root: str) -> DataFrame:
    return d.top_n_nearest(directory(spark, root), *ORIGIN, TOP_N)


TOP_N_NEAREST_SQL = f"""
WITH {DIRECTORY_CTES},
measured AS (SELECT *, {haversine_sql('42.362', '-71.069', 'lat', 'lon')} AS distance_miles FROM directory),
ranked AS (SELECT row_number() OVER (ORDER BY distance_miles ASC NULLS LAST, {_TIES_SQL_NF}) AS rank, *
           FROM measured)
SELECT rank, first_name, last_name, name, addr1, city, state, zip, lat, lon, distance_miles
FROM ranked WHERE rank <= 100
"""


def paginate_directory(spark: SparkSession, root: str, limit: int = 1000, offset: int = 0) -> DataFrame:
    return d.paginate_directory(directory(spark, root), limit, offset)


PAGINATE_DIRECTORY_SQL = f"""
WITH {DIRECTORY_CTES},
ranked AS (SELECT row_number() OVER (ORDER BY {_TIES_SQL_NF}) AS position, * FROM directory)
SELECT position, first_name, last_name, name, addr1, city, state, zip, lat, lon
FROM ranked WHERE position BETWEEN 1 AND 1000
"""


def rank_near_first(spark: SparkSession, root: str) -> DataFrame:
    return d.rank_near_first(directory(spark, root), *ORIGIN, RADIUS_MILES)


RANK_NEAR_FIRST_SQL = f"""
WITH {DIRECTORY_CTES},
measured AS (SELECT *, {haversine_sql('42.362', '-71.069', 'lat', 'lon')} AS distance_miles FROM directory),
flagged AS (SELECT *, coalesce(distance_miles <= 50, false) AS within_radius FROM measured)
SELECT row_number() OVER (ORDER BY within_radius DESC,
                                   CASE WHEN within_radius THEN distance_miles END ASC NULLS LAST,
                                   {_TIES_SQL_NF}) AS rank,
       first_name, last_name, name, addr1, city, state, zip, distance_miles, within_radius
FROM flagged
"""


def sort_by_city_name(spark: SparkSession, root: str) -> DataFrame:
    return d.sort_by_city_name(directory(spark, root))


def format_listings(spark: SparkSession, root: str) -> DataFrame:
    return d.format_listings(distance_to_origin(spark, root))


def directory_namesake_collisions(spark: SparkSession, root: str) -> DataFrame:
    s = staged(spark, root)
    return d.namesake_collisions(s.taxonomies, s.addresses)


DIRECTORY_NAMESAKE_COLLISIONS_SQL = f"""
WITH {DIRECTORY_CTES}
SELECT first_name, last_name, address_1, city, state, postal_code, count(DISTINCT number) AS numbers
FROM directory_pairs
GROUP BY ALL HAVING count(DISTINCT number) >= 2
"""

# Record shape of a published payload, as the search page loads it.
PAYLOAD_FIELDS = ("name", "addr1", "city", "state", "zip", "lat", "lon")


def export_directory_payloads(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write one JSON array payload per state, then read the payloads back as rows."""
    rows = directory(spark, root).select(*PAYLOAD_FIELDS)
    out = out or working_dir(spark, "directory_payloads")
    table = VersionedTable(spark, out)
    version = table.next_version()
    path = f"{out}/v={version}"
    write_json_arrays(rows.withColumn("payload_state", F.col("state")), path,
                      by=["payload_state"], order=[F.col(c).asc_nulls_first() for c in PAYLOAD_FIELDS])
    schema = T.StructType([T.StructField(c, T.DoubleType() if c in ("lat", "lon") else S)
                           for c in PAYLOAD_FIELDS])
    back = read_json_arrays(spark, path, schema)
    return back.select("state", "name", "addr1", "city", "zip", "lat", "lon")
