"""Registry, staging and audit queries.

Every function takes ``(spark, root)``, ``root`` being the folder holding the
input tables, and returns a DataFrame.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinimap.functions.geo import haversine_miles
from clinimap.operators import audit, insights, registry
from clinimap.operators.directory import build_directory
from clinimap.operators.staging import registry_addresses, registry_taxonomies
from clinimap.plans.layers import Layers, staging_load
from clinimap.plans.sql_common import STAGING_CTES
from clinimap.plans.staging_flow import staged
from clinimap.sources.jdbc import number_range_predicates, reload_table, scan_table
from clinimap.sources.tables import read_registry, read_table

# Default origin for distance sizing (central Boston).
ORIGIN = (42.362, -71.069)


def stage_taxonomies(spark: SparkSession, root: str) -> DataFrame:
    """Staging load, taxonomy table: committed to the staging layer and returned."""
    return staging_load(spark, root, Layers.of(spark, root))[0]


STAGE_TAXONOMIES_SQL = f"WITH {STAGING_CTES} SELECT * FROM stage_taxonomies"


def stage_addresses(spark: SparkSession, root: str) -> DataFrame:
    """Staging load, address table: committed to the staging layer and returned."""
    return staging_load(spark, root, Layers.of(spark, root))[1]


STAGE_ADDRESSES_SQL = f"WITH {STAGING_CTES} SELECT * FROM stage_addresses"


def primary_specialty_cohort(spark: SparkSession, root: str) -> DataFrame:
    return registry.primary_specialty_cohort(read_registry(spark, root))


PRIMARY_SPECIALTY_COHORT_SQL = f"WITH {STAGING_CTES} SELECT * FROM cohort"

CURRENT_RECORDS_SQL = f"WITH {STAGING_CTES} SELECT * FROM current_records"


def flatten_registry_taxonomies(spark: SparkSession, root: str) -> DataFrame:
    return registry_taxonomies(registry.current_records(read_registry(spark, root)))


FLATTEN_REGISTRY_TAXONOMIES_SQL = f"""
WITH {STAGING_CTES}
SELECT c.number, CAST(u.pos - 1 AS INTEGER) AS position, c.enumeration_type,
       u.t.code AS code, u.t."desc" AS "desc", u.t."primary" AS "primary", u.t.state AS state,
       u.t.license AS license
FROM current_records c,
     LATERAL (SELECT unnest(c.taxonomies) AS t, generate_subscripts(c.taxonomies, 1) AS pos) u
"""


def flatten_registry_addresses(spark: SparkSession, root: str) -> DataFrame:
    return registry_addresses(registry.current_records(read_registry(spark, root)))


FLATTEN_REGISTRY_ADDRESSES_SQL = f"""
WITH {STAGING_CTES}
SELECT c.number, CAST(u.pos - 1 AS INTEGER) AS position,
       trim(u.a.address_1, ' ') AS address_1, trim(u.a.address_2, ' ') AS address_2,
       upper(trim(u.a.city, ' ')) AS city, upper(trim(u.a.state, ' ')) AS state,
       trim(u.a.postal_code, ' ') AS postal_code, upper(trim(u.a.address_purpose, ' ')) AS address_purpose,
       u.a.telephone_number AS telephone_number, u.a.latitude AS latitude, u.a.longitude AS longitude
FROM current_records c,
     LATERAL (SELECT unnest(c.addresses) AS a, generate_subscripts(c.addresses, 1) AS pos) u
"""


def audit_npi(taxonomies: DataFrame) -> str | None:
    """The provider looked up by the audit queries when none is given: the lowest staged number."""
    row = taxonomies.agg(F.min("number")).first()
    return row[0] if row else None


def audit_provider_profile(spark: SparkSession, root: str, npi: str | None = None) -> DataFrame:
    s = staged(spark, root)
    npi = npi or audit_npi(s.taxonomies)
    return audit.provider_profile(s.taxonomies, s.addresses, npi)


def audit_provider_taxonomies(spark: SparkSession, root: str, npi: str | None = None) -> DataFrame:
    s = staged(spark, root)
    npi = npi or audit_npi(s.taxonomies)
    return audit.provider_taxonomies(s.taxonomies, npi)


AUDIT_PROVIDER_TAXONOMIES_SQL = f"""
WITH {STAGING_CTES}
SELECT * FROM stage_taxonomies WHERE number = (SELECT min(number) FROM stage_taxonomies)
"""

AUDIT_PROVIDER_PROFILE_SQL = f"""
WITH {STAGING_CTES}
SELECT a.number, a.address_1, a.address_2, a.city, a.state, a.postal_code, a.address_purpose,
       a.latitude, a.longitude, t.first_name, t.last_name, t.taxonomy_code, t.specialty, t.is_primary
FROM stage_addresses a JOIN stage_taxonomies t ON t.number = a.number
WHERE a.number = (SELECT min(number) FROM stage_taxonomies)
"""


def audit_distinct_states(spark: SparkSession, root: str) -> DataFrame:
    return audit.distinct_states(staged(spark, root).addresses)


AUDIT_DISTINCT_STATES_SQL = f"WITH {STAGING_CTES} SELECT DISTINCT state FROM stage_addresses"


def audit_out_of_state(spark: SparkSession, root: str, state: str = "MA") -> DataFrame:
    s = staged(spark, root)
    return audit.out_of_state(s.taxonomies, s.addresses, state)


def explain_unfindable_providers(spark: SparkSession, root: str) -> DataFrame:
    """Why registered providers of the specialty can't be found by a distance search."""
    s = staged(spark, root)
    return audit.unfindable_providers(registry.current_records(s.registry), s.addresses)


AUDIT_OUT_OF_STATE_SQL = f"""
WITH {STAGING_CTES}
SELECT t.number, t.taxonomy_code, t.is_primary FROM stage_taxonomies t
WHERE NOT EXISTS (SELECT 1 FROM stage_addresses a WHERE a.number = t.number AND a.state = 'MA')
"""


def coverage_by_state(spark: SparkSession, root: str) -> DataFrame:
    return audit.coverage_by_state(staged(spark, root).addresses)


COVERAGE_BY_STATE_SQL = f"""
WITH {STAGING_CTES}
SELECT state, address_purpose, count(DISTINCT number) AS providers, count(*) AS addresses
FROM stage_addresses GROUP BY ALL
"""


def providers_multi_state(spark: SparkSession, root: str) -> DataFrame:
    return audit.providers_multi_state(staged(spark, root).addresses)


PROVIDERS_MULTI_STATE_SQL = f"""
WITH {STAGING_CTES}
SELECT number, count(DISTINCT state) AS states,
       count(DISTINCT CASE WHEN address_purpose = 'LOCATION' THEN state END) AS practice_states,
       coalesce(bool_or(state = 'MA'), false) AS has_ma
FROM stage_addresses GROUP BY number
"""


def coordinate_coverage(spark: SparkSession, root: str) -> DataFrame:
    return audit.coordinate_coverage(staged(spark, root).addresses)


COORDINATE_COVERAGE_SQL = f"""
WITH {STAGING_CTES}
SELECT state, count(*) AS addresses,
       count(*) FILTER (WHERE latitude IS NOT NULL AND longitude IS NOT NULL) AS with_coordinates,
       count(*) FILTER (WHERE (latitude IS NOT NULL AND (latitude < -90 OR latitude > 90))
                           OR (longitude IS NOT NULL AND (longitude < -180 OR longitude > 180))) AS out_of_range
FROM stage_addresses WHERE address_purpose = 'LOCATION' GROUP BY state
"""


def approx_providers_per_city(spark: SparkSession, root: str) -> DataFrame:
    return audit.approx_providers_per_city(staged(spark, root).addresses)


def approx_distance_percentiles(spark: SparkSession, root: str) -> DataFrame:
    d = staged(spark, root).directory()
    measured = d.withColumn("distance_miles", haversine_miles(F.lit(ORIGIN[0]), F.lit(ORIGIN[1]), "lat", "lon"))
    return audit.approx_distance_percentiles(measured)


def select_by_shards(spark: SparkSession, root: str) -> DataFrame:
    current = registry.current_records(read_registry(spark, root))
    return audit.select_by_shards(current, read_table(spark, root, "harvest_shards"))


SELECT_BY_SHARDS_SQL = f"""
WITH {STAGING_CTES},
places AS (
    SELECT DISTINCT c.number, c.extracted_at, upper(trim(a.state, ' ')) AS state, upper(trim(a.city, ' ')) AS city
    FROM current_records c, LATERAL (SELECT unnest(c.addresses) AS a) u(a)
    WHERE c.enumeration_type = 'NPI-1'
      AND len(list_filter(c.taxonomies, lambda t: contains(lower(t."desc"), 'neurology'))) > 0
)
SELECT DISTINCT s.shard_rank, p.number, p.extracted_at
FROM places p JOIN harvest_shards s
  ON p.state = upper(trim(s.state, ' '))
 AND (s.city IS NULL OR p.city = upper(trim(s.city, ' ')))
"""


def registry_number_checks(spark: SparkSession, root: str) -> DataFrame:
    return registry.registry_number_checks(read_registry(spark, root))


REGISTRY_NUMBER_CHECKS_SQL = """
SELECT DISTINCT number, extracted_at,
       CASE WHEN length(number) <> 10 THEN 'length' ELSE 'characters' END AS reason
FROM registry_records WHERE NOT regexp_full_match(number, '[0-9]{10}')
"""


def registry_record_changes(spark: SparkSession, root: str) -> DataFrame:
    return registry.registry_record_changes(read_registry(spark, root))


def cohort_changes_by_extract(spark: SparkSession, root: str) -> DataFrame:
    return registry.cohort_changes_by_extract(read_registry(spark, root))


COHORT_CHANGES_BY_EXTRACT_SQL = """
WITH rows AS (
    SELECT DISTINCT number, extracted_at,
           coalesce(len(list_filter(taxonomies, lambda t: t.code = '2084N0400X' AND coalesce(t."primary", false))) > 0,
                    false) AS in_cohort
    FROM registry_records
),
flagged AS (
    SELECT *, lag(in_cohort) OVER (PARTITION BY number ORDER BY extracted_at) AS prev_in FROM rows
),
per AS (
    SELECT extracted_at,
           count(*) FILTER (WHERE in_cohort AND NOT coalesce(prev_in, false)) AS entered,
           count(*) FILTER (WHERE NOT in_cohort AND coalesce(prev_in, false)) AS "left"
    FROM flagged GROUP BY extracted_at
)
SELECT extracted_at, entered, "left",
       CAST(sum(entered - "left") OVER (ORDER BY extracted_at) AS BIGINT) AS in_cohort
FROM per
"""


def extract_delivery_report(spark: SparkSession, root: str) -> DataFrame:
    return registry.extract_delivery_report(read_registry(spark, root))


def jdbc_url(spark: SparkSession, root: str) -> tuple[str, dict[str, str]]:
    """The staging database: ``spark.clinimap.jdbc.url`` when set, else an in-process Derby database.

    The in-process database lives in the driver's JVM, so it serves local
    mode only; a cluster names a shared database in the setting.
    """
    url = spark.conf.get("spark.clinimap.jdbc.url", None)
    driver = spark.conf.get("spark.clinimap.jdbc.driver", "org.apache.derby.jdbc.EmbeddedDriver")
    if not url:
        tag = hashlib.sha1(root.encode("utf-8")).hexdigest()[:12]
        url = f"jdbc:derby:memory:clinimap_{tag};create=true"
    return url, {"driver": driver}


def staging_jdbc_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Reload both staging tables into the database, read them back and build the directory from them."""
    s = staged(spark, root)
    url, props = jdbc_url(spark, root)
    reload_table(s.taxonomies, url, "STG_TAXONOMY", props)
    reload_table(s.addresses, url, "STG_ADDRESS", props)
    predicates = number_range_predicates()
    push_down = not url.startswith("jdbc:derby:")
    taxonomies = scan_table(spark, url, "STG_TAXONOMY", props, predicates, push_down)
    addresses = scan_table(spark, url, "STG_ADDRESS", props, predicates, push_down)
    return build_directory(taxonomies, addresses)



def specialty_mix_by_city(spark: SparkSession, root: str) -> DataFrame:
    """Distinct providers per practice city and taxonomy description, over every current record."""
    return insights.specialty_mix_by_city(registry.current_records(read_registry(spark, root)))


SPECIALTY_MIX_BY_CITY_SQL = f"""
WITH {STAGING_CTES},
places AS (
    SELECT DISTINCT c.number, upper(trim(u.a.state, ' ')) AS state, upper(trim(u.a.city, ' ')) AS city
    FROM current_records c, LATERAL (SELECT unnest(c.addresses) AS a) u
    WHERE upper(trim(u.a.address_purpose, ' ')) = 'LOCATION'
),
specialties AS (
    SELECT DISTINCT c.number, u.t."desc" AS specialty
    FROM current_records c, LATERAL (SELECT unnest(c.taxonomies) AS t) u
)
SELECT p.state, p.city, s.specialty, count(DISTINCT p.number) AS providers
FROM places p JOIN specialties s USING (number) GROUP BY ALL
"""


def coordinate_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Cohort practice addresses placed more than 50 miles from the median position of their ZIP code."""
    return insights.coordinate_outliers(staged(spark, root).addresses)


def directory_changes_by_extract(spark: SparkSession, root: str) -> DataFrame:
    """Directory listings entering and leaving with each monthly extract, and the directory size."""
    return insights.directory_changes_by_extract(read_registry(spark, root))
