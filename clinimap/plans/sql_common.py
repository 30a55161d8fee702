"""Reference SQL fragments shared by the query modules' DuckDB checks.

Each query module defines its own reference SQL as a top-level constant
built from these views; tests run it in DuckDB over the same Parquet tables
(registered as views under their table names) and compare results.
"""

# Current records, the cohort and the two staging tables.
STAGING_CTES = """
current_records AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY number ORDER BY extracted_at DESC) AS rn
        FROM registry_records) WHERE rn = 1
),
cohort AS (
    SELECT * FROM current_records
    WHERE len(list_filter(taxonomies, lambda t: t.code = '2084N0400X' AND coalesce(t."primary", false))) > 0
),
tax_flat AS (
    SELECT c.number, c.basic.first_name AS first_name, c.basic.last_name AS last_name,
           u.t.code AS taxonomy_code, u.t."desc" AS specialty, u.t."primary" AS is_primary, u.pos
    FROM cohort c,
         LATERAL (SELECT unnest(c.taxonomies) AS t, generate_subscripts(c.taxonomies, 1) AS pos) u
),
stage_taxonomies AS (
    SELECT number, first_name, last_name, taxonomy_code, specialty, is_primary FROM (
        SELECT *, row_number() OVER (PARTITION BY number, taxonomy_code, is_primary ORDER BY pos) AS rn
        FROM tax_flat) WHERE rn = 1
),
addr_flat AS (
    SELECT c.number,
           trim(u.a.address_1, ' ') AS address_1, trim(u.a.address_2, ' ') AS address_2,
           upper(trim(u.a.city, ' ')) AS city, upper(trim(u.a.state, ' ')) AS state,
           trim(u.a.postal_code, ' ') AS postal_code, upper(trim(u.a.address_purpose, ' ')) AS address_purpose,
           u.a.latitude AS latitude, u.a.longitude AS longitude, u.pos
    FROM cohort c,
         LATERAL (SELECT unnest(c.addresses) AS a, generate_subscripts(c.addresses, 1) AS pos) u
),
stage_addresses AS (
    SELECT number, address_1, address_2, city, state, postal_code, address_purpose, latitude, longitude FROM (
        SELECT *, row_number() OVER (PARTITION BY number, address_1, postal_code, address_purpose ORDER BY pos) AS rn
        FROM addr_flat) WHERE rn = 1
)"""

# The directory built from the staging tables.
DIRECTORY_CTES = STAGING_CTES + """,
directory_pairs AS (
    SELECT t.number, t.first_name, t.last_name, a.address_1, a.city, a.state, a.postal_code,
           a.latitude, a.longitude
    FROM stage_taxonomies t JOIN stage_addresses a ON a.number = t.number
    WHERE a.state IN ('MA', 'RI') AND a.address_purpose = 'LOCATION'
),
directory AS (
    SELECT first_name, last_name,
           trim(concat_ws(' ', coalesce(first_name, ''), coalesce(last_name, ''))) AS name,
           address_1 AS addr1, city, state, postal_code AS zip,
           CAST(latitude AS DOUBLE) AS lat, CAST(longitude AS DOUBLE) AS lon
    FROM (SELECT DISTINCT first_name, last_name, address_1, city, state, postal_code, latitude, longitude
          FROM directory_pairs)
)"""


def haversine_sql(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    """Guarded haversine miles as a DuckDB expression."""
    finite = " AND ".join(f"isfinite({c})" for c in (lat1, lon1, lat2, lon2))
    return (f"CASE WHEN {finite} THEN 2 * 3958.7613 * asin(least(1, sqrt("
            f"pow(sin(radians({lat2} - {lat1}) / 2), 2) + cos(radians({lat1})) * cos(radians({lat2})) * "
            f"pow(sin(radians({lon2} - {lon1}) / 2), 2)))) END")
