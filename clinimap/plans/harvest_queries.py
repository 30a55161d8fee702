"""Harvest queries and the harvest job: captured pages to raw JSON array extracts.

Every query takes ``(spark, root)``, ``root`` being the folder holding the
``harvest_pages`` and ``harvest_shards`` tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clinimap.operators import harvest, insights
from clinimap.operators.registry import current_records
from clinimap.schemas import HARVEST_RECORD
from clinimap.session import durable_dir, working_dir
from clinimap.sources.json_arrays import read_json_arrays, write_json_arrays
from clinimap.sources.tables import read_registry, read_table
from clinimap.sources.versioned import VersionedTable


def _pages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "harvest_pages")


def _shards(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "harvest_shards")


def harvest_page_records(spark: SparkSession, root: str) -> DataFrame:
    return harvest.page_records(_pages(spark, root))


def harvest_stop_report(spark: SparkSession, root: str) -> DataFrame:
    return harvest.stop_report(_pages(spark, root))


def harvest_shard_counts(spark: SparkSession, root: str) -> DataFrame:
    return harvest.shard_counts(_pages(spark, root), _shards(spark, root))


def run_harvest(spark: SparkSession, root: str, out: str | None = None) -> tuple[DataFrame, str, DataFrame]:
    """The harvest job for one capture: write per-run RI and MA extracts as JSON arrays.

    Each run writes into a new committed version folder, with one file per
    (run_id, extract_state) below it; runs without records for a state get
    ``[]``.  The record counts per shard after the cohort filter and per
    written extract are committed beside it as a small report table.
    Returns the extract rows, the folder written and the report.
    """
    pages, shards = _pages(spark, root), _shards(spark, root)
    records = harvest.page_records(pages)
    extracts = harvest.raw_extracts(records, shards)
    table = VersionedTable(spark, out or working_dir(spark, "harvest_extracts"))
    version = table.next_version()
    path = f"{table.path}/v={version}"
    groups = (pages.select("run_id").distinct()
              .select("run_id", F.explode(F.array(F.lit("MA"), F.lit("RI"))).alias("extract_state")))
    write_json_arrays(extracts, path, by=["run_id", "extract_state"], order=["shard_rank", "skip", "position"],
                      groups=groups, hidden=["shard_rank", "skip", "position"])
    reports = VersionedTable(spark, f"{table.path}-reports")
    reports.write(harvest_report(extracts, records), version)
    return extracts, path, reports.read(version)


def harvest_report(extracts: DataFrame, records: DataFrame) -> DataFrame:
    """Record counts per shard after the cohort filter and per written extract."""
    per_shard = (records.filter(harvest.is_cohort()).groupBy("run_id", "shard_rank").count()
                 .select(F.lit("shard").alias("level"), "run_id", F.col("shard_rank").cast("string").alias("name"),
                         "count"))
    per_extract = (extracts.groupBy("run_id", "extract_state").count()
                   .select(F.lit("extract").alias("level"), "run_id", F.col("extract_state").alias("name"), "count"))
    return per_shard.unionByName(per_extract)


def harvest_raw_extracts(spark: SparkSession, root: str) -> DataFrame:
    """Run the harvest job and return the extracted records it wrote."""
    return run_harvest(spark, root)[0]


def load_harvested_directory(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The directory job after a harvest run: write the directory of all runs as a table and read it back.

    A load that fails leaves the table as it was.
    """
    table = VersionedTable(spark, out or f"{durable_dir(spark, 'search', root)}/harvested_directory")
    return table.read(table.write(harvest.harvested_directory(_pages(spark, root))))


RAW_EXTRACT_RECORD = T.StructType(list(HARVEST_RECORD.fields))


def read_raw_extracts(spark: SparkSession, path: str) -> DataFrame:
    """Read written raw extract files back into nested rows with the explicit record schema."""
    back = read_json_arrays(spark, path, RAW_EXTRACT_RECORD)
    return back.select(F.col("run_id").cast("long").alias("run_id"), "extract_state",
                       *[f.name for f in HARVEST_RECORD.fields])


def reload_raw_extract_files(spark: SparkSession, root: str) -> DataFrame:
    return read_raw_extracts(spark, run_harvest(spark, root)[1])


# Reference SQL (DuckDB) for the stop rules and record extraction.
_PAGES_CTES = """
pages AS (
    SELECT DISTINCT ON (run_id, shard_rank, skip) run_id, shard_rank, skip, status, body FROM harvest_pages
),
parsed AS (
    SELECT *,
           CASE WHEN status <> 200 THEN 'error'
                WHEN NOT coalesce(json_valid(body), false) OR json_type(body) <> 'OBJECT'
                     OR coalesce(json_type(body, '$.results'), 'NULL') <> 'ARRAY' THEN 'invalid'
                WHEN json_array_length(body, '$.results') = 0 THEN 'empty'
                ELSE 'ok' END AS kind
    FROM pages
),
cuts AS (
    SELECT run_id, shard_rank, min(skip) AS cut_skip, arg_min(kind, skip) AS cut_kind
    FROM parsed WHERE skip < 1200 AND kind <> 'ok' GROUP BY run_id, shard_rank
),
flagged AS (
    SELECT p.*, c.cut_skip, c.cut_kind,
           p.skip < 1200 AND (c.cut_skip IS NULL OR p.skip < c.cut_skip) AS kept
    FROM parsed p LEFT JOIN cuts c USING (run_id, shard_rank)
),
records AS (
    SELECT run_id, shard_rank, skip, CAST(generate_subscripts(r, 1) - 1 AS INTEGER) AS position, unnest(r) AS rec
    FROM (SELECT run_id, shard_rank, skip,
                 from_json(json_extract(body, '$.results'),
                     '[{"number": "VARCHAR", "enumeration_type": "VARCHAR",
                        "basic": {"first_name": "VARCHAR", "last_name": "VARCHAR"},
                        "taxonomies": [{"code": "VARCHAR", "desc": "VARCHAR", "primary": "BOOLEAN"}],
                        "addresses": [{"address_1": "VARCHAR", "address_2": "VARCHAR", "city": "VARCHAR",
                                       "state": "VARCHAR", "postal_code": "VARCHAR", "address_purpose": "VARCHAR"}]}]') AS r
          FROM flagged WHERE kept)
)"""

HARVEST_PAGE_RECORDS_SQL = f"""
WITH {_PAGES_CTES}
SELECT run_id, shard_rank, skip, position, rec.number AS number, rec.enumeration_type AS enumeration_type,
       rec.basic AS basic, rec.taxonomies AS taxonomies, rec.addresses AS addresses
FROM records
"""

HARVEST_STOP_REPORT_SQL = f"""
WITH {_PAGES_CTES}
SELECT run_id, shard_rank, count(*) AS pages, count(*) FILTER (WHERE kept) AS kept_pages,
       CASE WHEN any_value(cut_kind) IS NOT NULL THEN any_value(cut_kind)
            WHEN bool_or(kept AND skip = 1000) THEN 'cap' ELSE 'none' END AS stop,
       CAST(any_value(cut_skip) AS INTEGER) AS stop_skip,
       CAST(coalesce(sum(CASE WHEN kept THEN json_array_length(body, '$.results') END), 0) AS BIGINT) AS kept_records
FROM flagged GROUP BY run_id, shard_rank
"""

HARVEST_SHARD_COUNTS_SQL = f"""
WITH {_PAGES_CTES},
counts AS (
    SELECT run_id, shard_rank, count(*) AS records,
           count(*) FILTER (WHERE len(list_filter(rec.taxonomies,
               lambda t: t.code = '2084N0400X' AND coalesce(t."primary", false))) > 0) AS cohort_records
    FROM records GROUP BY run_id, shard_rank
)
SELECT r.run_id, s.shard_rank, s.state, s.city, CAST(coalesce(c.records, 0) AS BIGINT) AS records,
       CAST(coalesce(c.cohort_records, 0) AS BIGINT) AS cohort_records
FROM (SELECT DISTINCT run_id FROM harvest_pages) r CROSS JOIN harvest_shards s
LEFT JOIN counts c ON c.run_id = r.run_id AND c.shard_rank = s.shard_rank
"""

HARVEST_RAW_EXTRACTS_SQL = f"""
WITH {_PAGES_CTES},
cohort AS (
    SELECT r.*, s.state AS shard_state, s.city AS shard_city FROM records r JOIN harvest_shards s USING (shard_rank)
    WHERE len(list_filter(rec.taxonomies, lambda t: t.code = '2084N0400X' AND coalesce(t."primary", false))) > 0
),
picked AS (
    SELECT *, 'RI' AS extract_state FROM cohort WHERE shard_state = 'RI' AND shard_city IS NULL
    UNION ALL
    SELECT * EXCLUDE (rn), 'MA' AS extract_state FROM (
        SELECT *, row_number() OVER (PARTITION BY run_id, rec.number ORDER BY shard_rank, skip, position) AS rn
        FROM cohort WHERE shard_state = 'MA') WHERE rn = 1
)
SELECT run_id, extract_state, shard_rank, skip, position, rec.number AS number,
       rec.enumeration_type AS enumeration_type, rec.basic AS basic, rec.taxonomies AS taxonomies,
       rec.addresses AS addresses
FROM picked
"""

RELOAD_RAW_EXTRACT_FILES_SQL = f"""
WITH e AS ({HARVEST_RAW_EXTRACTS_SQL})
SELECT run_id, extract_state, number, enumeration_type, basic, taxonomies, addresses FROM e
"""


def harvest_coverage_gap(spark: SparkSession, root: str) -> DataFrame:
    """Per run and shard, cohort providers the bulk registry selects but the paged harvest did not return."""
    return insights.harvest_coverage_gap(current_records(read_registry(spark, root)), _shards(spark, root), _pages(spark, root))
