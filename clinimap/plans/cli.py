"""Command-line entry points of the jobs.

    python -m clinimap.plans.cli refresh <tables>   bring all stored layers up to date after a delivery
    python -m clinimap.plans.cli stage   <tables>   staging load (taxonomy and address tables)
    python -m clinimap.plans.cli refine  <tables>   apply newly landed extracts to silver
    python -m clinimap.plans.cli harvest <tables>   captured pages to per-run JSON array extracts
    python -m clinimap.plans.cli load    <tables>   directory of all harvest runs, after each run
    python -m clinimap.plans.cli serve   <tables>   answer a table of logged service requests
    python -m clinimap.plans.cli publish <tables>   rebuild the searchable directory

``<tables>`` is the folder holding the input tables.  Results are written to a
folder of its own below ``spark.checkpoint.dir``, where later runs find them
(``--layers`` names another).  ``serve`` searches the directory that ``refresh``
stored last, and builds it if there is none.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from clinimap.plans import directory_queries, harvest_queries, refine_job, refresh_job, service_queries
from clinimap.plans.layers import Layers, staging_load
from clinimap.session import build_session


def run_job(spark: SparkSession, job: str, tables: str, folder: str | None = None) -> str:
    """Run one job and say what it did."""
    layers = Layers(spark, folder) if folder else Layers.of(spark, tables)
    if job == "refresh":
        return f"{refresh_job.refresh(spark, tables, layers).count()} extracts are in the layers"
    if job == "stage":
        taxonomies, addresses = staging_load(spark, tables, layers)
        return f"staged {taxonomies.count()} taxonomy rows and {addresses.count()} address rows"
    if job == "refine":
        return f"silver holds {refine_job.run(spark, tables, layers).count()} rows"
    if job == "harvest":
        extracts, path, _ = harvest_queries.run_harvest(spark, tables, f"{layers.root}/harvest_extracts")
        return f"{extracts.count()} records written to {path}, their counts to {layers.root}/harvest_extracts-reports"
    if job == "load":
        return f"{harvest_queries.load_harvested_directory(spark, tables, f'{layers.root}/harvested_directory').count()} practice locations are listed"
    if job == "serve":
        directory = refresh_job.stored_table(layers, "directory")
        pages, totals = service_queries.answer_requests(spark, tables, f"{layers.root}/service", directory)
        return f"answered {totals.count()} requests with {pages.count()} result rows"
    return f"directory holds {directory_queries.publish_directory(spark, tables, f'{layers.root}/directory').count()} rows"


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="clinimap")
    parser.add_argument("job", choices=["refresh", "stage", "refine", "harvest", "load", "serve", "publish"])
    parser.add_argument("tables", help="folder holding the input tables")
    parser.add_argument("--layers", default=None, help="root folder of the persisted layers")
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    spark = build_session(f"clinimap-{args.job}", master=args.master)
    print(run_job(spark, args.job, args.tables, args.layers))
    spark.stop()


if __name__ == "__main__":
    main()
