"""clinimap: a Spark-native provider-directory engine.

Builds and searches a healthcare provider directory from national provider
registry extracts: cohort selection, staging of taxonomies and addresses,
bronze/silver refinement with data-quality rules and hash-driven upserts,
and text and great-circle radius search over the resulting directory.

Every operator is a DataFrame transformation over built-in Spark functions;
jobs that persist layers live in ``clinimap.plans`` and streaming variants in
``clinimap.streaming``.
"""

__version__ = "0.1.0"
