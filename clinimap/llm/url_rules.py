"""Allow and block rules for URLs, looked up by short hash prefixes.

A URL can only be hit by a rule for one of its host's suffixes and one of its
path's beginnings.  Each URL is expanded into those that have the shape of some
rule (so many labels of the host, so many characters of the path).  Their
digests' first bytes are joined with the rules'; the whole digest then decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX = 8  # hexadecimal digits of a digest that are joined on
LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _digest(host: Column, path: Column) -> Column:
    return F.sha2(F.concat(host, F.lit("\n"), path), 256)


def _labels(host: Column) -> Column:
    return F.when(host == "", 0).otherwise(F.size(F.split(host, r"\.")))


def judge_urls(pages: DataFrame, rules: DataFrame, otherwise: str = "allow") -> DataFrame:
    """The longest rule that fits each page's URL.

    ``pages`` has ``page_id`` and ``url``; ``rules`` has ``verdict``
    (``allow`` or ``block``), ``host`` (lower case) and ``path``.  A rule fits
    its host and all subdomains, if the URL's path starts with the rule's.  Of
    fitting rules the one with the longest host and path counts, of equally
    long ones that with the longer host, and ``block`` before ``allow``.

    Returns ``page_id``, ``host``, ``path``, ``rule`` (its host and path;
    null if none fits) and ``verdict`` (``otherwise`` if none fits).  The host
    runs from the first ``://`` to ``/``, ``?`` or ``#``, with A-Z in lower
    case, and keeps a port; the path goes on to ``?`` or ``#``.  A null URL or
    one without ``://`` has neither, so no rule fits.  Repeated rows have a
    result each, null ids too; an empty table has none.  Rules with a null are
    ignored.  Other columns of ``pages`` are ignored.
    """
    at = F.locate("://", "url")
    rest = F.when(at > 0, F.expr("substring(url, locate('://', url) + 3)")).otherwise("")
    host = F.translate(F.regexp_extract("rest", r"^[^/?#]*", 0), LETTERS, LETTERS.lower())
    parted = pages.select("page_id", F.coalesce(rest, F.lit("")).alias("rest")).select(
        "page_id", host.alias("host"), F.regexp_extract("rest", r"^[^/?#]*([^?#]*)", 1).alias("path"))

    known = rules.select("verdict", "host", "path").dropna().distinct()
    entry = F.struct(F.char_length(F.concat("host", "path")).alias("length"), F.char_length("host").alias("host_length"),
                     (F.col("verdict") == "block").alias("blocks"), F.concat("host", "path").alias("rule"), "verdict",
                     _digest(F.col("host"), F.col("path")).alias("digest"))
    by_prefix = known.select(entry.alias("entry")).groupBy(F.substring("entry.digest", 1, PREFIX).alias("prefix")).agg(
        F.collect_list("entry").alias("entries"))
    # One value: at most as many shapes as a host has labels times a path has characters.
    shape = F.struct(_labels(F.col("host")).alias("labels"), F.char_length("path").alias("characters"))
    shapes = known.agg(F.collect_set(shape)).scalar()

    able = F.filter("shapes", lambda s: (s["labels"] <= _labels(F.col("host"))) & (s["characters"] <= F.char_length("path")) & (F.col("host") != ""))
    digests = F.transform(able, lambda s: _digest(F.call_function("substring_index", F.col("host"), F.lit("."), -s["labels"]),
                                                  F.call_function("substring", F.col("path"), F.lit(1), s["characters"])))
    expanded = parted.withColumn("shapes", shapes).select("page_id", "host", "path", F.posexplode_outer(digests).alias("place", "digest"))
    met = expanded.join(by_prefix, F.substring("digest", 1, PREFIX) == F.col("prefix"), "left")
    hits = F.filter("entries", lambda e: e["digest"] == F.col("digest"))
    # Each row of the input counts its first expansion, so that repeated rows can be told and given back.
    judged = met.groupBy("page_id", "host", "path").agg(
        F.max(F.array_max(hits)).alias("best"), F.count_if(F.coalesce("place", F.lit(0)) == 0).cast("int").alias("copies"))
    return judged.select("page_id", "host", "path", "best.rule", F.coalesce("best.verdict", F.lit(otherwise)).alias("verdict"),
                         F.explode(F.sequence(F.lit(1), "copies")).alias("copy")).drop("copy")
