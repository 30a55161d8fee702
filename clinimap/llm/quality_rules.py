"""Document quality rules: fixed limits and robust multivariate outliers.

Everything is built-in Spark functions.  Statistics come from the whole text of
each document.  Per language and source, a minimum-covariance-determinant
estimate finds the mean and covariance of the statistics' tightest half, so it
withstands junk that makes up nearly half of a group; documents far from it by
Mahalanobis distance are rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinimap.llm.storage import stored

SPACE, WORD = r"[\x20\x09-\x0D]+", r"[^\x20\x09-\x0D]"
SYMBOLS = r"[#*$%&|<>]"
WINDOW = 5  # words in a window that counts as repeated when found twice

LEAST_WORDS = 10
MOST_REPEATED = 20  # per cent of words in repeated windows

INNER = 0.52  # share of a group's documents that the estimate rests on
# Makes the covariance of that inner share of a normal distribution in five dimensions that of the whole.
CONSISTENCY = 1.863
# Variance added to each statistic, so that one which is the same in most documents doesn't reject all others.
RIDGE = 0.04
LIMIT = 60.0  # largest squared distance kept; a normal distribution has less than one in 10**10 beyond it
LEAST_GROUP = 100  # smaller groups are estimated together
ROUNDS = 4
AXES = range(5)


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _repeated_words(windows: Column) -> Column:
    """Words covered by windows that occur more than once."""
    places = F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i")))

    def twice(s: Column) -> Column:
        same = lambda x, k: F.coalesce(F.get(s, k)["h"] == x["h"], F.lit(False))
        found = F.transform(s, lambda x, k: F.when(same(x, k - 1) | same(x, k + 1), x["i"]))
        return F.sort_array(F.filter(found, lambda i: i.isNotNull()))

    def covered(p: Column) -> Column:
        new = F.transform(p, lambda i, k: F.least(F.lit(WINDOW), F.coalesce(F.get(p, k + 1) - i, F.lit(WINDOW))))
        return F.aggregate(new, F.lit(0), lambda total, n: total + n)

    return _let(_let(F.sort_array(places), twice), covered)


def text_statistics(docs: DataFrame) -> DataFrame:
    """``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words`` beside doc_id, lang and source.

    Null and empty texts have zeros.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    split = docs.select(
        "doc_id", F.col("lang").cast("string").alias("lang"), F.col("source").cast("string").alias("source"),
        F.array_remove(F.split(text, SPACE), "").alias("words"),
        F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"))
    hashed = split.select(
        "doc_id", "lang", "source", "n_symbols", "n_dup_lines",
        F.size("words").cast("long").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.transform("words", lambda word: F.xxhash64(word)).alias("hashes"))
    at = lambda i, k: F.get(F.col("hashes"), i + k)
    starts = F.when(F.col("n_words") >= WINDOW, F.sequence(F.lit(0), (F.col("n_words") - WINDOW).cast("int"))).otherwise(F.array().cast("array<int>"))
    windows = hashed.withColumn("windows", F.transform(starts, lambda i: F.xxhash64(*[at(i, k) for k in range(WINDOW)])))
    repeats = F.when(F.size(F.array_distinct("windows")) == F.size("windows"), 0).otherwise(_repeated_words(F.col("windows")))
    return windows.select("doc_id", "lang", "source", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                          repeats.cast("long").alias("n_repeat_words"))


def _vector() -> list[Column]:
    """The statistics that the outlier test sees, on scales where ordinary documents spread evenly."""
    words = F.greatest(F.col("n_words"), F.lit(1))
    return [
        F.log1p("n_words") / 2,
        F.log(F.greatest(F.col("word_chars"), F.lit(1)) / words) * 4,
        F.log1p(F.col("n_symbols") / words * 10),
        F.log1p(F.col("n_dup_lines") / 4.0),
        F.col("n_repeat_words") / words * 2,
    ]


def _factor(moments: DataFrame) -> DataFrame:
    """Covariances ``s_i_j`` to ``w_i_j``, the inverse of their Cholesky factor, and the determinant."""
    table = moments
    for i in AXES:
        for j in range(i + 1):
            rest = F.col(f"s_{i}_{j}") * CONSISTENCY + (RIDGE if i == j else 0.0)
            for k in range(j):
                rest = rest - F.col(f"l_{i}_{k}") * F.col(f"l_{j}_{k}")
            table = table.withColumn(f"l_{i}_{j}", F.sqrt(F.greatest(rest, F.lit(1e-9))) if i == j else rest / F.col(f"l_{j}_{j}"))
    for i in AXES:
        for j in range(i, -1, -1):
            if i == j:
                value = 1 / F.col(f"l_{i}_{i}")
            else:
                value = -sum((F.col(f"l_{i}_{k}") * F.col(f"w_{k}_{j}") for k in range(j, i)), F.lit(0.0)) / F.col(f"l_{i}_{i}")
            table = table.withColumn(f"w_{i}_{j}", value)
    spread = sum((F.log(F.col(f"l_{i}_{i}")) for i in AXES), F.lit(0.0))
    return table.select("cell", "start", *[f"m_{i}" for i in AXES], *[f"w_{i}_{j}" for i in AXES for j in range(i + 1)], spread.alias("spread"))


def _distance() -> Column:
    """Squared Mahalanobis distance of ``x_i`` from ``m_i``."""
    gap = [F.col(f"x_{i}") - F.col(f"m_{i}") for i in AXES]
    return sum((F.pow(sum((F.col(f"w_{i}_{j}") * gap[j] for j in range(i + 1)), F.lit(0.0)), 2) for i in AXES), F.lit(0.0))


def covariance_estimates(points: DataFrame) -> DataFrame:
    """Minimum-covariance-determinant estimate per ``cell`` of the points ``x_0`` to ``x_4``.

    Each cell starts twice: from all its points, and from medians and
    quartiles.  A concentration step takes the mean and covariance of the
    points nearest to the last estimate, which never raises the determinant.
    The start that ends with the smaller determinant wins.
    """
    pairs = [(i, j) for i in AXES for j in range(i + 1)]
    moments = [F.avg(f"x_{i}").alias(f"m_{i}") for i in AXES] + [F.covar_pop(f"x_{i}", f"x_{j}").alias(f"s_{i}_{j}") for i, j in pairs]
    quartiles = points.groupBy("cell").agg(*[F.percentile_approx(f"x_{i}", [0.25, 0.5, 0.75]).alias(f"q_{i}") for i in AXES])
    spread = lambda i: F.pow((F.col(f"q_{i}")[2] - F.col(f"q_{i}")[0]) / 1.349, 2)
    robust = quartiles.select("cell", F.lit("quartiles").alias("start"), *[F.col(f"q_{i}")[1].alias(f"m_{i}") for i in AXES],
                              *[(spread(i) if i == j else F.lit(0.0)).alias(f"s_{i}_{j}") for i, j in pairs])
    plain = points.groupBy("cell").agg(*moments).withColumn("start", F.lit("all"))
    estimates = stored(_factor(robust.unionByName(plain)), "estimates")
    for _ in range(ROUNDS):
        near = points.join(estimates, "cell").withColumn("distance", _distance())
        limits = near.groupBy("cell", "start").agg(F.percentile_approx("distance", INNER).alias("limit"))
        inner = near.join(limits, ["cell", "start"]).where("distance <= limit").groupBy("cell", "start").agg(*moments)
        estimates = stored(_factor(inner), "estimates")
    kept = [c for c in estimates.columns if c not in ("cell", "start", "spread")]
    best = estimates.groupBy("cell").agg(F.min_by(F.struct(*kept), F.struct("spread", "start")).alias("best"))
    return best.select("cell", "best.*")


def judge_documents(docs: DataFrame) -> DataFrame:
    """Each document's statistics, whether it fails the fixed limits, and whether it is kept.

    Returns the columns of ``text_statistics`` and ``base_failed, distance, kept``.
    Groups of language and source (null is a value like any other) with fewer
    than ``LEAST_GROUP`` documents that pass the limits are estimated as one.
    Null and empty texts fail the limits.  Repeated rows are judged alike.
    An empty table gives no rows.  Other columns are ignored.
    """
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    rows = stored(text_statistics(docs).withColumn("base_failed", failed)
                  .withColumns({f"x_{i}": x for i, x in enumerate(_vector())}), "statistics")
    passed = rows.where("not base_failed")
    group = F.to_json(F.array("lang", "source"))
    large = passed.groupBy(group.alias("own_cell")).count().where(F.col("count") >= LEAST_GROUP).select("own_cell")
    points = stored(passed.withColumn("own_cell", group).join(large.withColumn("cell", F.col("own_cell")), "own_cell", "left")
                    .select(F.coalesce("cell", F.lit("small groups")).alias("cell"), "doc_id", *[f"x_{i}" for i in AXES]), "points")
    estimates = covariance_estimates(points)
    cells = points.select("cell").distinct().withColumn("own_cell", F.col("cell"))
    judged = (
        rows.withColumn("own_cell", group).join(cells, "own_cell", "left")
        .withColumn("cell", F.coalesce("cell", F.lit("small groups")))
        .join(estimates, "cell", "left").withColumn("distance", F.when(~F.col("base_failed"), _distance()))
    )
    return judged.select("doc_id", "lang", "source", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "distance", (~F.col("base_failed") & (F.col("distance") <= LIMIT)).alias("kept"))
