"""Quality rules on whole texts, and robust outliers of the measured statistics.

All of it is DataFrame functions. Texts are measured once in the scan; only
the numbers are kept and grouped. Per language and source the
minimum-covariance-determinant estimate is found by concentration steps:
take the half and more of the documents closest to the centre, estimate mean
and covariance anew from them, repeat. Every step is one aggregate of a few
numbers per group, combined before the shuffle, so a group may hold any share
of the rows. Groups too small for an estimate of their own are judged by that
of their language, or of the whole corpus.
"""

from __future__ import annotations

from functools import reduce
from math import sqrt
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tertulia.llm.common import LINE_SPACE, keep

NORMAL_SHARE = 0.75
STEPS = 4
CUTOFF_SIGMAS = 8
LEAST_GROUP = 25

#: Transformed statistics, each with the spread that is taken as the least: a half of what a reader would notice.
STATISTICS: dict[str, tuple[str, float]] = {
    "word_length": ("ln((word_chars + 5) / (n_words + 1))", 0.05),
    "symbols": ("sqrt(n_symbols / (n_words + 20))", 0.05),
    "duplicate_lines": ("sqrt(n_dup_lines / (n_words / 10 + 10))", 0.05),
    "repeated_words": ("sqrt(n_repeat_words / (n_words + 20))", 0.08),
}


def _with(value: Column, use) -> Column:
    """Evaluate ``value`` once per row and use it several times."""
    return F.element_at(F.transform(F.array(value), use), 1)


def measure(docs: DataFrame) -> DataFrame:
    """Statistics of every whole text beside its columns.

    n_words; word_chars, the characters in words; n_symbols, characters of
    ``#*$%&|<>``; n_dup_lines, lines with a word that equal an earlier line;
    n_repeat_words, words in three-word windows that occur twice or more in
    the text. A null text has none of any.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    has_word = "[^\\x20\\x09-\\x0D]"
    words = F.filter(F.split(text, LINE_SPACE), lambda w: w != "")

    def repeated(w: Column) -> Column:
        windows = F.transform(
            F.sequence(F.lit(1), F.size(w) - 2),
            lambda i: F.struct(F.xxhash64(F.get(w, i - 1), F.get(w, i), F.get(w, i + 1)).alias("h"), i.alias("i")),
        )
        twice = lambda s: F.filter(s, lambda x, j: F.coalesce(F.get(s, j + 1)["h"] == x["h"], F.lit(False)) | (
            (j > 0) & F.coalesce(F.get(s, F.greatest(j - 1, F.lit(0)))["h"] == x["h"], F.lit(False))))
        places = _with(F.sort_array(windows), lambda s: F.sort_array(F.transform(twice(s), lambda x: x["i"])))
        covered = _with(places, lambda p: F.aggregate(
            F.transform(p, lambda x, j: F.least(F.coalesce(F.get(p, j + 1) - x, F.lit(3)), F.lit(3))), F.lit(0), add))
        return F.when(F.size(w) >= 3, covered).otherwise(0)

    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(has_word))
    counted = _with(words, lambda w: F.struct(
        F.size(w).alias("n"), F.length(F.array_join(w, "")).alias("chars"), repeated(w).alias("repeated")))
    return docs.withColumn("_w", counted).select(
        *docs.columns,
        F.col("_w.n").cast("long").alias("n_words"),
        F.col("_w.chars").cast("long").alias("word_chars"),
        F.length(F.regexp_replace(text, "[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        _with(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        F.col("_w.repeated").cast("long").alias("n_repeat_words"),
    )


def _distance(values: list[Column], mean: list[Column], root: list[list[Column]]) -> Column:
    """Squared Mahalanobis distance through the covariance's Cholesky root, by forward substitution."""
    solved: list[Column] = []
    for i, (x, m) in enumerate(zip(values, mean)):
        solved.append(reduce(lambda a, j: a - root[i][j] * solved[j], range(i), x - m) / root[i][i])
    return reduce(add, [z * z for z in solved])


def robust_distances(rows: DataFrame, columns: dict[str, float], group: list[str], usable: Column, few: bool = False) -> DataFrame:
    """Add ``distance``: how far each row lies from its group's robust centre, squared and scaled to chi-square.

    ``columns`` has each statistic's least spread, which keeps statistics
    that hardly vary in a group usable. Only ``usable`` rows shape the
    estimate; groups with fewer than ``LEAST_GROUP`` of them have a null
    distance. Null group keys are groups like others. The estimates of ``few``
    groups are sent to every task, so that large groups aren't shuffled.
    """
    names = list(columns)
    n = len(names)
    values = [F.col(c) for c in names]
    match = lambda stats: reduce(lambda a, g: a & F.col(f"r.{g}").eqNullSafe(F.col(f"s.{g}")), group, F.lit(True))
    sent = F.broadcast if few else lambda stats: stats
    joined = lambda stats: rows.alias("r").join(sent(stats).alias("s"), match(stats), "left").select("r.*", *[
        f"s.{c}" for c in stats.columns if c not in group])
    core = rows.where(usable)
    middle = core.groupBy(*group).agg(*[F.percentile_approx(c, 0.5).alias(f"m_{c}") for c in names], F.count("*").alias("_n"))
    near = joined(middle)
    spread = near.where(usable).groupBy(*group).agg(
        *[F.first(f"m_{c}").alias(f"m_{c}") for c in names], F.first("_n").alias("_n"),
        *[F.greatest(1.4826 * F.percentile_approx(F.abs(F.col(c) - F.col(f"m_{c}")), 0.5), F.lit(columns[c])).alias(f"l_{i}_{i}") for i, c in enumerate(names)],
        *[F.lit(0.0).alias(f"l_{i}_{j}") for i in range(n) for j in range(i)],
    )
    stats = keep(spread, "outlier-centre")
    root = [[F.col(f"l_{i}_{j}") for j in range(i + 1)] for i in range(n)]
    centre = [F.col(f"m_{c}") for c in names]
    for _ in range(STEPS):
        placed = joined(stats).withColumn("_d", _distance(values, centre, root)).where(usable)
        limit = placed.groupBy(*group).agg(F.percentile_approx("_d", NORMAL_SHARE).alias("_limit"))
        inner = placed.alias("r").join(sent(limit).alias("s"), match(limit), "inner").where("_d <= _limit")
        moments = inner.groupBy(*[F.col(f"r.{g}").alias(g) for g in group]).agg(
            F.first("_n").alias("_n"), *[F.avg(c).alias(f"m_{c}") for c in names],
            *[F.covar_pop(a, b).alias(f"c_{i}_{j}") for i, a in enumerate(names) for j, b in enumerate(names[: i + 1])],
        )
        for i in range(n):  # Cholesky, a column at a time
            for j in range(i + 1):
                rest = reduce(lambda a, k: a - F.col(f"l_{i}_{k}") * F.col(f"l_{j}_{k}"), range(j), F.col(f"c_{i}_{j}"))
                least = columns[names[i]] ** 2
                moments = moments.withColumn(
                    f"l_{i}_{j}", F.sqrt(F.greatest(rest, F.lit(0.0)) + least) if i == j else rest / F.col(f"l_{j}_{j}"))
        stats = keep(moments.drop(*[f"c_{i}_{j}" for i in range(n) for j in range(i + 1)]), "outlier-centre")
    placed = joined(stats).withColumn("_d", _distance(values, centre, root))
    # the closest rows understate the spread: stretch their median to chi-square's, never shrink
    median = placed.where(usable).groupBy(*group).agg(
        F.greatest(F.percentile_approx("_d", 0.5) / F.lit(chi_square(n, 0.0)), F.lit(1.0)).alias("_stretch"))
    scaled = placed.alias("r").join(sent(median).alias("s"), match(median), "left")
    return scaled.select(
        *[f"r.{c}" for c in rows.columns],
        F.when(F.col("_n") >= LEAST_GROUP, F.col("_d") / F.col("_stretch")).alias("distance"))


def chi_square(freedom: int, sigmas: float) -> float:
    """The chi-square value as likely to be exceeded as a normal one is ``sigmas``, by Wilson and Hilferty's formula."""
    part = 2 / (9 * freedom)
    return freedom * (1 - part + sigmas * sqrt(part)) ** 3


def quality_verdicts(docs: DataFrame) -> DataFrame:
    """Counts and verdict of every document: one row each.

    base_failed: fewer than 50 words, or over half of them in repeated
    windows. kept: neither that nor an outlier among its language and source.
    Where too few documents share these, all of the language count, and where
    these are too few, the whole corpus; the base rules alone decide only if
    that is too small as well. distance is from the centre used. Null
    texts fail; null languages and sources are groups of their own; repeated
    rows are judged each; other columns are ignored.
    """
    counted = measure(docs.select(docs["doc_id"].cast("long").alias("doc_id"), "text", "lang", "source")).drop("text")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    rows = keep(counted.withColumn("base_failed", failed).select("*", *[F.expr(x).alias(name) for name, (x, _) in STATISTICS.items()]), "text-statistics")
    least = {k: spread for k, (_, spread) in STATISTICS.items()}
    judged = robust_distances(rows, least, ["lang", "source"], ~F.col("base_failed")).withColumnRenamed("distance", "in_source")
    for group, name in ((["lang"], "in_language"), ([], "in_corpus")):
        judged = robust_distances(keep(judged, "outlier-distances"), least, group, ~F.col("base_failed"), few=True).withColumnRenamed("distance", name)
    judged = judged.withColumn("distance", F.coalesce("in_source", "in_language", "in_corpus"))
    inside = F.coalesce(F.col("distance") <= chi_square(len(STATISTICS), CUTOFF_SIGMAS), F.lit(True))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & inside).alias("kept"), "distance")
