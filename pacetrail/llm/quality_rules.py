"""Quality rules: plain limits on a text, and robust outliers among documents of its kind.

A document is rejected if it breaks a limit, or if its text statistics lie far from those of
its language and source.  "Far" is the Mahalanobis distance under a minimum-covariance-
determinant estimate: mean and covariance of the closest half of each group, found by
repeated concentration steps, so that junk doesn't widen the estimate that should expose it,
as long as it is less than half of its group.
"""

from __future__ import annotations

from functools import reduce
from operator import add, mul

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pacetrail.llm.text import SPACE, bind, free_name, stored, whole, window_hashes, words

#: Compared statistics, each with the smallest spread that counts: smaller differences mean nothing.
FEATURES = {"word_length": 0.15, "symbol_share": 0.07, "capital_share": 0.1, "repeat_share": 0.15, "line_repeat_share": 0.1}
#: The usual cutoff for five features: root of the 99 % quantile of chi-square with five degrees of freedom.
MAX_DISTANCE = 3.88
#: Covariance of normal data over that of its closest half, for five features: 0.5 / P(chi-square
#: with seven degrees of freedom < median of chi-square with five).
HALF_TO_WHOLE = 1.912
#: Characters kept to count symbols (#*$%&|<>) and capitals.
MARKS = r"[^A-Z#*$%&|<>]+"


def with_statistics(docs: DataFrame, name: str) -> DataFrame:
    """``docs`` with a struct of counts over each whole text; null text counts as empty.

    n_repeat_words counts the words in 3-word windows that the text has at least twice.  For
    it, windows are sorted by hash with their place in the low bits: equal ones are then
    neighbours, and the places, sorted again, tell how many words overlapping windows cover.
    Each step is a column of its own, so that Spark computes it once.
    """
    tokens, windows, ordered = (free_name(docs, c) for c in ("tokens", "windows", "ordered"))
    value, n = whole("text"), F.size(windows)
    out = docs.withColumn(tokens, words("text")).withColumn(windows, window_hashes(F.col(tokens), 3))
    low = F.call_function("shiftleft", F.lit(1).cast("long"), F.length(F.bin(n))) - 1
    placed = F.transform(windows, lambda h, i: h.bitwiseAND(F.bitwise_not(low)).bitwiseOR(i.cast("long")))
    out = out.withColumn(ordered, F.when(F.size(F.array_distinct(windows)) < n, F.sort_array(placed)))

    def covered(sorted_windows: Column) -> Column:
        near = lambda w, other: F.coalesce(w.bitwiseXOR(other) <= low, F.lit(False)) & (w.bitwiseXOR(other) >= 0)
        twice = F.filter(sorted_windows, lambda w, i: near(w, F.get(sorted_windows, i - 1)) | near(w, F.get(sorted_windows, i + 1)))
        return bind(F.sort_array(F.transform(twice, lambda w: w.bitwiseAND(low))), lambda places: F.aggregate(
            F.transform(places, lambda p, i: F.least(F.coalesce(F.get(places, i + 1) - p, F.lit(3)), F.lit(3)).cast("long")),
            F.lit(0).cast("long"), lambda total, x: total + x))

    marks = F.regexp_replace(value, MARKS, "")
    lines = F.filter(F.split(value, "\n"), lambda line: F.btrim(line, F.lit(SPACE)) != "")
    return out.withColumn(name, F.struct(
        F.size(tokens).cast("long").alias("n_words"),
        F.length(F.concat_ws("", tokens)).cast("long").alias("word_chars"),
        bind(marks, lambda m: F.struct(F.length(F.regexp_replace(m, "[A-Z]+", "")).cast("long").alias("symbols"), F.length(m).cast("long").alias("all"))).alias("marks"),
        bind(lines, lambda x: F.struct(F.size(x).cast("long").alias("all"), (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("again"))).alias("lines"),
        F.coalesce(covered(F.col(ordered)), F.lit(0)).cast("long").alias("n_repeat_words"),
    )).drop(tokens, windows, ordered)


def breaks_limits(stats: Column, min_words: int = 50, max_repeat_percent: int = 50) -> Column:
    """Too few words, or too large a part of them in repeated 3-word windows."""
    return (stats["n_words"] < min_words) | (100 * stats["n_repeat_words"] > max_repeat_percent * stats["n_words"])


def _features(stats: Column) -> list[Column]:
    """FEATURES in order: shares are compared as square roots, lengths as logarithms."""
    per = lambda part, base: F.coalesce(F.try_divide(part, stats[base]), F.lit(0.0))
    return [F.log1p(per(stats["word_chars"], "n_words")), F.sqrt(per(stats["marks"]["symbols"], "word_chars")), F.sqrt(per(stats["marks"]["all"] - stats["marks"]["symbols"], "word_chars")),
            per(stats["n_repeat_words"], "n_words"), F.coalesce(F.try_divide(stats["lines"]["again"], stats["lines"]["all"]), F.lit(0.0))]


def _distance(x: Column, fit: Column) -> Column:
    """Squared Mahalanobis distance of the array ``x`` under fit (mean, inverse Cholesky rows)."""
    size = range(len(FEATURES))
    centred = [x[i] - fit["mean"][i] for i in size]
    rows = [reduce(add, (fit["whiten"][i * len(FEATURES) + j] * centred[j] for j in range(i + 1))) for i in size]
    return reduce(add, (r * r for r in rows))


def _whitened(moments: DataFrame) -> DataFrame:
    """Adds fit = (mean, rows of the inverse Cholesky factor) and volume, the root of the determinant.

    The rows have n, s0.. and p00.. (sums and sums of products) of the closest half of a group.
    """
    size = len(FEATURES)
    floors = list(FEATURES.values())
    out = moments
    for i in range(size):
        out = out.withColumn(f"m{i}", F.col(f"s{i}") / F.col("n"))
    # Cholesky factor L of the covariance, column by column; each cell is its own column, computed once.
    for j in range(size):
        for i in range(j, size):
            cell = HALF_TO_WHOLE * (F.col(f"p{j}{i}") / F.col("n") - F.col(f"m{i}") * F.col(f"m{j}"))
            cell = reduce(lambda c, k: c - F.col(f"l{i}{k}") * F.col(f"l{j}{k}"), range(j), cell)
            out = out.withColumn(f"l{i}{j}", F.sqrt(F.greatest(cell, F.lit(0.0)) + floors[j] ** 2) if i == j else cell / F.col(f"l{j}{j}"))
    # Its inverse, row by row.
    for i in range(size):
        for j in range(i + 1):
            below = reduce(add, (F.col(f"l{i}{k}") * F.col(f"w{k}{j}") for k in range(j, i)), F.lit(0.0))
            out = out.withColumn(f"w{i}{j}", 1 / F.col(f"l{i}{i}") if i == j else -below / F.col(f"l{i}{i}"))
    cells = [F.col(f"w{i}{j}") if j <= i else F.lit(0.0) for i in range(size) for j in range(size)]
    out = out.withColumn("volume", reduce(mul, (F.col(f"l{i}{i}") for i in range(size))))
    return out.withColumn("fit", F.struct(F.array(*(F.col(f"m{i}") for i in range(size))).alias("mean"), F.array(*cells).alias("whiten")))


def _shortest_half(grid: Column) -> Column:
    """(length, middle) of the shortest stretch that holds half of the values, from their 21 quantiles at steps of 5 %."""
    return F.array_min(F.transform(F.slice(grid, 1, 11), lambda low, i: F.struct(
        (F.get(grid, i + 10) - low).alias("length"), ((F.get(grid, i + 10) + low) / 2).alias("middle"))))


def fit_groups(points: DataFrame) -> DataFrame:
    """Minimum-covariance-determinant fit per language and source: (lang, source, fit).

    ``points`` has lang, source and x, the feature array.  The search starts from the shortest
    half of each feature, which junk can't stretch while it is the smaller part; every step
    keeps the closest half of the group and takes mean and covariance anew, which never
    enlarges the determinant.  It ends when no group's determinant shrinks any more.
    Everything per group is an aggregate that Spark combines before it shuffles, so a group of
    any size is no burden.
    """
    size = range(len(FEATURES))
    sums = [F.count("*").alias("n"), *(F.sum(F.col("x")[i]).alias(f"s{i}") for i in size),
            *(F.sum(F.col("x")[i] * F.col("x")[j]).alias(f"p{i}{j}") for i in size for j in range(i, len(FEATURES)))]
    halves = points.groupBy("lang", "source").agg(
        F.array(*(F.percentile_approx(F.col("x")[i], [k / 20 for k in range(21)], 1000) for i in size)).alias("q"))
    halves = halves.select("lang", "source", F.transform("q", _shortest_half).alias("half"))
    spread = lambda i: 1 / F.greatest(F.col("half")[i]["length"] / 1.349, F.lit(list(FEATURES.values())[i]))
    fits = halves.select("lang", "source", F.struct(
        F.array(*(F.col("half")[i]["middle"] for i in size)).alias("mean"),
        F.array(*(spread(i) if i == j else F.lit(0.0) for i in size for j in size)).alias("whiten")).alias("fit"),
        F.lit(float("inf")).alias("volume"), F.lit(True).alias("moves"))
    while True:
        fits = stored(fits, "quality-fit")
        if fits.where("moves").isEmpty():
            return fits.select("lang", "source", "fit")
        measured = with_fit(points, fits.where("moves").select("lang", "source", "fit")).where(F.col("fit").isNotNull())
        measured = measured.select("lang", "source", "x", _distance(F.col("x"), F.col("fit")).alias("distance"))
        limits = stored(measured.groupBy("lang", "source").agg(F.percentile_approx("distance", 0.5, 1000).alias("fit")), "quality-fit")
        near = with_fit(measured, limits).where(F.col("distance") <= F.col("fit"))
        # Limits are approximate, so a step may also lose a little: then the group keeps its last fit.
        new = _whitened(near.groupBy("lang", "source").agg(*sums)).select("lang", "source", F.struct("fit", "volume").alias("fit"))
        step = with_fit(fits, new, "new")
        better = F.coalesce(F.col("new.volume") < 0.999 * F.col("volume"), F.lit(False))
        fits = step.select("lang", "source", F.when(better, F.col("new.fit")).otherwise(F.col("fit")).alias("fit"),
                           F.when(better, F.col("new.volume")).otherwise(F.col("volume")).alias("volume"), better.alias("moves"))


def with_fit(rows: DataFrame, fits: DataFrame, name: str = "fit") -> DataFrame:
    """``rows`` with the fit of their language and source as column ``name``; null is a group of its own."""
    lang, source = free_name(rows, "fit_lang"), free_name(rows, "fit_source")
    renamed = fits.select(F.col("lang").alias(lang), F.col("source").alias(source), F.col("fit").alias(name))
    joined = rows.join(renamed, rows["lang"].eqNullSafe(F.col(lang)) & rows["source"].eqNullSafe(F.col(source)), "left")
    return joined.drop(lang, source)


def _measured(docs: DataFrame, name: str) -> DataFrame:
    """``docs`` with a struct ``name`` of the text's stats and their features x."""
    return with_statistics(docs, name).withColumn(name, F.struct(F.col(name).alias("stats"), F.array(*_features(F.col(name))).alias("x")))


def _judged(measured: DataFrame, name: str, fits: DataFrame, max_distance: float) -> DataFrame:
    """``measured`` with base_failed, distance and kept in the struct ``name``, beside its stats."""
    fit = free_name(measured, "fit")
    failed = breaks_limits(F.col(f"{name}.stats"))
    distance = F.sqrt(_distance(F.col(f"{name}.x"), F.col(fit)))
    return with_fit(measured, fits, fit).withColumn(name, F.struct(
        F.col(f"{name}.stats").alias("stats"), failed.alias("base_failed"), distance.alias("distance"),
        (~failed & F.coalesce(distance <= max_distance, F.lit(True))).alias("kept"))).drop(fit)


def _fits(measured: DataFrame) -> DataFrame:
    """The fit of each language and source among the rows that break no limit; ``measured`` has a struct at."""
    good = measured.where(~breaks_limits(F.col("at.stats")))
    return fit_groups(good.select("lang", "source", F.col("at.x").alias("x")))


def _stored_counts(docs: DataFrame) -> DataFrame:
    """doc_id, lang, source and the struct at, without the texts, which would fill the disk once more."""
    return stored(_measured(docs.select("doc_id", "lang", "source", "text"), "at").drop("text"), "quality-statistics")


def judge(docs: DataFrame, max_distance: float = MAX_DISTANCE) -> DataFrame:
    """One row per document: doc_id, counts over its text, base_failed, distance and kept.

    ``max_distance`` is in standard deviations.  docs needs doc_id, text, lang and source;
    other columns are ignored.  Null text counts as empty and so fails; null languages and
    sources form groups of their own; repeated rows are judged alike.  Each text is read
    once; all else works on the counts.
    """
    measured = _stored_counts(docs)
    at = F.col("at")
    return _judged(measured, "at", _fits(measured), max_distance).select(
        "doc_id", at["stats"]["n_words"].alias("n_words"), at["stats"]["word_chars"].alias("word_chars"),
        at["stats"]["marks"]["symbols"].alias("n_symbols"), at["stats"]["lines"]["again"].alias("n_dup_lines"),
        at["stats"]["n_repeat_words"].alias("n_repeat_words"), at["base_failed"].alias("base_failed"),
        at["distance"].alias("distance"), at["kept"].alias("kept"))


def keep_good(docs: DataFrame, max_distance: float = MAX_DISTANCE) -> DataFrame:
    """The rows of ``docs`` that :func:`judge` keeps, with all their columns.

    Texts are measured twice, for the fits and for the verdicts: rows need no key that way, and
    no text is shuffled or written in between.
    """
    fits = _fits(_stored_counts(docs))
    name = free_name(docs, "verdict")
    # Exploding a single value keeps the filter from computing it again at each use.
    measured = _measured(docs, name).withColumn(name, F.explode(F.array(name)))
    return _judged(measured, name, fits, max_distance).where(F.col(name)["kept"]).select(*docs.columns)
