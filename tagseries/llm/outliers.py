"""Quality rules: text statistics, and robust multivariate outliers per language and source.

``text_statistics`` counts words, symbols and repetition in whole texts.
``mark_outliers`` fails what the fixed rules reject, and then judges the
transformed statistics of each document by their Mahalanobis distance from a
minimum-covariance-determinant estimate of its group: the centre and covariance
of the half of a group that lies closest together, found by concentration steps
from two starts. Documents with equal statistics count once in it, so neither
copies nor a third of junk become what is ordinary. Small groups lean on the
estimate over all documents. Everything runs as DataFrame expressions.

Null texts count as texts without words. Null languages and sources form groups
of their own.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLANKS = " \t\n\x0b\f\r"
SYMBOLS = "[#*$%&|<>]"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
#: Standard deviations that count as no difference at all, in the order of ``_features``. Most
#: texts have no symbols or repeats, which would else make the first one an outlier.
LEAST_SPREAD = (0.3, 0.08, 0.05, 0.12, 0.12)
#: Squared distance beyond which a document is an outlier: seven deviations.
CUTOFF = 49.0
SUBSET = 0.5
#: Brings the covariance of the inner half of a normal sample in five dimensions up to the whole sample's.
SUBSET_SCALE = 1.91
CONCENTRATION_STEPS = 3
#: Distinct documents' worth of weight that the estimate over all documents has in each group's.
SHARED_WEIGHT = 100.0


def words_of(text: Column) -> Column:
    """The runs of characters other than blanks; none for null."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(BLANKS))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, "[ \t-\r]+"))


def text_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the columns in ``STATISTICS`` (long) and ``n_lines``; columns of these names are replaced.

    ``n_repeat_words`` counts the words that lie in a window of three words found twice or more.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(content, "\n", -1), lambda line: F.btrim(line, F.lit(BLANKS)) != "")
    held = docs.drop(*STATISTICS, "n_lines").withColumns({"_words": words_of(F.col(text)), "_lines": lines})
    # windows as sortable numbers: a hash in the high bits, the window's place in the low ones
    size = F.size("_words")
    bits = F.length(F.bin(size))
    windows = F.when(size < 4, F.array().cast("array<bigint>")).otherwise(F.transform(
        F.sequence(F.lit(0), size - 3),
        lambda i: F.call_function("shiftleft", F.xxhash64(*(F.get("_words", i + k) for k in range(3))), bits).bitwiseOR(i.cast("long"))))
    held = held.withColumns({"_windows": F.sort_array(windows), "_bits": bits})
    place_bits = F.call_function("shiftleft", F.lit(1), F.col("_bits")) - 1

    def place(window: Column) -> Column:
        return window.bitwiseAND(place_bits.cast("long")).cast("int")

    def same(a: Column, b: Column) -> Column:
        """Equal hashes, and then equal words."""
        close = F.call_function("shiftright", a.bitwiseXOR(b), F.col("_bits")) == 0
        return reduce(lambda x, k: x & (F.get("_words", place(a) + k) == F.get("_words", place(b) + k)), range(3), close)

    found = F.filter("_windows", lambda w, i: F.coalesce(same(w, F.get("_windows", i + 1)), F.lit(False))
                     | F.coalesce(same(w, F.get("_windows", i - 1)), F.lit(False)))
    covered = F.array_distinct(F.flatten(F.transform(found, lambda w: F.array(*(place(w) + k for k in range(3))))))
    counts = {
        "n_words": F.size("_words"), "word_chars": F.length(F.array_join("_words", "")), "n_symbols": F.regexp_count(content, F.lit(SYMBOLS)),
        "n_dup_lines": F.size("_lines") - F.size(F.array_distinct("_lines")), "n_repeat_words": F.size(covered), "n_lines": F.size("_lines"),
    }
    return held.withColumns({name: count.cast("long") for name, count in counts.items()}).drop("_words", "_lines", "_windows", "_bits")


def _features() -> Column:
    """Statistics on scales where ordinary texts spread evenly."""
    words = F.greatest(F.col("n_words"), F.lit(1))
    return F.array(F.log(words), F.log((F.col("word_chars") + 1) / words), F.sqrt(F.col("n_symbols") / (F.col("word_chars") + 1)),
                   F.sqrt(F.col("n_dup_lines") / F.greatest(F.col("n_lines"), F.lit(1))), F.sqrt(F.col("n_repeat_words") / words))


def _inverse(matrix: str) -> Column:
    """Struct (m, log_det): inverse of a positive definite matrix by Gauss-Jordan steps, and the log of its determinant."""
    return F.expr(f"""
        aggregate(sequence(0, size({matrix}) - 1), struct({matrix} AS m, 0D AS log_det), (s, k) -> struct(
            transform(s.m, (row, i) -> transform(row, (v, j) -> CASE
                WHEN i = k AND j = k THEN 1 / s.m[k][k]
                WHEN i = k THEN v / s.m[k][k]
                WHEN j = k THEN -v / s.m[k][k]
                ELSE v - row[k] * s.m[k][j] / s.m[k][k] END)) AS m,
            s.log_det + ln(s.m[k][k]) AS log_det))""")


def _distance(x: str, centre: str, inverse: str) -> Column:
    """Squared Mahalanobis distance."""
    n = range(len(LEAST_SPREAD))
    return F.expr(" + ".join(f"({x}[{i}] - {centre}[{i}]) * ({x}[{j}] - {centre}[{j}]) * {inverse}[{i}][{j}]" for i in n for j in n))


def _moments(rows: DataFrame, by: list[str]) -> DataFrame:
    """Centre, covariance and its inverse of each group's features ``x``."""
    n = range(len(LEAST_SPREAD))
    sums = [F.expr(f"avg(x[{i}]) AS m{i}") for i in n] + [F.expr(f"avg(x[{i}] * x[{j}]) AS m{i}_{j}") for i in n for j in n if i <= j]
    cells = [[f"(m{min(i, j)}_{max(i, j)} - m{i} * m{j}) * {SUBSET_SCALE}D" + f" + {LEAST_SPREAD[i] ** 2}D" * (i == j) for j in n] for i in n]
    covariance = F.expr("array(" + ", ".join(f"array({', '.join(row)})" for row in cells) + ")")
    return (rows.groupBy(*by).agg(F.count("*").alias("rows"), *sums)
            .select(*by, "rows", F.array(*(f"m{i}" for i in n)).alias("centre"), covariance.alias("covariance"))
            .withColumn("solved", _inverse("covariance")).select("*", F.col("solved.m").alias("inverse"), "solved.log_det").drop("solved"))


def _with(rows: DataFrame, groups: DataFrame, by: list[str]) -> DataFrame:
    """``rows`` with their group's columns."""
    named = groups.withColumnsRenamed({c: f"_{c}" for c in by})
    return rows.join(named, reduce(and_, (F.col(c).eqNullSafe(F.col(f"_{c}")) for c in by))).drop(*(f"_{c}" for c in by))


def robust_moments(rows: DataFrame, by: list[str]) -> DataFrame:
    """Minimum-covariance-determinant centre and covariance of ``x`` in each group, and over all rows (``pooled``).

    One start is the rows nearest to the middle in each feature, the other the whole group; of
    the two results the one with the smaller determinant stays. Both starts of all estimates
    advance together, so the number of jobs doesn't depend on them.
    """
    n = range(len(LEAST_SPREAD))
    kinds = dict(rows.dtypes)
    fits = [F.struct(*(F.lit(None).cast(kinds[c]).alias(c) if pooled else F.col(c) for c in by), F.lit(pooled).alias("pooled"), F.lit(start).alias("start"))
            for pooled in (False, True) for start in (0, 1)]
    rows, group = rows.select("x", F.explode(F.array(*fits)).alias("fit")).select("fit.*", "x"), [*by, "pooled", "start"]
    middle = rows.groupBy(*group).agg(*(F.expr(f"percentile_approx(x[{i}], array(0.25, 0.5, 0.75)) AS q{i}") for i in n))
    off = " + ".join(f"pow((x[{i}] - q{i}[1]) / (q{i}[2] - q{i}[0] + {LEAST_SPREAD[i]}D), 2)" for i in n)
    near = _with(rows, middle, group).select(*group, "x", F.expr(f"IF(start = 0, {off}, 0D)").alias("d"))
    for _ in range(CONCENTRATION_STEPS):
        limit = near.groupBy(*group).agg(F.percentile_approx("d", SUBSET, 1000).alias("limit"))
        moments = _moments(_with(near, limit, group).where("d <= limit"), group).checkpoint()
        near = _with(rows, moments, group).select(*group, "x", _distance("x", "centre", "inverse").alias("d"))
    best = F.min_by(F.struct("rows", "centre", "covariance"), "log_det").alias("best")
    return moments.groupBy(*by, "pooled").agg(best).select(*by, "pooled", "best.*")


def mark_outliers(docs: DataFrame, by: tuple[str, ...] = ("lang", "source")) -> DataFrame:
    """``docs`` (with the columns of ``text_statistics``) and base_failed, distance and kept; such columns are replaced.

    The statistics are saved once: filters pushed below them would count every text several times.
    """
    by = list(by)
    docs = docs.drop("base_failed", "distance", "kept").checkpoint()
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    rows = docs.where(~failed).select(*by, _features().alias("x")).distinct().checkpoint()
    over_all = F.first(F.when(F.col("pooled"), F.struct("centre", "covariance")), ignorenulls=True).over(Window.partitionBy())
    estimates = (robust_moments(rows, by).withColumn("all", over_all).where(~F.col("pooled"))
                 .select(*by, "rows", "centre", "covariance", F.col("all.centre").alias("centre_all"), F.col("all.covariance").alias("covariance_all")))
    share = f"(rows / (rows + {SHARED_WEIGHT}D))"
    centre = F.expr(f"zip_with(centre, centre_all, (a, b) -> a * {share} + b * (1 - {share}))")
    covariance = F.expr(f"zip_with(covariance, covariance_all, (r, q) -> zip_with(r, q, (a, b) -> a * {share} + b * (1 - {share})))")
    groups = (estimates.select(*by, centre.alias("_centre"), covariance.alias("_covariance"))
              .withColumn("_inverse", _inverse("_covariance")["m"]).drop("_covariance").checkpoint())
    named = groups.withColumnsRenamed({c: f"_{c}" for c in by})
    joined = docs.join(named, reduce(and_, (docs[c].eqNullSafe(named[f"_{c}"]) for c in by)), "left")
    return (joined.withColumn("_x", _features())
            .withColumns({"base_failed": failed, "distance": F.when(~failed, _distance("_x", "_centre", "_inverse"))})
            .withColumn("kept", ~F.col("base_failed") & F.coalesce(F.col("distance") <= CUTOFF, F.lit(True)))
            .drop("_x", "_centre", "_inverse", *(f"_{c}" for c in by)))
