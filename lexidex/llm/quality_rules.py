"""Quality rules for documents: fixed limits, then robust outliers.

``text_statistics`` counts words, symbols and repetition. ``quality_verdicts`` fails
documents that are too short or too repetitive and compares the rest with their peers. Peers share language and source; a
source with few documents joins the others of its language, and a small language joins
all others. Each group gets a minimum-covariance-determinant estimate: from two starts,
the covariance of the closest three quarters of the group is taken again and again, and
the start with the smaller determinant wins. A document is an outlier when its
Mahalanobis distance from that estimate lies in the far tail of a chi-square variable.

The vector holds the logarithm of the mean word length and the square roots of the shares
of symbols, repeated lines, repeated words, capitals, and exclamation and question marks. ``FLOORS`` are standard deviations that are
always allowed, so a group whose documents are all alike rejects none for a small
difference.

Everything is SQL expressions: groups are aggregated before they are shuffled, and only
the estimates, one row for each group, are joined back.

Defined cases: a null text has no words and fails; null languages and sources form groups of
their own; repeated rows are all judged; other columns pass through, and columns of the
same names as the results are replaced.
"""

from __future__ import annotations

import math
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexidex.session import materialize

SPACE = " \t\n\x0b\f\r"
WINDOW = 8
SHAPE = ("n_lines", "n_capitals", "n_calls")
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
FEATURES = {
    "x0": "ln(greatest(word_chars, 1) / greatest(n_words, 1))",
    "x1": "sqrt(n_symbols / greatest(word_chars, 1))",
    "x2": "sqrt(n_dup_lines / greatest(n_lines, 1))",
    "x3": "sqrt(n_repeat_words / greatest(n_words, 1))",
    "x4": "sqrt(n_capitals / greatest(word_chars, 1))",
    "x5": "sqrt(n_calls / greatest(word_chars, 1))",
}
FLOORS = (0.12, 0.05, 0.2, 0.15, 0.15, 0.1)
KEPT_SHARE = 0.75


def text_statistics(docs: DataFrame) -> DataFrame:
    """``docs`` with the counts of each whole ``text``: words, their characters, symbols,
    lines, lines equal to an earlier one, words in repeated windows of eight."""
    bare = F.btrim(F.coalesce("text", F.lit("")), F.lit(SPACE))
    words = F.when(bare == "", F.array().cast("array<string>")).otherwise(F.split(bare, r"[\x20\x09-\x0D]+"))
    lines = F.filter(F.split(F.coalesce("text", F.lit("")), "\n"), lambda line: F.btrim(line, F.lit(SPACE)) != "")
    counted = (docs.drop(*STATISTICS, *SHAPE)
               .withColumn("_words", words).withColumn("_lines", lines)
               .withColumn("n_words", F.size("_words").cast("long"))
               .withColumn("word_chars", F.length(F.array_join("_words", "")).cast("long"))
               .withColumn("n_symbols", F.length(F.regexp_replace(bare, "[^#*$%&|<>]+", "")).cast("long"))
               .withColumn("n_capitals", F.length(F.regexp_replace(bare, "[^A-Z]+", "")).cast("long"))
               .withColumn("n_calls", F.length(F.regexp_replace(bare, "[^!?]+", "")).cast("long"))
               .withColumn("n_lines", F.size("_lines").cast("long"))
               .withColumn("n_dup_lines", F.size("_lines") - F.size(F.array_distinct("_lines")).cast("long"))
               .withColumn("_hashes", F.transform("_words", lambda w: F.xxhash64(w))).drop("_words", "_lines"))
    windows = F.expr(f"""if(n_words > {WINDOW}, transform(sequence(1, int(n_words) - {WINDOW - 1}),
                            i -> xxhash64(slice(_hashes, i, {WINDOW}))), array())""")
    # Only texts with a repeated window go on to find where their repeats lie.
    ordered = F.expr("""if(size(array_distinct(_windows)) < size(_windows),
                           array_sort(transform(_windows, (h, i) -> struct(h, i))), null)""")
    places = F.expr("""array_sort(array_distinct(flatten(zip_with(
        slice(_ordered, 1, size(_ordered) - 1), slice(_ordered, 2, size(_ordered) - 1),
        (a, b) -> if(a.h = b.h, array(a.i, b.i), array())))))""")
    covered = F.expr(f"""coalesce({WINDOW} + aggregate(zip_with(slice(_places, 1, size(_places) - 1),
        slice(_places, 2, size(_places) - 1), (a, b) -> least(b - a, {WINDOW})), 0, (n, x) -> n + x), 0)""")
    return (counted.withColumn("_windows", windows).drop("_hashes").withColumn("_ordered", ordered).drop("_windows")
            .withColumn("_places", places).drop("_ordered")
            .withColumn("n_repeat_words", covered.cast("long")).drop("_places"))


def chi_square_limit(tail: float, freedom: int) -> float:
    """The value that a chi-square variable exceeds with probability ``tail``; ``freedom``
    is even."""
    low, high = 0.0, 1000.0
    for _ in range(100):
        middle = (low + high) / 2
        low, high = (middle, high) if chi_square_tail(middle, freedom) > tail else (low, middle)
    return high


def chi_square_tail(value: float, freedom: int) -> float:
    half = value / 2
    return math.exp(-half) * sum(half ** k / math.factorial(k) for k in range(freedom // 2))


def _with_distance(rows: DataFrame) -> DataFrame:
    """``rows`` with their squared Mahalanobis ``distance``, by forward substitution in the
    Cholesky factor ``c``."""
    size = range(len(FEATURES))
    for i in size:
        rest = F.col(f"x{i}") - F.col(f"m{i}")
        for j in range(i):
            rest -= F.col(f"c{i}{j}") * F.col(f"z{j}")
        rows = rows.withColumn(f"z{i}", rest / F.col(f"c{i}{i}"))
    squares = [F.col(f"z{i}") * F.col(f"z{i}") for i in size]
    return rows.withColumn("distance", sum(squares[1:], squares[0])).drop(*(f"z{i}" for i in size))


def _estimate(rows: DataFrame, keys: list[str], scale: float) -> DataFrame:
    """Mean, Cholesky factor of the covariance and its log determinant for each key."""
    size = range(len(FEATURES))
    moments = rows.groupBy(*keys).agg(
        *(F.avg(f"x{i}").alias(f"m{i}") for i in size),
        *(F.covar_pop(f"x{i}", f"x{j}").alias(f"s{j}{i}") for i, j in combinations_with_replacement(size, 2)))
    for i in size:
        for j in range(i + 1):
            rest = F.col(f"s{i}{j}") * scale + (FLOORS[i] ** 2 if i == j else 0)
            for k in range(j):
                rest -= F.col(f"c{i}{k}") * F.col(f"c{j}{k}")
            moments = moments.withColumn(f"c{i}{j}", F.sqrt(rest) if i == j else rest / F.col(f"c{j}{j}"))
    spread = sum((F.log(f"c{i}{i}") for i in size), F.lit(0.0))
    return moments.withColumn("spread", spread).drop(*(f"s{i}{j}" for i in size for j in range(i + 1)))


def robust_estimates(points: DataFrame, steps: int = 3) -> DataFrame:
    """The minimum-covariance-determinant estimate of each ``peers`` group of ``points``."""
    size = range(len(FEATURES))
    limit = chi_square_limit(1 - KEPT_SHARE, len(FEATURES))
    scale = KEPT_SHARE / (1 - chi_square_tail(limit, len(FEATURES) + 2))
    keys = ["peers", "start"]
    whole = _estimate(points.withColumn("start", F.lit(0)), keys, 1.0)
    middle = points.groupBy("peers").agg(*(F.percentile_approx(f"x{i}", 0.5).alias(f"m{i}") for i in size))
    for i in size:
        for j in range(i + 1):
            middle = middle.withColumn(f"c{i}{j}", F.lit(FLOORS[i] if i == j else 0.0))
    estimates = whole.unionByName(middle.withColumn("start", F.lit(1)).withColumn("spread", F.lit(0.0)))
    for _ in range(steps):
        estimates = estimates.transform(materialize)
        placed = points.join(estimates, "peers").transform(_with_distance)
        # Written, so that Spark knows its size: two rows for each group, broadcast while that is small.
        nearest = placed.groupBy(*keys).agg(F.percentile_approx("distance", KEPT_SHARE).alias("reach")).transform(materialize)
        chosen = placed.select(*keys, "distance", *FEATURES).join(nearest, keys).where("distance <= reach")
        estimates = _estimate(chosen, keys, scale)
    best = estimates.transform(materialize)
    order = F.struct("spread", "start")
    return best.groupBy("peers").agg(F.min_by(F.struct(*best.columns[1:]), order).alias("e")).select("peers", "e.*")


def quality_verdicts(docs: DataFrame, min_words: int = 20, max_repeated: int = 30,
                     min_peers: int = 200, tail: float = 1e-6) -> DataFrame:
    """``docs`` without ``text``, with its statistics, ``base_failed``, ``distance`` (squared,
    null where the fixed limits failed) and ``kept``."""
    made = ["base_failed", "distance", "kept", "peers", *FEATURES]
    failed = F.expr(f"n_words < {min_words} or 100 * n_repeat_words > {max_repeated} * n_words")
    judged = text_statistics(docs.drop(*made)).drop("text").withColumn("base_failed", failed)
    for name, formula in FEATURES.items():
        judged = judged.withColumn(name, F.expr(formula))
    judged = judged.transform(materialize)

    passed = judged.where("not base_failed")
    lang, source = F.coalesce("lang", F.lit("")), F.coalesce("source", F.lit(""))
    sizes = passed.groupBy(lang.alias("_lang"), source.alias("_source")).agg(F.count("*").alias("n"))
    small = F.when(F.col("n") < min_peers, F.col("n"))
    in_lang = sizes.groupBy("_lang").agg(F.sum(small).alias("rest"))
    named = (F.when(F.col("n") >= min_peers, F.concat_ws("\n", F.lit("source"), "_lang", "_source"))
             .when(F.col("rest") >= min_peers, F.concat_ws("\n", F.lit("lang"), "_lang")).otherwise("all"))
    names = sizes.join(in_lang, "_lang").select("_lang", "_source", named.alias("peers")).transform(materialize)

    grouped = judged.join(names, (lang == F.col("_lang")) & (source == F.col("_source")), "left").drop("_lang", "_source")
    estimates = robust_estimates(grouped.where("not base_failed").select("peers", *FEATURES))
    limit = chi_square_limit(tail, len(FEATURES))
    distance = F.when(~F.col("base_failed"), F.col("distance"))
    kept = ~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= limit)
    return (grouped.join(estimates, "peers", "left").transform(_with_distance).withColumn("distance", distance).withColumn("kept", kept)
            .select(*(c for c in judged.columns if c not in FEATURES), "distance", "kept"))


def keep_good(docs: DataFrame, **options) -> DataFrame:
    """``docs`` without those that the rules reject. Rows without ``doc_id`` are judged by
    none and go."""
    kept = quality_verdicts(docs.select("doc_id", "text", "lang", "source"), **options).where("kept").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi").select(docs.columns)
