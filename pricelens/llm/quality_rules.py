"""Quality rules over text statistics, with robust outlier rejection per language and source.

A document fails the base rule if it is short or mostly repeats itself.  Of the
others, those are rejected whose statistics lie far from what is usual for
their language and source.  "Usual" is the minimum covariance determinant
estimate: mean and covariance of the group's most central share of documents,
found by repeated concentration steps, so that junk doesn't widen the measure
that is to find it.  Mahalanobis distances from it decide.

Everything is expressions and aggregates.  Repetition is counted within each
row's own array, so no word leaves its row, and groups are aggregated before the
shuffle.  What is joined with a group's estimate is a few numbers for each document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelens.session import checkpoint_dir

WORD = r"[^\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
#: Share of a group's documents that its estimate rests on.
CORE = 0.75
#: The core's covariance is smaller than that of all usual documents by this factor, if they are normally distributed.
CORE_SCALE = 1.609
CONCENTRATION_STEPS = 4
#: Smaller groups are measured by their language, and those of a small language by all documents.
LEAST_GROUP = 100
FEATURES = ("f0", "f1", "f2")


def text_statistics(docs: DataFrame) -> DataFrame:
    """``docs`` (with a column text) plus n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words.

    Null texts have none of anything.  Equal windows of three words are found by
    sorting the row's window hashes with their positions.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.regexp_extract_all(text, F.lit(WORD), F.lit(0))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    hashes = F.expr("transform(sequence(1, size(_words) - 2), i -> "
                    "struct(xxhash64(_words[i - 1], _words[i], _words[i + 1]) AS h, i AS i))")
    repeated = F.expr("""
        array_sort(transform(filter(_sorted, (w, k) ->
            (k > 0 AND _sorted[k - 1].h = w.h) OR (k + 1 < size(_sorted) AND _sorted[k + 1].h = w.h)), w -> w.i))""")
    covered = F.expr("""
        aggregate(_repeated, named_struct('n', 0L, 'upto', 0),
            (a, i) -> named_struct('n', a.n + 3 - greatest(0, a.upto - i), 'upto', i + 3), a -> a.n)""")
    return (docs.withColumn("_words", words).withColumn("_lines", lines)
            .withColumn("_sorted", F.when(F.size("_words") > 3, F.array_sort(hashes)))
            .withColumn("_repeated", repeated)
            .withColumn("n_words", F.size("_words").cast("long"))
            .withColumn("word_chars", F.length(F.regexp_replace(text, r"[\x20\x09-\x0D]+", "")).cast("long"))
            .withColumn("n_symbols", F.regexp_count(text, F.lit(SYMBOLS)).cast("long"))
            .withColumn("n_dup_lines", (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"))
            .withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long"))
            .drop("_words", "_lines", "_sorted", "_repeated"))


def _features() -> list[Column]:
    """Statistics as shares of the words, transformed so that usual documents lie in a round cloud."""
    words = F.greatest("n_words", F.lit(1))
    return [F.log(F.greatest("word_chars", F.lit(1)) / words).alias("f0"),
            F.log1p(F.sqrt(F.col("n_symbols") / words) * 10).alias("f1"),
            F.log1p(F.sqrt((F.col("n_repeat_words") + F.col("n_dup_lines")) / words) * 10).alias("f2")]


#: Variances that one symbol or one repeated phrase causes in a short text.  Without them, it would be an outlier where
#: the group's core has none.
_FLOOR = {"f0": 0.02 ** 2, "f1": 0.22 ** 2, "f2": 0.35 ** 2}


def _estimate(rows: DataFrame) -> DataFrame:
    """Per group the mean of each feature and the covariances."""
    return rows.groupBy("unit").agg(
        *[F.avg(f).alias(f"m_{f}") for f in FEATURES],
        *[(CORE_SCALE * F.covar_pop(a, b) + (_FLOOR[a] if a == b else 0)).alias(f"c_{a}{b}")
          for i, a in enumerate(FEATURES) for b in FEATURES[i:]])


def _distance() -> Column:
    """Squared Mahalanobis distance, by forward substitution in the Cholesky factor of the covariance."""
    factor: dict[tuple[int, int], Column] = {}
    solved: list[Column] = []
    for i, a in enumerate(FEATURES):
        for j in range(i + 1):
            rest = F.col(f"c_{FEATURES[j]}{a}") - sum((factor[i, k] * factor[j, k] for k in range(j)), F.lit(0.0))
            factor[i, j] = F.sqrt(F.greatest(rest, F.lit(1e-12))) if i == j else rest / factor[j, j]
        solved.append((F.col(a) - F.col(f"m_{a}") - sum((factor[i, k] * solved[k] for k in range(i)), F.lit(0.0))) / factor[i, i])
    return sum((x * x for x in solved), F.lit(0.0))


def robust_distances(rows: DataFrame) -> DataFrame:
    """``rows`` (unit and the features) with the column distance from the unit's central documents."""
    medians = rows.groupBy("unit").agg(*[F.percentile_approx(f, F.lit(0.5)).alias(f"m_{f}") for f in FEATURES])
    spread = sum(((F.col(f) - F.col(f"m_{f}")) ** 2 / _FLOOR[f] for f in FEATURES), F.lit(0.0))
    measured = rows.join(medians, "unit").withColumn("distance", spread).select(*rows.columns, "distance")
    for _ in range(CONCENTRATION_STEPS):
        limits = measured.groupBy("unit").agg(F.percentile_approx("distance", F.lit(CORE), F.lit(10_000)).alias("limit"))
        core = measured.join(limits, "unit").where("distance <= limit")
        measured = (rows.join(_estimate(core), "unit").withColumn("distance", _distance())
                    .select(*rows.columns, "distance").checkpoint())
    return measured


def apply_quality_rules(docs: DataFrame, least_words: int = 50, most_repeated: float = 0.5,
                        most_distance: float = 16.27) -> DataFrame:
    """Statistics and verdict for each row of ``docs`` (doc_id, text, lang, source).

    ``base_failed``: fewer than ``least_words`` words, or more than
    ``most_repeated`` of them in repeated three-word windows.  ``kept`` is false
    for those and where the squared distance exceeds ``most_distance``, by default
    what one usual document in a thousand exceeds (chi-square, three features).  A null
    language or source is a group like others.  Null and empty texts fail.
    """
    checkpoint_dir(docs.sparkSession)
    stats = text_statistics(docs.select("doc_id", "text", "lang", "source")).drop("text")
    failed = (F.col("n_words") < least_words) | (F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    stats = stats.withColumn("base_failed", failed).select("*", *_features()).checkpoint()
    passed = stats.where("NOT base_failed")
    sizes = passed.groupBy("lang", "source").agg(F.count(F.lit(1)).alias("rows")).checkpoint()
    per_lang = sizes.groupBy("lang").agg(F.sum("rows").alias("lang_rows"))
    label = lambda c: F.coalesce(F.concat(F.lit("="), c), F.lit("null"))
    units = (sizes.alias("s").join(per_lang.alias("l"), F.col("s.lang").eqNullSafe(F.col("l.lang")))
             .select("s.lang", "s.source", F.when(F.col("rows") >= LEAST_GROUP, F.to_json(F.array(label("s.lang"), label("s.source"))))
                     .when(F.col("lang_rows") >= LEAST_GROUP, label("s.lang")).otherwise("all").alias("unit")))
    grouped = (passed.alias("d").join(units.alias("u"), F.col("d.lang").eqNullSafe(F.col("u.lang"))
                                      & F.col("d.source").eqNullSafe(F.col("u.source"))).select("d.*", "unit"))
    columns = ["doc_id", "lang", "source", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    return (robust_distances(grouped).select(*columns, "distance")
            .unionByName(stats.where("base_failed").select(*columns, F.lit(None).cast("double").alias("distance")))
            .withColumn("kept", ~F.col("base_failed") & (F.col("distance") <= most_distance)))
