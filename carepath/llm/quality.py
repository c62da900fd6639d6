"""Quality rules for texts: fixed floors, then robust multivariate outliers.

``text_counts`` counts words, symbols and repetition in each whole text.
``outliers`` turns the counts into a vector of transformed shares and estimates
the vector's usual place and spread for every language and source by the
minimum covariance determinant: from the medians on, mean and covariance are
taken again and again over the ``CORE`` share of documents nearest to the last
estimate. Documents whose Mahalanobis distance exceeds ``CUTOFF`` are outliers.
Half of the documents are the core, so junk goes unnoticed only where it is
nearly half of a language and source or more.

The cutoff lies far beyond a normal distribution's tail, since clean texts have
heavier ones; ``RESOLUTION`` keeps a share that nearly all texts of a source
have in common, such as no symbols at all, from making the rest outliers.
Every estimate is averaged with that of the whole language, which weighs as much
as ``PRIOR`` documents: a small group is judged by its language, a large one by
itself, and no verdict jumps when a group grows. Null languages and sources count
as values. Null text has no words. Repeated rows count each for itself, and an
empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carepath.llm.words import WHITE, words
from carepath.sources.store import materialize

SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

CORE = 0.5
STEPS = 3
CUTOFF = 8.0
PRIOR = 100
# Word length (log), symbols and repeated words (arcsine roots of shares): differences below these mean nothing.
# At 0.09, texts with 44% repeated words or more are outliers where others repeat nothing.
RESOLUTION = (0.05, 0.05, 0.09)

STATISTICS = ("x0", "x1", "x2")
CROSS = ((0, 0), (0, 1), (0, 2), (1, 1), (1, 2), (2, 2))


def without(text: Column, characters: str) -> Column:
    return F.translate(text, characters, "")


def repeated_words(grams: str) -> Column:
    """Words in three-word windows that occur twice or more; ``grams`` holds each window's hash and place, sorted."""
    same = lambda g, k: (F.get(grams, k - 1)["hash"] == g["hash"]) | (F.get(grams, k + 1)["hash"] == g["hash"])
    places = F.sort_array(F.transform(F.filter(grams, lambda g, k: F.coalesce(same(g, k), F.lit(False))), lambda g: g["place"]))
    # Each window covers the words up to the next one's start, three at most.
    covered = F.aggregate(places, F.struct(F.lit(0).alias("words"), F.lit(-3).alias("last")),
                          lambda a, p: F.struct((a["words"] + F.least(F.lit(3), p - a["last"])).alias("words"), p.alias("last")))
    return covered["words"].cast("long")


def text_counts(docs: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` and the counts ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words``.

    ``word_chars`` counts the words' code points; ``n_dup_lines`` the lines
    with a word that equal an earlier line.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda l: F.btrim(l, F.lit(WHITE)) != "")
    counted = docs.select(
        *keep, words(F.col("text")).alias("words"), F.length(without(text, WHITE)).cast("long").alias("word_chars"),
        (F.length(text) - F.length(without(text, SYMBOLS))).cast("long").alias("n_symbols"),
        F.transform(F.array(lines), lambda l: F.size(l) - F.size(F.array_distinct(l)))[0].cast("long").alias("n_dup_lines"))
    window = lambda w, i: F.struct(F.xxhash64(w, F.get("words", i + 1), F.get("words", i + 2)).alias("hash"), i.alias("place"))
    grams = F.sort_array(F.slice(F.transform("words", window), F.lit(1), F.greatest(F.size("words") - 2, F.lit(0))))
    return (counted.select("*", grams.alias("grams"))
            .select(*keep, F.size("words").cast("long").alias("n_words"), "word_chars", "n_symbols", "n_dup_lines",
                    repeated_words("grams").alias("n_repeat_words")))


def below_floor() -> Column:
    """True for texts that are too short or repeat themselves too much."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))


def statistics(counts: DataFrame) -> DataFrame:
    """Add the vector of transformed statistics."""
    n = F.greatest("n_words", F.lit(1))
    root = lambda share: F.asin(F.sqrt(F.least(share, F.lit(1.0))))
    return counts.withColumns({"x0": F.log(F.greatest("word_chars", F.lit(1)) / n), "x1": root(F.col("n_symbols") / n),
                               "x2": root(F.col("n_repeat_words") / n)})


def inverse() -> dict[str, Column]:
    """The inverse of the symmetric matrix ``c00`` to ``c22``, by cofactors."""
    c = lambda i, j: F.col(f"c{min(i, j)}{max(i, j)}")
    minor = lambda i, j: (c((i + 1) % 3, (j + 1) % 3) * c((i + 2) % 3, (j + 2) % 3)
                          - c((i + 1) % 3, (j + 2) % 3) * c((i + 2) % 3, (j + 1) % 3))
    determinant = sum((c(0, j) * minor(0, j) for j in range(3)), F.lit(0.0))
    return {f"i{i}{j}": minor(i, j) / determinant for i, j in CROSS}


def with_distance(rows: DataFrame, estimates: DataFrame, by: str = "stratum") -> DataFrame:
    """Add ``distance``, squared, from the estimate for the row's ``by``."""
    away = [F.col(x) - F.col(f"m{k}") for k, x in enumerate(STATISTICS)]
    distance = sum(((1 if i == j else 2) * F.col(f"i{i}{j}") * away[i] * away[j] for i, j in CROSS), F.lit(0.0))
    return rows.join(estimates, by).withColumn("distance", distance).select(*rows.columns, "distance")


def moments(rows: DataFrame) -> DataFrame:
    """Mean and covariance of each stratum."""
    covariance = {f"c{i}{j}": F.covar_pop(STATISTICS[i], STATISTICS[j]) + (RESOLUTION[i] ** 2 if i == j else 0.0) for i, j in CROSS}
    return rows.groupBy("stratum").agg(*(F.avg(x).alias(f"m{k}") for k, x in enumerate(STATISTICS)), *(c.alias(n) for n, c in covariance.items()))


def inverted(estimates: DataFrame) -> DataFrame:
    """Estimates with the inverse in place of the covariance."""
    return estimates.select("stratum", "m0", "m1", "m2", *(c.alias(n) for n, c in inverse().items()))


def blended(estimates: DataFrame, groups: DataFrame) -> DataFrame:
    """Each group's estimate averaged with its language's, which weighs as much as ``PRIOR`` documents.

    ``groups`` has the strata ``own`` and ``language`` and the number ``n`` of documents.
    """
    share = F.col("n") / (F.col("n") + PRIOR)
    names = [c for c in estimates.columns if c != "stratum"]
    side = lambda key: estimates.select(F.col("stratum").alias(key), F.struct(*names).alias(f"{key}_estimate"))
    return (groups.join(side("own"), "own").join(side("language"), "language")
            .select(F.col("own").alias("stratum"), *((share * F.col(f"own_estimate.{c}") + (1 - share) * F.col(f"language_estimate.{c}")).alias(c) for c in names)))


def distances(counts: DataFrame, folder: str) -> DataFrame:
    """Add ``distance``, squared, from their group's usual texts to rows of counts with ``lang`` and ``source``.

    Intermediate estimates are kept in ``folder``, which all machines share.
    """
    keyed = statistics(counts).withColumns({"own": F.xxhash64("lang", "source", F.lit("source")), "language": F.xxhash64("lang", F.lit("language"))})
    groups = materialize(keyed.groupBy("own", "language").agg(F.count("*").alias("n")), folder, "groups")
    members = materialize(keyed.select(F.explode(F.array("own", "language")).alias("stratum"), *STATISTICS), folder, "statistics")
    start = members.groupBy("stratum").agg(*(F.percentile_approx(x, 0.5).alias(f"m{k}") for k, x in enumerate(STATISTICS)))
    nearest = start.select("*", *(F.lit(RESOLUTION[i] ** -2 if i == j else 0.0).alias(f"i{i}{j}") for i, j in CROSS))
    for step in range(STEPS):
        near = with_distance(members, materialize(nearest, folder, f"estimates-{step}"))
        core = near.groupBy("stratum").agg(F.percentile_approx("distance", CORE).alias("farthest"))
        estimates = moments(near.join(core, "stratum").filter("distance <= farthest"))
        nearest = inverted(estimates)
    estimates = materialize(estimates, folder, "estimates")
    # Only the estimates travel to the rows, which may carry whole texts.
    own = materialize(inverted(blended(estimates, groups)).withColumnRenamed("stratum", "own"), folder, "blended")
    return with_distance(keyed, own, "own").select(*counts.columns, "distance")


def outliers(counts: DataFrame, folder: str) -> DataFrame:
    """Add ``outlier`` to rows of counts with ``lang`` and ``source``; see ``distances``."""
    return distances(counts, folder).select(*counts.columns, (F.col("distance") > CUTOFF ** 2).alias("outlier"))
