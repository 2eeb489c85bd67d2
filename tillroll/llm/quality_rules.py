"""Quality rules on text statistics, with limits learned per language and source.

Four statistics of each document are transformed to even scales: mean word
length, symbols per word, repeated lines and repeated words. For every language
and source, a minimum covariance determinant estimate finds the centre and
covariance of the most concentrated three quarters of the documents, so junk
doesn't widen the limits: concentration steps run from two starts, and the result
with the smaller determinant counts. Documents far from the centre by Mahalanobis
distance are rejected. Sources with few documents in a language are estimated
together. Everything is a DataFrame expression or aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.scratch import stored

#: The white space between words: space and U+0009 to U+000D.
SPACE = " \t\n\u000b\f\r"
SYMBOLS = "#*$%&|<>"
STATISTICS = ["word_length", "symbols", "repeated_lines", "repeated_words"]
#: Words of usual length that each document gets in addition, since the mean of a few words varies by chance.
USUAL_WORDS = 400
#: Documents of a source from which on it is estimated alone.
LEAST_ROWS = 50
#: Least standard deviation of each statistic, for groups where nearly all documents agree: small differences aren't outliers there.
#: 0.12 rejects a text with more than 58 percent of repeated lines for these alone. Repeated words have a base rule for that.
LEAST_SPREAD = [0.004, 0.03, 0.12, 0.2]
SUBSET = 0.75
#: Turns the covariance of the inner three quarters of a four-dimensional normal distribution into that of the whole.
CONSISTENCY = 1.49
#: Largest squared distance of a usual document. A four-dimensional normal distribution exceeds 28.5 once in 100,000; texts have longer tails.
MOST_DISTANCE = 40.0
#: Standard deviations of a normal distribution between its quartiles.
QUARTILES = 1.35
STEPS = 3


def text_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id, lang, source and whole-text counts.

    n_words; word_chars (code points in words); n_symbols; n_lines with a
    word; n_dup_lines equal to an earlier line; n_repeat_words in three-word
    windows that occur again in the text. A null text has none of these.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    spaced, plain = F.col("text"), F.col("text")
    for c in SPACE[1:]:
        spaced = F.replace(spaced, F.lit(c), F.lit(" "))
    for c in SYMBOLS:
        plain = F.replace(plain, F.lit(c), F.lit(""))
    # Columns that a later step uses more than once stay separate projections, so each is computed once.
    step = (docs.select(F.col(id_col).alias("doc_id"), "lang", "source", text.alias("text"))
            .withColumn("words", F.array_remove(F.split(spaced, " "), ""))
            .withColumn("lines", F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))))
    # Sorting brings equal windows together: 33 bits of a hash, then the window's place in 31 bits.
    counts = step.select(
        "doc_id", "lang", "source", "words", F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        (F.octet_length("text") - F.octet_length(plain)).cast("long").alias("n_symbols"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.expr("""sort_array(transform(
            arrays_zip(slice(words, 1, greatest(size(words) - 2, 0)), slice(words, 2, greatest(size(words) - 2, 0)),
                       slice(words, 3, greatest(size(words) - 2, 0))),
            (w, i) -> xxhash64(w) & -2147483648L | i))""").alias("places"))
    # The few windows that agree so far are compared by their full hash.
    maybe = counts.withColumn("nexts", F.expr("slice(places, 2, size(places))")).withColumn("pairs", F.expr("""filter(
        arrays_zip(places, nexts), x -> x.places | 2147483647L = x.nexts | 2147483647L)"""))
    maybe = maybe.withColumn("windows", F.expr("""sort_array(transform(
        transform(array_union(pairs.places, pairs.nexts), x -> int(x & 2147483647L)),
        i -> struct(xxhash64(get(words, i), get(words, i + 1), get(words, i + 2)) AS h, i AS i)))""")).drop("places", "nexts", "pairs", "words")
    again = maybe.withColumn("again", F.expr("""sort_array(transform(
        filter(windows, (x, k) -> get(windows, k - 1).h = x.h OR get(windows, k + 1).h = x.h), x -> x.i))""")).drop("windows")
    # Each window covers three words, or fewer where the next one begins.
    return again.withColumn("n_repeat_words", F.expr("""aggregate(
        transform(again, (p, k) -> least(3, coalesce(get(again, k + 1) - p, 3))), 0L, (a, x) -> a + x)""")).drop("again")


def _triangle(covariance: list[list[Column]]) -> list[list[Column]]:
    """Lower triangular root of a symmetric matrix, as columns."""
    root: list[list[Column]] = []
    for i, row in enumerate(covariance):
        root.append([])
        for j in range(i + 1):
            rest = row[j] - sum((root[i][k] * (root[i] if i == j else root[j])[k] for k in range(j)), F.lit(0.0))
            root[i].append(F.sqrt(F.greatest(rest, F.lit(1e-6))) if i == j else rest / root[j][j])
    return root


def _squared_distance(n: int) -> Column:
    """Mahalanobis distance from columns m0.. (centre) and l00.. (root of the covariance)."""
    parts: list[Column] = []
    for i in range(n):
        rest = F.col(STATISTICS[i]) - F.col(f"m{i}") - sum((F.col(f"l{i}{k}") * parts[k] for k in range(i)), F.lit(0.0))
        parts.append(rest / F.col(f"l{i}{i}"))
    return sum((p * p for p in parts), F.lit(0.0))


def _with_root(moments: DataFrame, group: list[str], widen: float) -> DataFrame:
    """Centre, root of the covariance (times ``widen``, with the least spreads) from columns m0.. and c00.."""
    n = len(STATISTICS)

    def entry(i: int, j: int) -> Column:
        value = F.col(f"c{i}{j}") * widen
        return F.greatest(value, F.lit(LEAST_SPREAD[i] ** 2)) if i == j else value
    root = _triangle([[entry(i, j) for j in range(i + 1)] for i in range(n)])
    return moments.select(*group, *(f"m{i}" for i in range(n)), *(root[i][j].alias(f"l{i}{j}") for i in range(n) for j in range(i + 1)))


def _matched(rows: DataFrame, limits: DataFrame, group: list[str], how: str = "inner") -> DataFrame:
    """Each row with the columns of its group; null is a value like any other."""
    other = limits.select(*(F.col(c).alias(f"_{c}") for c in group), *(c for c in limits.columns if c not in group))
    return rows.join(other, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in group], how).drop(*(f"_{c}" for c in group))


def robust_limits(rows: DataFrame, group: list[str]) -> DataFrame:
    """Centre and covariance root of each group with the smallest determinant found.

    One start is the medians with the ranges between the quartiles, the other
    the means with the whole covariance. A step keeps the share SUBSET of a
    group nearest to its centre and estimates anew from these rows, which never
    increases the determinant.
    """
    n = len(STATISTICS)
    pairs = [(i, j) for i in range(n) for j in range(i + 1)]
    rows = rows.select(*group, *STATISTICS)
    whole = rows.groupBy(*group).agg(
        *(F.percentile_approx(c, [0.25, 0.5, 0.75]).alias(f"q{i}") for i, c in enumerate(STATISTICS)),
        *(F.avg(c).alias(f"m{i}") for i, c in enumerate(STATISTICS)),
        *(F.covar_pop(STATISTICS[i], STATISTICS[j]).alias(f"c{i}{j}") for i, j in pairs))
    middle = whole.select(*group, F.lit(0).alias("start"), *(F.col(f"q{i}")[1].alias(f"m{i}") for i in range(n)),
                          *((F.pow((F.col(f"q{i}")[2] - F.col(f"q{i}")[0]) / QUARTILES, F.lit(2.0)) if i == j else F.lit(0.0)).alias(f"c{i}{j}") for i, j in pairs))
    means = whole.select(*group, F.lit(1).alias("start"), *(f"m{i}" for i in range(n)), *(f"c{i}{j}" for i, j in pairs))
    rows, group = rows.withColumn("start", F.explode(F.array(F.lit(0), F.lit(1)))), [*group, "start"]
    limits = stored(_with_root(middle.unionByName(means), group, 1.0))
    for _ in range(STEPS):
        near = _matched(rows, limits, group).select(*group, *STATISTICS, _squared_distance(n).alias("d"))
        cut = near.groupBy(*group).agg(F.percentile_approx("d", SUBSET).alias("most"))
        moments = _matched(near, cut, group).filter("d <= most").groupBy(*group).agg(
            *(F.avg(c).alias(f"m{i}") for i, c in enumerate(STATISTICS)),
            *(F.covar_pop(STATISTICS[i], STATISTICS[j]).alias(f"c{i}{j}") for i, j in pairs))
        limits = stored(_with_root(moments, group, CONSISTENCY))
    found = [c for c in limits.columns if c not in group]
    determinant = sum((F.log(F.col(f"l{i}{i}")) for i in range(n)), F.lit(0.0))
    return (limits.groupBy(*group[:-1]).agg(F.min_by(F.struct(*found), F.struct(determinant, "start")).alias("best"))
            .select(*group[:-1], "best.*"))


def rule_verdicts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", most_distance: float = MOST_DISTANCE) -> DataFrame:
    """One row per input row: doc_id, n_words, the base counts, base_failed, distance and kept.

    A document fails the base rules with fewer than 50 words or with more than
    half of its words in repeated three-word windows; null, empty and blank
    texts do. Others are kept unless ``distance``, the squared Mahalanobis
    distance within their language and source (null is a value of its own),
    exceeds ``most_distance``. Limits come from the documents that pass the base
    rules. An empty table gives an empty result.
    """
    words, lines = F.greatest("n_words", F.lit(1)), F.greatest("n_lines", F.lit(1))
    rows = stored(text_statistics(docs, id_col, text_col)
                  .withColumn("base_failed", F.expr("n_words < 50 OR 100 * n_repeat_words > 50 * n_words"))
                  .withColumn("symbols", F.log1p(F.col("n_symbols") / words))
                  .withColumn("repeated_lines", F.sqrt(F.col("n_dup_lines") / lines))
                  .withColumn("repeated_words", F.sqrt(F.col("n_repeat_words") / words)))
    usual = (rows.filter("not base_failed").groupBy("lang", "source")
             .agg(F.percentile_approx(F.col("word_chars") / F.col("n_words"), 0.5).alias("usual"), F.count("*").alias("n"))
             .select("lang", "source", "usual", F.when(F.col("n") >= LEAST_ROWS, F.struct("source")).alias("own")))  # null: with the other small ones
    judged = _matched(rows, usual, ["lang", "source"], "left").withColumn(
        "word_length", F.log(1 + (F.col("word_chars") + USUAL_WORDS * F.col("usual")) / (F.col("n_words") + USUAL_WORDS)))
    limits = robust_limits(judged.filter("not base_failed"), ["lang", "own"])
    return (_matched(judged, limits, ["lang", "own"], "left")
            .withColumn("distance", F.when(~F.col("base_failed"), _squared_distance(len(STATISTICS))))
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "distance",
                    (~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= most_distance)).alias("kept")))
