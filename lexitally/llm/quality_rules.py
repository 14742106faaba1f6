"""Quality rules whose cutoffs are chosen so that they rarely reject good documents.

Every document is measured by counts over its words and lines. A ladder of cutoffs, from lenient to
strict, is then tested on labelled documents, separately per stratum (such as the language): if
the share of good documents that a step rejects were really above ``risk``, as few rejections as were seen
would be improbable by the exact binomial distribution. All steps of all strata are tested together,
each at an equal part of ``error`` (Bonferroni), so with probability ``1 - error`` every chosen step keeps
its promise. Each stratum takes its strictest proven step; one without proof rejects nothing.

Everything here is a DataFrame expression that runs inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexitally.operators.scoring import small_broadcast
from lexitally.plans.workspace import checkpoint_root

SPACE = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 8
#: Largest allowed shares, step by step: symbols per word character, repeated lines per line, words
#: in repeated windows per word, and capitals A-Z per word character.
LADDER = [
    (0.30, 0.90, 0.30, 0.80),
    (0.20, 0.70, 0.30, 0.60),
    (0.10, 0.50, 0.25, 0.45),
    (0.05, 0.40, 0.20, 0.35),
    (0.03, 0.34, 0.20, 0.30),
]
SHARES = ["symbols", "repeated_lines", "repeated_words", "capitals"]


def _without(text: Column, characters: str) -> Column:
    return F.translate(text, characters, "")


def measure(docs: DataFrame, text: str = "text", into: str = "measures") -> DataFrame:
    """Adds a struct of counts over each whole text; an existing column of that name is replaced.

    Words are runs of characters other than ASCII white space. ``n_dup_lines`` counts lines with a word
    that equal an earlier line, ``n_repeat_words`` the words in windows of eight words that occur twice or
    more in the text. A null text counts as empty.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    words = F.array_remove(F.split(whole, "[\\x20\\x09-\\x0D]+"), "")
    lines = F.filter(F.split(whole, "\n"), lambda line: _without(line, SPACE) != "")
    # Each step refers to the step before by name: within a lambda, an expression would run per element.
    split = docs.drop(into).withColumns({"__words": words, "__lines": lines})
    hashed = split.withColumn("__windows", F.transform("__words", lambda w: F.xxhash64(w)))
    for width in (1, 2, 4):  # the hash of a window is that of its two halves
        count = F.greatest(F.size("__windows") - width, F.lit(0))
        halves = F.slice("__windows", 1, count), F.slice("__windows", width + 1, count)
        hashed = hashed.withColumn("__windows", F.zip_with(*halves, lambda a, b: F.xxhash64(a, b)))
    repeats = F.size(F.array_distinct("__windows")) < F.size("__windows")
    placed = F.when(repeats, F.sort_array(F.transform("__windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))))
    ordered = hashed.withColumn("__placed", placed)
    hash_at = lambda i: F.get(F.col("__placed"), i)["h"]
    again = lambda w, i: F.coalesce(w["h"] == hash_at(i - 1), F.lit(False)) | F.coalesce(w["h"] == hash_at(i + 1), F.lit(False))
    places = F.sort_array(F.transform(F.filter("__placed", again), lambda w: w["i"]))
    # Words covered by the repeated windows, each counted once.
    start = F.struct(F.lit(0).alias("end"), F.lit(0).alias("n"))
    cover = lambda done, i: F.struct((i + WINDOW).alias("end"), (done["n"] + i + WINDOW - F.greatest(i, done["end"])).alias("n"))
    covered = F.coalesce(F.aggregate(places, start, cover, lambda done: done["n"]), F.lit(0))
    counts = {
        "n_words": F.size("__words"),
        "word_chars": F.length(_without(whole, SPACE)),
        "n_symbols": F.length(whole) - F.length(_without(whole, SYMBOLS)),
        "n_dup_lines": F.size("__lines") - F.size(F.array_distinct("__lines")),
        "n_repeat_words": covered,
        "n_lines": F.size("__lines"),
        "n_capitals": F.length(whole) - F.length(_without(whole, "ABCDEFGHIJKLMNOPQRSTUVWXYZ")),
    }
    struct = F.struct(*(c.cast("bigint").alias(name) for name, c in counts.items()))
    # Exploding a single value keeps Spark from repeating the work in every filter on the counts.
    return ordered.withColumn(into, F.explode_outer(F.array(struct))).drop("__words", "__lines", "__windows", "__placed")


def base_failed(m: Column) -> Column:
    """Too short a text, or one that mostly repeats itself."""
    return (m["n_words"] < 20) | (100 * m["n_repeat_words"] > 30 * m["n_words"])


def _exceeds(m: Column, limits: list[Column]) -> Column:
    share = lambda part, whole: F.coalesce(F.try_divide(m[part], m[whole]), F.lit(0.0))
    shares = [
        share("n_symbols", "word_chars"), share("n_dup_lines", "n_lines"),
        share("n_repeat_words", "n_words"), share("n_capitals", "word_chars"),
    ]
    over = F.lit(False)
    for value, limit in zip(shares, limits, strict=True):
        over = over | (value > limit)
    return over


def binomial_tail(k: Column, n: Column, p: float) -> Column:
    """Probability of at most ``k`` successes in ``n`` trials of chance ``p``, summed in logarithms.

    1 if ``k`` is at or above the expected number, where no bound is of interest.
    """
    odds = F.lit(p / (1 - p))
    first = n * F.log1p(F.lit(-p))

    def add(done: Column, i: Column) -> Column:
        term = done["term"] + F.log(odds * (n - i + 1) / i)
        total = F.greatest(done["total"], term) + F.log1p(F.exp(-F.abs(done["total"] - term)))
        return F.struct(term.alias("term"), total.alias("total"))

    start = F.struct(first.alias("term"), first.alias("total"))
    terms = F.when(k > 0, F.sequence(F.lit(1).cast("bigint"), k)).otherwise(F.array().cast("array<bigint>"))
    return F.when(k >= n * p, 1.0).otherwise(F.exp(F.aggregate(terms, start, add, lambda done: done["total"])))


def choose_cutoffs(measured: DataFrame, good: Column, stratum: str = "lang", measures: str = "measures", risk: float = 0.03, error: float = 0.05) -> DataFrame:
    """The strictest step of :data:`LADDER` proven for each stratum: stratum, step, n_good, n_rejected, cutoffs.

    ``good`` marks labelled documents that should be kept; rows where it is null or false take no part, nor
    do those that fail the base rules. A null stratum is one of its own. Strata without a proven step, as
    when too few documents are labelled, have no row.
    """
    m = F.col(measures)
    limits = F.array(*(F.struct(F.lit(k).alias("step"), *(F.lit(v).alias(s) for s, v in zip(SHARES, row))) for k, row in enumerate(LADDER)))
    rejected = [F.count_if(_exceeds(m, [F.lit(v) for v in row])).alias(f"r{k}") for k, row in enumerate(LADDER)]
    held = measured.where(good & ~base_failed(m)).groupBy(F.col(stratum).alias("stratum")).agg(F.count("*").alias("n_good"), *rejected)
    counted = held.withColumn("strata", F.count("*").over(Window.partitionBy(F.lit(0))))  # one row per stratum
    steps = counted.select("stratum", "n_good", "strata", F.posexplode(F.array(*(f"r{k}" for k in range(len(LADDER))))).alias("step", "n_rejected"))
    proven = steps.where(binomial_tail(F.col("n_rejected"), F.col("n_good"), risk) <= F.lit(error) / (F.col("strata") * len(LADDER)))
    best = proven.groupBy("stratum").agg(F.max(F.struct("step", "n_good", "n_rejected")).alias("best"))
    return best.select("stratum", "best.*", F.get(limits, F.col("best.step")).alias("cutoffs"))


def judge(measured: DataFrame, cutoffs: DataFrame, stratum: str = "lang", measures: str = "measures", into: str = "kept") -> DataFrame:
    """Adds whether each document passes the base rules and the cutoffs proven for its stratum."""
    checkpoint_root(measured.sparkSession)
    own = cutoffs.select(F.col("stratum").alias("__stratum"), F.col("cutoffs").alias("__cutoffs")).checkpoint()
    # Strata are often few and one of them large: sent to the documents, the cutoffs move no text.
    joined = measured.drop(into).join(small_broadcast(own), F.col(stratum).eqNullSafe(F.col("__stratum")), "left")
    m = F.col(measures)
    exceeds = _exceeds(m, [F.col(f"__cutoffs.{s}") for s in SHARES])
    return joined.withColumn(into, ~base_failed(m) & ~F.coalesce(exceeds, F.lit(False))).drop("__stratum", "__cutoffs")
