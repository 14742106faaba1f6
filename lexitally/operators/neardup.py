"""Near-duplicate documents by MinHash locality-sensitive hashing over distinct-term sets.

Identical term sets are first collapsed to one representative, so groups of exact copies never
enter the bucket join; their pairs (Jaccard 1) come from a join on the set key. Representatives
are hashed into ``bands`` buckets of ``rows`` MinHash values each; documents sharing a bucket are
candidates. With 5 rows and 10 bands a pair with Jaccard 0.9 shares a bucket with probability above 0.999.

Unlike documents also share buckets by chance, in numbers that grow with the square of the corpus. Each bucket row
therefore carries the size of its set and a few bits of every MinHash value, which tell nearly all of those pairs
apart within the join. Only for the others are the term sets fetched and their Jaccard similarity computed exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexitally.functions.text import Tokenizer
from lexitally.operators.scoring import small_broadcast
from lexitally.plans.workspace import run_dir

TERM_SETS_SCHEMA = "doc_key string, s array<string>, set_key string, n int, buckets array<bigint>, bits array<bigint>"
#: Bits kept of each MinHash value. Two values that differ have half of them in common.
SKETCH_BITS = 4


def term_sets(docs: DataFrame, min_terms: int = 5, tokenizer: Tokenizer = Tokenizer()) -> DataFrame:
    """doc_key, s (sorted distinct kept terms), set_key; documents with fewer terms are left out.

    Each set is built inside its document's row, so no shuffle is needed.
    """
    sets = docs.select(
        F.concat_ws("/", "split", "doc_id").alias("doc_key"),
        F.array_sort(F.array_distinct(tokenizer.kept(F.col("text")))).alias("s"),
    )
    return sets.where(F.size("s") >= min_terms).withColumn("set_key", F.sha2(F.concat_ws(" ", "s"), 256))


def _minhash(s, n: int):
    """n MinHash values of a term array: per seed, the smallest seeded 64-bit hash of a term."""
    return F.transform(F.sequence(F.lit(0), F.lit(n - 1)), lambda i: F.array_min(F.transform(s, lambda t: F.xxhash64(t, i))))


def _buckets(mins, bands: int, rows: int):
    """The bucket of each band, a hash of the band and its ``rows`` MinHash values."""
    return F.array(*[F.xxhash64(F.lit(b), F.slice(mins, b * rows + 1, rows)) for b in range(bands)])


def _bits(mins, n: int):
    """The lowest ``SKETCH_BITS`` bits of ``n`` MinHash values, up to 64 / ``SKETCH_BITS`` values in one number."""
    each = 64 // SKETCH_BITS
    low = lambda seen, m: F.shiftleft(seen, SKETCH_BITS).bitwiseOR(m.bitwiseAND(F.lit((1 << SKETCH_BITS) - 1)))
    return F.array(*[F.aggregate(F.slice(mins, i + 1, each), F.lit(0).cast("bigint"), low) for i in range(0, n, each)])


def jaccard(a, b):
    inter = F.size(F.array_intersect(a, b))
    return inter / (F.size(a) + F.size(b) - inter)


def near_duplicate_pairs(
    docs: DataFrame, threshold: float = 0.8, bands: int = 10, rows: int = 5, min_terms: int = 5, tokenizer: Tokenizer = Tokenizer()
) -> DataFrame:
    """doc_a, doc_b, jaccard for pairs at or above ``threshold`` (doc_a < doc_b in binary order)."""
    # Stored by column, so the joins below read short keys, and the sets only of those that may be alike.
    stored, hashes = run_dir(docs.sparkSession, "term-sets"), bands * rows
    hashed = term_sets(docs, min_terms, tokenizer).withColumn("mins", _minhash(F.col("s"), hashes))
    mins = F.col("mins")
    hashed.select(
        "doc_key", "s", "set_key", F.size("s").alias("n"), _buckets(mins, bands, rows).alias("buckets"), _bits(mins, hashes).alias("bits")
    ).write.parquet(stored)
    sets = docs.sparkSession.read.schema(TERM_SETS_SCHEMA).parquet(stored)
    firsts = [F.first(c).alias(c) for c in ("n", "buckets", "bits")]
    # Checkpointed, since the joins need each representative's number to stay the same.
    reps = sets.groupBy("set_key").agg(F.min("doc_key").alias("doc_key"), *firsts).withColumn("id", F.monotonically_increasing_id()).checkpoint()
    words = -(-hashes // (64 // SKETCH_BITS))
    buckets = reps.select("id", "n", *[F.col("bits")[i].alias(f"w{i}") for i in range(words)], F.explode("buckets").alias("bucket"))
    differing = sum((F.bit_count(F.col(f"a.w{i}").bitwiseXOR(F.col(f"b.w{i}"))) for i in range(words)), F.lit(0))
    # At the threshold, a share of 1 - threshold of the values differs; 2.5 times that is far beyond chance.
    most = 2.5 * (1 - threshold) * hashes * SKETCH_BITS / 2
    a, b = buckets.alias("a"), buckets.alias("b")
    alike = (F.least("a.n", "b.n") >= F.greatest("a.n", "b.n") * F.lit(threshold - 1e-9)) & (differing <= F.lit(most))
    cand = (
        a.join(b, (F.col("a.bucket") == F.col("b.bucket")) & (F.col("a.id") < F.col("b.id")) & alike)
        .select(F.col("a.id").alias("a"), F.col("b.id").alias("b"))
        .distinct()
        .checkpoint()
    )
    wanted = cand.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    wanted = reps.select("id", "doc_key").join(small_broadcast(wanted), "id").checkpoint()
    found = sets.select("doc_key", "set_key", "s").join(small_broadcast(wanted), "doc_key")
    sa = found.select(F.col("id").alias("a"), F.col("set_key").alias("ka"), F.col("s").alias("sa"))
    sb = found.select(F.col("id").alias("b"), F.col("set_key").alias("kb"), F.col("s").alias("sb"))
    similar = (
        cand.join(sa, "a").join(sb, "b").select("ka", "kb", jaccard(F.col("sa"), F.col("sb")).alias("jaccard"))
        .where(F.col("jaccard") >= threshold)
    )
    members = sets.select("set_key", "doc_key")
    ma = members.select(F.col("set_key").alias("ka"), F.col("doc_key").alias("x"))
    mb = members.select(F.col("set_key").alias("kb"), F.col("doc_key").alias("y"))
    across = similar.join(ma, "ka").join(mb, "kb").select(
        F.least("x", "y").alias("doc_a"), F.greatest("x", "y").alias("doc_b"), "jaccard"
    )
    m1, m2 = members.alias("m1"), members.alias("m2")
    within = m1.join(m2, (F.col("m1.set_key") == F.col("m2.set_key")) & (F.col("m1.doc_key") < F.col("m2.doc_key"))).select(
        F.col("m1.doc_key").alias("doc_a"), F.col("m2.doc_key").alias("doc_b"), F.lit(1.0).alias("jaccard")
    )
    return across.unionByName(within)
