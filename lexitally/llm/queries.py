"""Named jobs of this package over a folder of tables, each a function of (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitally.plans.workspace import checkpoint_root, run_dir


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A named table of the folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer(name: str) -> str:
    """Path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's SentencePiece ids and of the text decoded from them."""
    from lexitally.llm.piece_tokens import round_trip

    model = tokenizer("piece_bpe_32k.model")
    return round_trip(table(spark, folder, "documents"), model).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def document_token_counts(spark: SparkSession, folder: str, limit: int = 2048) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds a context of ``limit`` tokens."""
    from lexitally.llm.token_counts import count_tokens

    docs = table(spark, folder, "documents")
    counted = docs.select(
        "doc_id",
        F.octet_length(F.coalesce("text", F.lit(""))).cast("bigint").alias("n_bytes"),
        count_tokens("text", tokenizer("word_bpe_49k.json")).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SimHash fingerprint in hex and its group of near duplicates."""
    from lexitally.llm.simhash import near_duplicates

    found = near_duplicates(table(spark, folder, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's place in a global shuffle over 16 shards whose row counts differ by one at most."""
    from lexitally.llm.sharding import shuffle_into_shards

    text = F.coalesce("text", F.lit("")).cast("binary")
    docs = table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32")
    )
    placed = shuffle_into_shards(docs, "doc_id", "size", "text_crc32", shards=16, seed=17)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all pages as web archives, reads them back and describes each page's record and payload."""
    from lexitally.llm.warc import read_pages, write_pages

    path = run_dir(spark, "pages-warc")
    pages = table(spark, folder, "pages")
    pages = pages.select(F.col("page_id").alias("record_id"), F.col("url").alias("uri"), F.col("html").cast("binary").alias("payload"))
    write_pages(pages, path, segment_bytes=8192, revisit_from=1000)
    read = read_pages(spark, path).select(
        F.col("record_id").cast("bigint").alias("page_id"),
        "record_type",
        F.col("refers_to").cast("bigint").alias("refers_to"),
        F.octet_length("payload").cast("bigint").alias("payload_bytes"),
        F.sha1("payload").alias("payload_digest"),
        "record",
        "original",
    ).checkpoint()
    # A revisit has the payload of the record that it refers to.
    held = read.where("record_type = 'response'").select(
        F.col("record").alias("original"), F.col("payload_bytes").alias("held_bytes"), F.col("payload_digest").alias("held_digest")
    )
    return read.join(held, "original", "left").select(
        "page_id",
        F.coalesce("payload_bytes", "held_bytes").alias("payload_bytes"),
        F.coalesce("payload_digest", "held_digest").alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of each document, and whether it passes the rules with cutoffs proven on the labels."""
    from lexitally.llm.quality_rules import base_failed, choose_cutoffs, judge, measure

    checkpoint_root(spark)
    docs = table(spark, folder, "documents").select("doc_id", "text", "lang")
    measured = measure(docs).select("doc_id", "lang", "measures").checkpoint()
    labels = table(spark, folder, "labels").select("doc_id", "quality")
    cutoffs = choose_cutoffs(measured.join(labels, "doc_id"), F.col("quality") == 1)
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return judge(measured, cutoffs).select(
        "doc_id", *(f"measures.{n}" for n in names), base_failed(F.col("measures")).alias("base_failed"), "kept"
    )


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in windows of 1024 tokens, with a checksum of its ids."""
    from lexitally.llm.packing import pack

    pieces = pack(table(spark, folder, "documents"), tokenizer("byte_bpe_50k.tiktoken"), window=1024)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of each document, by a model that never saw a fixed quarter of them."""
    from lexitally.llm.language_id import train

    held_out = F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4)) == 2, F.lit(True))
    docs = table(spark, folder, "documents").withColumn("held_out", held_out)
    model = train(docs.where(~F.col("held_out")))
    predicted = docs.select("doc_id", "held_out", model.column("text").alias("p"))
    return predicted.select("doc_id", "held_out", F.col("p.language").alias("lang_pred"), F.col("p.score").alias("score"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that each document is good, by its text, its metadata and both; good ones are kept.

    Good means labelled as of high quality and not toxic.
    """
    from lexitally.llm.co_training import train

    docs = table(spark, folder, "documents")
    labels = table(spark, folder, "labels").select("doc_id", F.expr("quality = 1 and toxic = 0").alias("good"))
    scored = docs.select("doc_id", train(docs, labels).column().alias("p"))
    return scored.select(
        "doc_id",
        F.col("p.text").alias("text_score"),
        F.col("p.metadata").alias("metadata_score"),
        F.col("p.both").alias("score"),
        F.coalesce(F.col("p.both") >= 0.5, F.lit(True)).alias("kept"),
    )


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one, among all others."""
    from lexitally.llm.vector_search import nearest_neighbours

    vectors = table(spark, folder, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return nearest_neighbours(vectors, vectors.where("id % 100 = 0"), k=10)


def whitened_embeddings(spark: SparkSession, folder: str, components: int = 32) -> DataFrame:
    """Leading whitened components of all usable embeddings, taken as whole 64ths above a common offset.

    Whole numbers make the sums, and each row's squared distance from the mean (times n squared), exact. The
    offset keeps all of them positive. A distance beyond 64 bits is an error.
    """
    from lexitally.llm.whitening import fit, identity_error, usable

    vectors = usable(table(spark, folder, "embeddings"), "embedding")
    whole = F.transform("embedding", lambda c: F.floor(64 * c.cast("double")).cast("bigint") + 1_000_000)
    rows = vectors.select("vec_id", whole.alias("vector"))
    found = fit(rows, components)
    n = found.moments.n
    whitened = rows.withColumn("whitened", found.column(rows))
    error = identity_error(whitened)
    sums = F.array(*(F.lit(int(s)) for s in found.moments.sums)).cast("array<bigint>")
    apart = F.zip_with("vector", sums, lambda x, s: F.lit(n).cast("bigint") * x - s)
    deviation = F.aggregate(apart, F.lit(0).cast("bigint"), lambda total, d: total + d * d)
    explained = F.array(*(F.lit(float(e)) for e in found.explained)).cast("array<double>")
    measured = whitened.select("vec_id", deviation.alias("deviation"), F.posexplode("whitened").alias("place", "whitened"))
    return measured.select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(n).cast("bigint").alias("n"),
        "deviation",
        "whitened",
        F.get(explained, F.col("place")).alias("explained"),
        F.lit(error).alias("identity_error"),
    )


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in each document: counts per kind by the patterns, a digest of those, and all spans found.

    A span is written as kind:start:end, in code points, with the end exclusive.
    """
    from lexitally.llm.personal_data import KINDS, train

    docs = table(spark, folder, "documents").select("doc_id", "text")
    found = docs.select("doc_id", train(docs).column().alias("found"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    sure = F.filter("found", lambda s: s["by_pattern"])
    kinds = F.transform(sure, lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("bigint").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(sure).cast("binary"), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"))
