"""From raw documents to packed training windows.

Each stage reads what the stage before kept: texts in no identifiable language go, then texts that
break the quality rules, then all but one document of each group of near duplicates; the rest is packed.
All stages but the last return the columns of their input.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitally.llm import language_id, packing, quality_rules, simhash
from lexitally.operators.scoring import small_broadcast
from lexitally.plans.workspace import run_dir

#: Probability of the likeliest language below which a text counts as unidentified.
LEAST_CERTAIN = 0.5


def keep_identified_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language is recognised; null texts and texts without letters go."""
    model = language_id.train(docs)
    found = docs.withColumn("__language", model.column("text"))
    known = (F.col("__language.language") != language_id.UNKNOWN) & (F.col("__language.score") >= LEAST_CERTAIN)
    return found.where(known).drop("__language")


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the rules, with cutoffs proven on the labelled ones among them.

    Null and empty texts have too few words and go. Each text is measured once, and stored with its measures.
    """
    path = run_dir(spark, "quality-measures")
    quality_rules.measure(docs, into="__measures").write.parquet(path)
    measured = spark.read.parquet(path)
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").select("doc_id", (F.col("quality") == 1).alias("__good"))
    held = measured.select("doc_id", "lang", "__measures").join(labels, "doc_id")
    cutoffs = quality_rules.choose_cutoffs(held, F.col("__good"), measures="__measures")
    judged = quality_rules.judge(measured, cutoffs, measures="__measures", into="__kept")
    return judged.where("__kept").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group; of rows that repeat an id, one. Rows without an id stay.

    Only the ids of what goes are sent to the documents, which stay where they are as long as those ids are few
    enough for it.
    """
    found = simhash.near_duplicates(docs).where("doc_id is not null").select("doc_id", "component_id").checkpoint()
    others = found.where("doc_id != component_id").select("doc_id")
    repeated = found.where("doc_id = component_id").groupBy("doc_id").count().where("count > 1").select("doc_id").checkpoint()
    once = docs.join(small_broadcast(others.union(repeated)), "doc_id", "left_anti")
    first = docs.join(small_broadcast(repeated), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return once.unionByName(first).select(*docs.columns)


def pack_windows(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of all documents in windows of 1024 tokens, beside documents that they resemble.

    A null or empty text has one piece, its closing id.
    """
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), window=1024)


STAGES = [
    ("language_id", keep_identified_languages),
    ("quality_rules", keep_good_quality),
    ("near_duplicates", drop_near_duplicates),
    ("packing", pack_windows),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents of a folder of tables; each result is stored before the next reads it."""
    folder = run_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
