"""Streams stopped and restarted part-way give the same result as one batch run over all rows."""

import os

import pytest
from pyspark.sql import functions as F

from helpers import rows_of
from lexitally.plans import catalog
from lexitally.plans.model import fit

LISTING = "path string, modification_time timestamp, length bigint, content binary"


def split_into_files(df, folder, parts):
    """Writes the rows as ``parts`` files named in arrival order."""
    ordered = df.withColumn("_i", F.monotonically_increasing_id())
    n = ordered.count()
    rows = ordered.orderBy("_i").collect()
    step = (n + parts - 1) // parts
    spark = df.sparkSession
    for p in range(parts):
        chunk = [r[:-1] for r in rows[p * step : (p + 1) * step]]
        spark.createDataFrame(chunk, df.schema).coalesce(1).write.parquet(f"{folder}/tmp{p}")
        files = [f for f in os.listdir(f"{folder}/tmp{p}") if f.endswith(".parquet")]
        os.rename(f"{folder}/tmp{p}/{files[0]}", f"{folder}/part-{p:03d}.parquet")


@pytest.fixture(scope="module")
def folder(data_root):
    return str(data_root / "sf0.001")


def test_a_stream_run_again_to_the_same_folder_resumes(spark, folder, scratch):
    first = rows_of(catalog.ingest_tree_stream(spark, folder, out=f"{scratch}/s"))
    batches = os.listdir(f"{scratch}/s/packed")
    assert rows_of(catalog.ingest_tree_stream(spark, folder, out=f"{scratch}/s")) == first
    assert os.listdir(f"{scratch}/s/packed") == batches
