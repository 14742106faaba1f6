import os
import sys
from pathlib import Path

import pytest

ROOT = str(Path(__file__).resolve().parents[2])
sys.path.insert(0, ROOT)
# Spark's Python workers start with this path.
os.environ["PYTHONPATH"] = os.pathsep.join([ROOT, os.environ.get("PYTHONPATH", "")])


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    session = (
        SparkSession.builder.master("local[4]")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


#: Made-up texts with null, empty, very long, repeated and unusual ones.
ODD_TEXTS = [
    None,
    "",
    " ",
    "\n",
    "  two  spaces \t and tabs  ",
    "plain words here",
    "plain words here",
    "x▁y ▁",
    "ends with a space ",
    "ΑΣ İstanbul \x1c K é ﬁ 日本語 🎉",
    "it's I'LL <|endoftext|>x<|startoftext|> </s><unk>",
    "a" * 5000,
    "many words of one kind " * 3000,
]


@pytest.fixture()
def odd_docs(spark):
    rows = [(i, t, "en", f"s{i % 2}", 1, "x", 0.5, 3) for i, t in enumerate(ODD_TEXTS)]
    schema = "doc_id bigint, text string, lang string, source string, n_chars bigint, score string, shard double, slot int"
    return spark.createDataFrame(rows, schema)


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])
