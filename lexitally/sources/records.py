"""Key/value record tables in a compound-key layout.

Records are ``(record_key, value)`` pairs. A corpus record's key is ``<class>@<file name>``; a
term-count key is ``<class>@<term>``; document and token counts are keyed by the class alone;
a prediction is keyed ``<class>@<file name>`` with the value ``<class>/<score>``. Records are
stored either as a Parquet table with the two columns (the default), or as a Hadoop
SequenceFile of ``Text`` keys and ``Text``/``IntWritable``/``BytesWritable`` values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lexitally.functions.text import decode_utf8

INT_MAX = 2147483647

RECORD_SCHEMAS = {
    "corpus": "record_key string, body binary",
    "text": "record_key string, value string",
    "int": "record_key string, value int",
}


def read_records(spark: SparkSession, path: str, kind: str = "int", fmt: str = "parquet") -> DataFrame:
    """Reads every part of a record table. ``kind`` is corpus, text or int."""
    if fmt == "parquet":
        return spark.read.schema(RECORD_SCHEMAS[kind]).parquet(path)
    if fmt == "sequencefile":
        rdd = spark.sparkContext.sequenceFile(path)
        if kind == "corpus":
            rows = rdd.map(lambda kv: (kv[0], bytes(kv[1])))
        elif kind == "text":
            rows = rdd.map(lambda kv: (kv[0], str(kv[1])))
        else:
            rows = rdd.map(lambda kv: (kv[0], int(kv[1])))
        return spark.createDataFrame(rows, RECORD_SCHEMAS[kind])
    raise ValueError(f"unknown record format {fmt!r}")


def write_records(records: DataFrame, path: str, kind: str = "int", fmt: str = "parquet") -> None:
    """Writes ``(record_key, value)`` rows.

    Parquet output replaces earlier output at ``path``. A SequenceFile is written only to a
    path that does not exist yet, so nothing the caller points at is ever deleted.
    """
    value = "body" if kind == "corpus" else "value"
    if fmt == "parquet":
        records.select("record_key", value).write.mode("overwrite").parquet(path)
        return
    if fmt == "sequencefile":
        if exists(records.sparkSession, path):
            raise FileExistsError(f"{path} exists; SequenceFile output needs a new folder")
        pairs = records.select("record_key", value).rdd.map(lambda r: (r[0], r[1]))
        if kind == "corpus":
            pairs = pairs.map(lambda kv: (kv[0], bytearray(kv[1])))
        pairs.saveAsSequenceFile(path)
        return
    raise ValueError(f"unknown record format {fmt!r}")


def exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def split_last_at(key: Column) -> tuple[Column, Column]:
    """Splits ``<head>@<tail>`` at the last ``@``; a key without ``@`` fails the job."""
    checked = F.when(
        key.contains("@"), key
    ).otherwise(F.raise_error(F.concat(F.lit("record key without '@': "), F.coalesce(key, F.lit("null")))))
    head = F.regexp_extract(checked, r"^(.*)@[^@]*$", 1)
    tail = F.regexp_extract(checked, r"@([^@]*)$", 1)
    return head, tail


def corpus_records(records: DataFrame) -> DataFrame:
    """Packed corpus records as documents: doc_id, label, file_name, content, text.

    The file name follows the last ``@`` and the label is everything before it, so
    ``R@D@7.txt`` has label ``R@D``. Repeated records are kept; other columns pass through.
    """
    label, name = split_last_at(F.col("record_key"))
    extra = [c for c in records.columns if c not in ("record_key", "body")]
    return records.select(
        F.concat_ws("/", label, name).alias("doc_id"),
        label.alias("label"),
        name.alias("file_name"),
        F.col("body").alias("content"),
        decode_utf8(F.col("body")).alias("text"),
        *extra,
    )


def unstorable(label: Column) -> Column:
    """Whether a compound key can't hold the label."""
    return label.contains("@") | label.contains("/")


def check_storable(
    counts: DataFrame, label_col: str = "label", count_cols: tuple[str, ...] = (), any_label: bool = False
) -> DataFrame:
    """Fails the job on a label with ``@`` or ``/`` (unless ``any_label``) or a count beyond 32 bits.

    The check is part of the plan, so it runs on the executors while the records are written.
    """
    bad_label = F.lit(False) if any_label else unstorable(F.col(label_col))
    out = counts.withColumn(
        label_col,
        F.when(
            bad_label,
            F.raise_error(F.concat(F.lit("label cannot be stored in a compound key: "), F.col(label_col))),
        ).otherwise(F.col(label_col)),
    )
    for c in count_cols:
        out = out.withColumn(
            c,
            F.when(
                F.col(c) > INT_MAX,
                F.raise_error(
                    F.concat(F.lit(f"count in {c} exceeds 32 bits for label "), F.col(label_col))
                ),
            ).otherwise(F.col(c)),
        )
    return out


def check_all(*tables: DataFrame) -> None:
    """Evaluates all rows of the tables without storing them, so that a bad one fails the job first."""
    for table in tables:
        table.write.format("noop").mode("overwrite").save()


def model_records(doc_counts: DataFrame, term_counts: DataFrame, token_totals: DataFrame, any_label: bool = False):
    """Model counts as the three record tables: documents (text values), terms and tokens (int).

    With ``any_label``, labels may hold ``@`` and ``/``: no term holds an ``@``, so readers that split a key
    at its last one still find the whole label.
    """
    docs = check_storable(doc_counts, count_cols=("n_docs",), any_label=any_label).select(
        F.col("label").alias("record_key"), F.col("n_docs").cast("string").alias("value")
    )
    terms = check_storable(term_counts, count_cols=("n",), any_label=any_label).select(
        F.concat_ws("@", "label", "term").alias("record_key"), F.col("n").cast("int").alias("value")
    )
    tokens = check_storable(token_totals, count_cols=("n_tokens",), any_label=any_label).select(
        F.col("label").alias("record_key"), F.col("n_tokens").cast("int").alias("value")
    )
    return docs, terms, tokens


#: The three record sets of a stored model, each with the kind of its values.
MODEL_SETS = {"documents": "text", "terms": "int", "tokens": "int"}


def write_model_records(docs: DataFrame, terms: DataFrame, tokens: DataFrame, folder: str, fmt: str = "sequencefile") -> None:
    """Writes the three record sets of a model, one folder for each."""
    for (name, kind), records in zip(MODEL_SETS.items(), (docs, terms, tokens)):
        write_records(records, f"{folder}/{name}", kind, fmt)


def read_model_records(spark: SparkSession, folder: str, fmt: str = "sequencefile") -> tuple[DataFrame, DataFrame, DataFrame]:
    """The record sets written by :func:`write_model_records`: documents, terms and tokens."""
    return tuple(read_records(spark, f"{folder}/{name}", kind, fmt) for name, kind in MODEL_SETS.items())


def decimal_text(x: Column) -> Column:
    """A double as plain decimal text (never scientific notation), trailing zeros removed."""
    fixed = x.cast("decimal(38,17)").cast("string")
    return F.regexp_replace(F.regexp_replace(fixed, r"(\.[0-9]*?)0+$", "$1"), r"\.$", "")


def prediction_records(predictions: DataFrame) -> DataFrame:
    """Predictions as records: ``<actual>@<file name>`` to ``<predicted>/<score>``."""
    return predictions.select(
        F.concat_ws("@", "actual", "file_name").alias("record_key"),
        F.concat_ws("/", "predicted", decimal_text(F.col("score"))).alias("value"),
    )


def parse_prediction_records(records: DataFrame) -> DataFrame:
    """Inverse of :func:`prediction_records`: actual, file_name, predicted, score."""
    actual, name = split_last_at(F.col("record_key"))
    predicted = F.regexp_extract("value", r"^(.*)/[^/]*$", 1)
    score = F.regexp_extract("value", r"/([^/]*)$", 1).cast(T.DoubleType())
    return records.select(
        actual.alias("actual"), name.alias("file_name"), predicted.alias("predicted"), score.alias("score")
    )
