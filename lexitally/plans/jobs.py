"""End-to-end jobs over explicit inputs and output folders.

Each job is one step of the pipeline: pack a tree into stored corpora, train and
store a model, classify with a trained or stored model, and store predictions. Inputs are
DataFrames; outputs are written with overwrite semantics and read back, so later steps start
from stored tables rather than from a long lineage.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitally.functions.text import Tokenizer
from lexitally.operators import counts as C
from lexitally.operators import scoring as S
from lexitally.plans import versions
from lexitally.plans.model import NaiveBayesModel, fit
from lexitally.sources import records as R
from lexitally.sources import tree

CORPUS_SCHEMA = "split string, doc_id string, label string, file_name string, content binary, text string"


def compact_corpus(docs: DataFrame, out: str) -> dict[str, str]:
    """Writes the training and test documents as two stored corpora, replacing earlier output.

    One pass over the input writes both: rows are range-partitioned and sorted by
    (split, label, doc_id) and stored under ``<out>/split=train`` and ``<out>/split=test``, so
    each corpus is a few large files in key order instead of many small ones.
    """
    (
        docs.select(*tree.DOCUMENT_COLUMNS)
        .repartitionByRange("split", "label", "doc_id")
        .sortWithinPartitions("split", "label", "doc_id")
        .write.mode("overwrite")
        .partitionBy("split")
        .parquet(out)
    )
    paths = {split: f"{out}/split={split}" for split in tree.SPLITS}
    for path in paths.values():
        if not R.exists(docs.sparkSession, path):  # a tree without this split still has an empty corpus
            docs.select(*tree.DOCUMENT_COLUMNS).drop("split").where("false").write.parquet(path)
    return paths


def read_corpus(spark: SparkSession, path: str) -> DataFrame:
    """A stored corpus; its split comes from the ``split=<name>`` folder."""
    base = path.rsplit("/", 1)[0] if path.rsplit("/", 1)[-1].startswith("split=") else path
    stored = spark.read.schema(CORPUS_SCHEMA).option("basePath", base).parquet(path)
    return stored.select(*tree.DOCUMENT_COLUMNS)


def fit_complete(train_docs: DataFrame, tokenizer: Tokenizer = Tokenizer()) -> NaiveBayesModel:
    """A trained model whose counts are kept; a class without tokens is an error."""
    model = fit(train_docs, tokenizer, materialize=True)
    empty = model.doc_counts.join(model.token_totals, "label", "left_anti").first()
    if empty:
        raise ValueError(f"class has no tokens: {empty.label}")
    return model


def train_and_store(train_docs: DataFrame, out: str, tokenizer: Tokenizer = Tokenizer()) -> NaiveBayesModel:
    """Trains on ``train_docs``, writes the three count tables and returns the stored model.

    A class without tokens is an error, raised before an earlier model is replaced.
    """
    fit_complete(train_docs, tokenizer).save(out)
    return NaiveBayesModel.load(train_docs.sparkSession, out)


def classify(model: NaiveBayesModel, docs: DataFrame, carry=("actual", "file_name")) -> DataFrame:
    """doc_id, carried columns, predicted, score for documents with columns doc_id and text."""
    docs = docs.select("doc_id", *carry, "text")
    ids = ["doc_id", *carry]
    ranks = S.class_ranks(model.class_table())
    return S.predict(S.class_scores(model, docs, ids, best=1), ids, ranks)


def write_predictions(predictions: DataFrame, out: str) -> DataFrame:
    predictions.write.mode("overwrite").parquet(out)
    return predictions.sparkSession.read.parquet(out)


def test_docs_with_actual(docs: DataFrame) -> DataFrame:
    return docs.where(F.col("split") == "test").select(
        "doc_id", F.col("label").alias("actual"), "file_name", "text", "content"
    )


def train_and_classify(listing: DataFrame, out: str, root: str | None = None) -> DataFrame:
    """The whole pipeline: pack both trees, train, store the model, classify the test tree."""
    return classify_splits(tree.documents(listing, root), out)


def classify_splits(docs: DataFrame, out: str) -> DataFrame:
    """:func:`train_and_classify` from the typed documents of both splits on."""
    spark = docs.sparkSession
    paths = compact_corpus(docs, f"{out}/corpus")
    train = read_corpus(spark, paths["train"])
    test = read_corpus(spark, paths["test"])
    model = train_and_store(train, f"{out}/model")
    preds = classify(model, test_docs_with_actual(test))
    return write_predictions(preds.select("doc_id", "actual", "file_name", "predicted", "score"), f"{out}/predictions")


def classify_folders(spark: SparkSession, train: str, test: str, out: str) -> DataFrame:
    """The whole pipeline over two directories of class folders, wherever they lie."""
    docs = tree.class_folders(spark, train, "train").unionByName(tree.class_folders(spark, test, "test"))
    return classify_splits(docs, out)


def class_report(spark: SparkSession, out: str) -> DataFrame:
    """What :func:`train_and_classify` left in ``out``, per class with a document in either split.

    Columns: label, train_docs, n_tokens (of training documents), test_docs and predicted_docs.
    """
    count = F.count(F.lit(1))
    docs = read_corpus(spark, f"{out}/corpus").groupBy("label").agg(
        F.count_if(F.col("split") == "train").alias("train_docs"), F.count_if(F.col("split") == "test").alias("test_docs")
    )
    tokens = NaiveBayesModel.load(spark, f"{out}/model").token_totals
    predicted = spark.read.parquet(f"{out}/predictions").groupBy(F.col("predicted").alias("label")).agg(count.alias("predicted_docs"))
    joined = docs.join(tokens, "label", "left").join(predicted, "label", "left")
    numbers = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("train_docs", "n_tokens", "test_docs", "predicted_docs")]
    return joined.select("label", *numbers)


def retrain_from_records(spark: SparkSession, corpus: str, out: str) -> DataFrame:
    """Trains on a corpus of packed SequenceFile records and stores the counts as SequenceFiles too.

    The new model's files become the current version below ``out`` once all are written; a class without
    tokens or a count beyond 32 bits fails before anything is. Returns dataset (documents, terms or tokens),
    record_key and value of every record read back.
    """
    model = fit_complete(R.corpus_records(R.read_records(spark, corpus, "corpus", "sequencefile")).select("label", "text"))
    records = R.model_records(model.doc_counts, model.term_counts, model.token_totals, any_label=True)
    R.check_all(*records)
    stored = versions.publish(spark, out, lambda folder: R.write_model_records(*records, folder))
    sets = [
        found.select(F.lit(name).alias("dataset"), "record_key", F.col("value").cast("bigint").alias("value"))
        for name, found in zip(R.MODEL_SETS, R.read_model_records(spark, stored))
    ]
    return reduce(DataFrame.unionByName, sets)


def stored_model(spark: SparkSession, doc_path: str, term_path: str, token_path: str) -> NaiveBayesModel:
    """The model kept as three key/value record tables by an earlier run; every part is read."""
    return NaiveBayesModel.from_records(
        R.read_records(spark, doc_path, "text"),
        R.read_records(spark, term_path, "int"),
        R.read_records(spark, token_path, "int"),
    )


def model_summary(model: NaiveBayesModel) -> DataFrame:
    return C.class_summary(model.doc_counts, model.term_counts)
