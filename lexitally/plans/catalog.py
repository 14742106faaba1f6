"""Named jobs over a folder of tables, each a function of (spark, folder) returning a DataFrame.

The folder holds ``corpus_files`` (the listing of a document tree), ``packed_corpus`` (records
of an earlier packing run), ``doc_feed`` (documents arriving as messages) and the stored model
``model_doc_counts``, ``model_term_counts`` and ``model_token_counts``, each as
``<name>.parquet``. Jobs that store results write to the folder ``out``, replacing what an earlier
run stored there, and return it read back; streams resume from the checkpoint that they keep in it.
Without ``out`` each run takes a fresh folder of the session's checkpoint directory.
"""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitally.functions.dates import utc_day
from lexitally.functions.text import Tokenizer
from lexitally.operators import counts as C
from lexitally.operators import duplicates as D
from lexitally.operators import evaluation as E
from lexitally.operators import neardup as ND
from lexitally.operators import profile as P
from lexitally.operators import sketches as SK
from lexitally.operators import scoring as S
from lexitally.operators.information import informative_terms as informative
from lexitally.operators.ranking import top_k_per_group
from lexitally.operators.similarity import similar_classes as most_similar
from lexitally.operators import tokens as TK
from lexitally.plans import jobs as J
from lexitally.plans import maintenance as M
from lexitally.plans import versions
from lexitally.plans.audit import suspicious_labels
from lexitally.plans.backtest import backtest
from lexitally.plans.crossval import cross_validate
from lexitally.plans.model import NaiveBayesModel, fit, validate_records
from lexitally.plans.resplit import resplit
from lexitally.plans.triage import triage
from lexitally.plans.workspace import checkpoint_root, run_dir
from lexitally.sources import feed as FD
from lexitally.sources import records as R
from lexitally.sources import tree
from lexitally.sources.files import qualified, write_files
from lexitally.streaming import feed as SF
from lexitally.streaming import tree as ST
from lexitally.streaming.log import run_to_end, stream_files


#: Documents that one task works on at most.
TASK_ROWS = 20_000


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A named table of the folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tasks_needed(df: DataFrame) -> int | None:
    """Over how many tasks to spread a table whose scan leaves cores idle or gives one task more than ``TASK_ROWS`` rows.

    A row group is read by a single task however large it is, and the other tasks planned for its file
    get nothing. So the rows of each task are counted, which reads no column; hashing the rows over more tasks lets
    tokenising run in parallel. None for a table that is already dealt out well.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    held = df.select(F.spark_partition_id().alias("task")).groupBy("task").count()
    tasks, most, rows = held.agg(F.count("task"), F.coalesce(F.max("count"), F.lit(0)), F.coalesce(F.sum("count"), F.lit(0))).first()
    if tasks >= cores and most <= TASK_ROWS:
        return None
    return max(2 * cores, -(-rows // TASK_ROWS))


def _spread(df: DataFrame, key: str) -> DataFrame:
    """The table, spread by ``key`` if its scan doesn't deal it out well."""
    tasks = _tasks_needed(df)
    return df.repartition(tasks, key) if tasks else df


def listing(spark: SparkSession, folder: str) -> DataFrame:
    """The document tree listing, spread over the cores when stored as few row groups."""
    return _spread(table(spark, folder, "corpus_files"), "path")


@lru_cache(maxsize=64)
def _root_of(spark: SparkSession, folder: str) -> str:
    return tree.infer_root(table(spark, folder, "corpus_files").select("path"))


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """Usable documents of both splits (see :func:`lexitally.sources.tree.documents`)."""
    return tree.documents(listing(spark, folder), _root_of(spark, folder))


def train_docs(spark: SparkSession, folder: str) -> DataFrame:
    """Training documents of the tree."""
    return documents(spark, folder).where(F.col("split") == "train")


def test_docs(spark: SparkSession, folder: str) -> DataFrame:
    """Test documents with their directory class as ``actual``.

    They are spread by ``doc_id``, so a document's terms and scores are counted, summed and ranked where its text
    lies; only texts are shuffled, not the many more rows made from them.
    """
    files = table(spark, folder, "corpus_files")
    docs = J.test_docs_with_actual(tree.documents(files, _root_of(spark, folder)))
    tasks = _tasks_needed(files)
    return docs.repartition(tasks, "doc_id") if tasks else docs


def trained_model(spark: SparkSession, folder: str):
    """A model trained on the training tree, its counts checkpointed once."""
    return fit(train_docs(spark, folder), materialize=True)


def stored_model(spark: SparkSession, folder: str):
    """The model stored earlier as three key/value tables."""
    return J.stored_model(
        spark,
        f"{folder}/model_doc_counts.parquet",
        f"{folder}/model_term_counts.parquet",
        f"{folder}/model_token_counts.parquet",
    )


# ---- tokens and training counts -------------------------------------------------------------


def tokenize_query(spark: SparkSession, folder: str) -> DataFrame:
    """Raw tokens of every document, in order: split, doc_id, pos, term."""
    return TK.tokenize(documents(spark, folder))


def remove_stop_words_query(spark: SparkSession, folder: str) -> DataFrame:
    """Kept tokens with their raw positions: split, doc_id, pos, term."""
    return TK.remove_stop_words(TK.tokenize(documents(spark, folder)))


def class_list(spark: SparkSession, folder: str) -> DataFrame:
    """Classes with at least one training document."""
    return C.class_list(train_docs(spark, folder))


def class_doc_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Training documents per class."""
    return C.class_doc_counts(train_docs(spark, folder))


def class_term_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of each kept term per class in training."""
    return C.class_term_counts(train_docs(spark, folder))


def class_token_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Kept tokens per class in training."""
    return C.class_token_totals(C.class_term_counts(train_docs(spark, folder)))


def vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct training terms over all classes."""
    return C.vocabulary(C.class_term_counts(train_docs(spark, folder)))


def class_priors(spark: SparkSession, folder: str) -> DataFrame:
    """Each class's share of training documents."""
    return C.class_priors(C.class_doc_counts(train_docs(spark, folder)))


def term_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """n / T(c) for every seen (class, term)."""
    model = trained_model(spark, folder)
    return S.term_likelihoods(model.term_counts, model.token_totals)


def token_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Per test document, distinct term and class: tf, seen and the log likelihood used in scoring."""
    model = trained_model(spark, folder)
    return S.token_likelihoods(model, test_docs(spark, folder))


def class_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score of every test document against every class."""
    model = trained_model(spark, folder)
    return S.class_scores(model, test_docs(spark, folder))


def predict(spark: SparkSession, folder: str) -> DataFrame:
    """Best class and score of every test document."""
    model = trained_model(spark, folder)
    return J.classify(model, test_docs(spark, folder), carry=("actual",)).select(
        "doc_id", "actual", "predicted", "score"
    )


# ---- stored jobs ----------------------------------------------------------------------------


def train_and_classify(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Packs both trees, trains and stores the model, classifies and stores the test predictions."""
    out = out or run_dir(spark, "train_and_classify")
    preds = J.train_and_classify(listing(spark, folder), out, _root_of(spark, folder))
    return preds.select("doc_id", "actual", "predicted", "score")


def corpus_compact(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Packs the training and test trees into two stored corpora and returns both."""
    out = out or run_dir(spark, "corpus_compact")
    paths = J.compact_corpus(documents(spark, folder), out)
    return J.read_corpus(spark, paths["train"]).unionByName(J.read_corpus(spark, paths["test"]))


def train_model(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Trains and stores the three count tables; returns documents, tokens and terms per class."""
    out = out or run_dir(spark, "train_model")
    model = J.train_and_store(train_docs(spark, folder), out)
    return J.model_summary(model)


def classify_with_stored_model(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Classifies the test tree with the stored model and stores the predictions."""
    out = out or run_dir(spark, "classify_with_stored_model")
    preds = J.classify(stored_model(spark, folder), test_docs(spark, folder))
    stored = J.write_predictions(preds, f"{out}/predictions")
    return stored.select("doc_id", "actual", "predicted", "score")


def _packed_files(spark: SparkSession, folder: str, out: str) -> str:
    """Stores the packed corpus as SequenceFiles below ``out`` and returns their folder."""
    packed = _spread(table(spark, folder, "packed_corpus"), "record_key")
    return versions.publish(spark, out, lambda path: R.write_records(packed, path, "corpus", "sequencefile"))


def resplit_corpus(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Divides the documents of both splits anew, so that no copy of a test document is left in training."""
    found = resplit(documents(spark, folder), out or run_dir(spark, "resplit_corpus"))
    return found.select("split", "doc_id", "label", "group_id", "group_size", "new_split")


def sequencefile_scan(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Hands the packed corpus over as SequenceFiles and reads every part back as typed documents."""
    files = _packed_files(spark, folder, out or run_dir(spark, "sequencefile_scan"))
    return R.corpus_records(R.read_records(spark, files, "corpus", "sequencefile"))


def retrain_from_packed_corpus(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Retrains from the packed corpus, exchanging corpus and model as SequenceFiles; returns the model's records."""
    out = out or run_dir(spark, "retrain_from_packed_corpus")
    return J.retrain_from_records(spark, _packed_files(spark, folder, f"{out}/corpus"), f"{out}/model")


def corpus_scan(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Restores the listed tree as real files and returns the documents read from that directory."""
    root = f"{out or run_dir(spark, 'corpus_scan')}/tree"
    start = len(_root_of(spark, folder).rstrip("/")) + 2
    files = listing(spark, folder).select(F.substring("path", start, 1 << 30).alias("name"), "content")
    write_files(files, root)
    return tree.documents(tree.scan_tree(spark, root), qualified(spark, root)).select(*tree.DOCUMENT_COLUMNS)


def classify_packed_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Classifies every packed record (repeats included) with the stored model."""
    # Ids are taken on the file scan, whose row order is fixed, before any shuffle, so a
    # recomputed task gives every record the same id again.
    raw = table(spark, folder, "packed_corpus").withColumn("record", F.monotonically_increasing_id())
    records = R.corpus_records(_spread(raw, "record_key"))
    docs = records.select("doc_id", "record", F.col("label").alias("actual"), "text")
    preds = J.classify(stored_model(spark, folder), docs, carry=("record", "actual"))
    return preds.select("doc_id", "actual", "predicted", "score")


def classify_packed_corpus_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """Classifies each distinct packed record once with the stored model, and counts its repeats.

    Records are repeats if both key and body are the same bytes; a key with two bodies has two rows.
    """
    packed = _spread(table(spark, folder, "packed_corpus"), "record_key")
    distinct = packed.groupBy("record_key", "body").agg(F.count("*").alias("records"))
    named = distinct.withColumns({"packed_key": F.col("record_key"), "content_sha256": F.sha2("body", 256)})
    docs = R.corpus_records(named).withColumnRenamed("label", "actual")
    preds = J.classify(stored_model(spark, folder), docs, carry=("packed_key", "content_sha256", "actual", "records"))
    return preds.select(F.col("packed_key").alias("record_key"), "content_sha256", "actual", "predicted", "score", "records")


def term_drift_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC day and class, how many tokens the stored model has never seen: a sign that it ages."""
    files = listing(spark, folder)
    docs = tree.documents(files, _root_of(spark, folder))
    counted = docs.select(utc_day(F.col("modification_time")).alias("day"), "label", Tokenizer().kept(F.col("text")).alias("terms"))
    totals = counted.groupBy("day", "label").agg(F.count("*").alias("docs"), F.sum(F.size("terms")).cast("bigint").alias("tokens"))
    # Tokens are counted per day, class and term before the join, so a frequent term is no hot key.
    terms = counted.select("day", "label", F.explode("terms").alias("term")).groupBy("day", "label", "term").count()
    known = stored_model(spark, folder).term_counts.select("term").distinct()
    unseen = terms.join(known, "term", "left_anti").groupBy("day", "label").agg(F.sum("count").alias("unseen"))
    joined = totals.join(unseen, ["day", "label"], "left").withColumn("unseen", F.coalesce("unseen", F.lit(0)).cast("bigint"))
    return joined.select("day", "label", "docs", "tokens", "unseen", F.try_divide("unseen", "tokens").alias("unseen_share"))


def model_load_validate(spark: SparkSession, folder: str) -> DataFrame:
    """Per class of the stored model: parsed counts and whether its tables agree."""
    return validate_records(
        R.read_records(spark, f"{folder}/model_doc_counts.parquet", "text"),
        R.read_records(spark, f"{folder}/model_term_counts.parquet", "int"),
        R.read_records(spark, f"{folder}/model_token_counts.parquet", "int"),
    )


def model_roundtrip(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Stores a trained model and returns its term counts read back with explicit schemas."""
    out = out or run_dir(spark, "model_roundtrip")
    trained_model(spark, folder).save(out)
    return NaiveBayesModel.load(spark, out).term_counts


def sequencefile_write(spark: SparkSession, folder: str, exclude_unstorable: bool = False, out: str | None = None) -> DataFrame:
    """Writes the trained counts as SequenceFiles and returns the term records read back.

    A class that a compound key can't hold fails the job before any record is written, and so does a count
    beyond 32 bits. With ``exclude_unstorable`` such classes are left out instead.
    """
    out = out or run_dir(spark, "sequencefile_write")
    docs = train_docs(spark, folder)
    if exclude_unstorable:
        docs = docs.where(~R.unstorable(F.col("label")))
    model = fit(docs, materialize=True)
    records = R.model_records(model.doc_counts, model.term_counts, model.token_totals)
    R.check_all(*records)
    stored = versions.publish(spark, out, lambda path: R.write_model_records(*records, path))
    return R.read_model_records(spark, stored)[1]


def sequencefile_write_storable(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the trained counts of those classes that a compound key can hold."""
    return sequencefile_write(spark, folder, exclude_unstorable=True)


def predictions_write(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Stores the predictions as key/value records and returns them read back."""
    out = out or run_dir(spark, "predictions_write")
    preds = J.classify(trained_model(spark, folder), test_docs(spark, folder))
    R.write_records(R.prediction_records(preds), f"{out}/predictions", "text")
    return R.read_records(spark, f"{out}/predictions", "text")


def promote_model(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Lets a retrained model replace the stored one if it does better on test documents not copied from training."""
    docs = documents(spark, folder)
    train = docs.where(F.col("split") == "train")
    unseen = D.leaked_flags(J.test_docs_with_actual(docs), train).where(~F.col("leaked"))
    fresh = fit(train, materialize=True)
    return M.promote(stored_model(spark, folder), fresh, unseen, out or run_dir(spark, "promote_model"))


# ---- reports over predictions -----------------------------------------------------------------


def _predictions(spark: SparkSession, folder: str) -> DataFrame:
    return J.classify(trained_model(spark, folder), test_docs(spark, folder))


def confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Test documents per (actual, predicted) class."""
    return E.confusion_matrix(_predictions(spark, folder))


def class_precision_recall(spark: SparkSession, folder: str) -> DataFrame:
    """Per-class precision, recall and F1 on the test tree."""
    return E.precision_recall(_predictions(spark, folder))


def classification_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Accuracy on the test tree beside the majority-class baseline."""
    model = trained_model(spark, folder)
    return E.accuracy(J.classify(model, test_docs(spark, folder)), model.doc_counts)


def clean_holdout_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Accuracy for test documents copied from training, the others, and all."""
    docs = documents(spark, folder)
    train = docs.where(F.col("split") == "train")
    test = J.test_docs_with_actual(docs)
    flagged = D.leaked_flags(test, train).select("doc_id", "leaked")
    preds = J.classify(fit(train, materialize=True), test).join(flagged, "doc_id")
    groups = preds.select(
        "actual", "predicted", F.explode(F.array(F.when(F.col("leaked"), "leaked").otherwise("clean"), F.lit("all"))).alias("group")
    )
    labels = spark.createDataFrame([("leaked",), ("clean",), ("all",)], "group string")
    acc = E.grouped_accuracy(groups, "group")
    return labels.join(acc, "group", "left").select(
        "group",
        F.coalesce("n_test", F.lit(0)).cast("bigint").alias("n_test"),
        F.coalesce("correct", F.lit(0)).cast("bigint").alias("correct"),
        "accuracy",
    )


def score_margin(spark: SparkSession, folder: str) -> DataFrame:
    """Gap between each test document's best and second-best class."""
    return S.score_margin(S.class_scores(trained_model(spark, folder), test_docs(spark, folder), best=2))


def explain_prediction(spark: SparkSession, folder: str) -> DataFrame:
    """The five terms that most favour each prediction over the runner-up."""
    model = trained_model(spark, folder)
    test = test_docs(spark, folder)
    return S.explain_prediction(model, test, S.class_scores(model, test, best=2))


def laplace_classify(spark: SparkSession, folder: str) -> DataFrame:
    """Test predictions with add-one smoothing, for comparison."""
    model = trained_model(spark, folder)
    v = C.vocabulary(model.term_counts).count()
    test = test_docs(spark, folder)
    ids = ["doc_id", "actual"]
    scores = S.class_scores(model, test.select("doc_id", "actual", "text"), ids, laplace_vocabulary=v)
    return S.predict(scores, ids).select("doc_id", "actual", "predicted", "score")


def cross_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Five-fold accuracy on the training tree, folds taken from file names."""
    return cross_validate(train_docs(spark, folder))


def backtest_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Accuracy of each day's training files under a model of all earlier days."""
    return backtest(train_docs(spark, folder).withColumn("day", utc_day(F.col("modification_time"))))


def audit_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Training documents that a model of all the others would file under another class."""
    return suspicious_labels(train_docs(spark, folder))


# ---- corpus reports ---------------------------------------------------------------------------


def train_test_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of test and training documents with identical bytes."""
    docs = documents(spark, folder)
    return D.train_test_overlap(docs.where(F.col("split") == "test"), docs.where(F.col("split") == "train"))


def duplicate_bodies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of training documents with identical bytes and whether their classes disagree."""
    return D.duplicate_bodies(train_docs(spark, folder))


def corpus_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Files, bytes, empty and undecodable files, token-free files and tokens per split and class."""
    return P.corpus_profile(documents(spark, folder))


def corpus_quarantine(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Writes the quarantine list beside a freshly packed corpus and returns it."""
    out = out or run_dir(spark, "corpus_quarantine")
    found = tree.quarantine(listing(spark, folder), _root_of(spark, folder))
    J.compact_corpus(documents(spark, folder), f"{out}/corpus")
    found.write.mode("overwrite").parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/quarantine")


def top_terms_per_class(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 most frequent terms of each class."""
    model = trained_model(spark, folder)
    top = top_k_per_group(model.term_counts, ["label"], [F.col("n").desc(), F.col("term")], 20, ["term"])
    return top.join(S.small_broadcast(model.token_totals), "label").select(
        "label", F.col("rank").cast("int").alias("rank"), "term", "n", (F.col("n") / F.col("n_tokens")).alias("share")
    )


def informative_terms(spark: SparkSession, folder: str) -> DataFrame:
    """How much each training term tells about the class of a document, in bits."""
    return informative(train_docs(spark, folder))


def oov_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each test document's tokens outside the training vocabulary."""
    vocab = C.vocabulary(C.class_term_counts(train_docs(spark, folder)))
    return P.oov_rate(test_docs(spark, folder), vocab)


def model_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Stored against freshly trained term counts, term by term."""
    stored = stored_model(spark, folder).term_counts.withColumnRenamed("n", "stored_n")
    fresh = C.class_term_counts(train_docs(spark, folder)).withColumnRenamed("n", "fresh_n")
    status = (
        F.when(F.col("stored_n").isNull(), "added")
        .when(F.col("fresh_n").isNull(), "removed")
        .when(F.col("stored_n") != F.col("fresh_n"), "changed")
        .otherwise("same")
    )
    return stored.join(fresh, ["label", "term"], "full").select("label", "term", "stored_n", "fresh_n", status.alias("status"))


# ---- the feed -----------------------------------------------------------------------------------


def feed(spark: SparkSession, folder: str) -> DataFrame:
    """The message feed, spread over the cores when stored as few row groups."""
    return _spread(table(spark, folder, "doc_feed"), "doc_id")


def feed_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """One current row per fed document."""
    return FD.current_versions(feed(spark, folder))


def stored_model_feed_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Accuracy of the stored model on labelled feed documents, per label."""
    docs = FD.labelled(FD.current_versions(feed(spark, folder))).select(
        F.col("doc_id").cast("string").alias("doc_id"), F.col("label").alias("actual"), "text"
    )
    preds = J.classify(stored_model(spark, folder), docs, carry=("actual",))
    return (
        E.grouped_accuracy(preds, "actual")
        .select(F.col("actual").alias("label"), F.col("n_test").alias("docs"), "correct", "accuracy")
    )


def train_tree_feed_classify(spark: SparkSession, folder: str) -> DataFrame:
    """Trains on the tree plus labelled feed documents and classifies the unlabelled feed."""
    current = FD.current_versions(feed(spark, folder))
    tree_train = train_docs(spark, folder).select("label", "text")
    feed_train = FD.labelled(current).select("label", "text")
    model = fit(tree_train.unionByName(feed_train), materialize=True)
    targets = FD.unlabelled(current).select("doc_id", "text")
    return S.predict(S.class_scores(model, targets), ["doc_id"]).select("doc_id", "predicted", "score")


def triage_feed(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Files the unlabelled feed documents that are predicted with confidence and queues the others for review."""
    current = FD.current_versions(feed(spark, folder))
    docs = FD.labelled(current).unionByName(FD.unlabelled(current))
    return triage(trained_model(spark, folder), docs, out or run_dir(spark, "triage_feed"))


def similar_classes(spark: SparkSession, folder: str) -> DataFrame:
    """For each class of the tree and the labelled feed, the class closest to it in wording."""
    fed = FD.labelled(FD.current_versions(feed(spark, folder))).select("label", "text")
    return most_similar(train_docs(spark, folder).select("label", "text").unionByName(fed))


# ---- approximate statistics and near duplicates ------------------------------------------------


def approx_vocabulary_size(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct terms per class."""
    return SK.approx_vocabulary_size(train_docs(spark, folder))


def approx_top_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate heavy-hitter terms per class."""
    return SK.approx_top_terms(train_docs(spark, folder))


def approx_doc_length_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate quantiles of kept tokens per document, per split."""
    return SK.approx_length_quantiles(documents(spark, folder))


def near_duplicate_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of documents whose term sets nearly coincide."""
    return ND.near_duplicate_pairs(documents(spark, folder))


# ---- maintenance ---------------------------------------------------------------------------------


def corpus_upsert(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Merges the training tree into the packed corpus and writes the result as new records."""
    out = out or run_dir(spark, "corpus_upsert")
    merged = M.upsert_corpus(table(spark, folder, "packed_corpus"), train_docs(spark, folder))
    merged.write.mode("overwrite").parquet(f"{out}/merged")
    stored = spark.read.parquet(f"{out}/merged")
    records = stored.select(F.concat_ws("@", "label", "file_name").alias("record_key"), F.col("content").alias("body"))
    R.write_records(records, f"{out}/packed_corpus", "corpus")
    return stored


def model_incremental_update(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Adds the training tree's counts to the stored model and stores the sum as a new version."""
    out = out or run_dir(spark, "model_incremental_update")
    updated = stored_model(spark, folder).add(trained_model(spark, folder))
    M.save_version(updated, out)
    return M.combined_counts(M.load_current(spark, out))


def self_training(spark: SparkSession, folder: str) -> DataFrame:
    """Self-training on the unlabelled feed, starting from the training tree."""
    current = FD.current_versions(feed(spark, folder))
    pool = FD.unlabelled(current).select("doc_id", "text")
    return M.self_train(train_docs(spark, folder).select("label", "text"), pool)


# ---- streams -------------------------------------------------------------------------------------

LISTING_SCHEMA = "path string, modification_time timestamp, length bigint, content binary"


def _fixed_model(spark: SparkSession, folder: str):
    """The stored model, read once: files that change during a stream don't change its predictions."""
    checkpoint_root(spark)
    return stored_model(spark, folder).materialize()


def _stream_feed(spark: SparkSession, folder: str, job, name: str, versions: bool = False, out: str | None = None):
    """Runs a feed stream to the end; with ``versions`` the sink sees current-version changes."""
    out = out or run_dir(spark, name)
    source = stream_files(spark, folder, FD.FEED_SCHEMA, glob="doc_feed.parquet")
    sink = job(f"{out}/log")
    stream = SF.current_version_changes(source) if versions else source
    run_to_end(stream, sink, f"{out}/checkpoint")
    return sink


def ingest_tree_stream(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Packs training files as they arrive, exactly once across restarts."""
    root = _root_of(spark, folder)
    out = out or run_dir(spark, "ingest_tree_stream")
    sink = ST.IngestTree(root, f"{out}/packed")
    run_to_end(stream_files(spark, folder, LISTING_SCHEMA, glob="corpus_files.parquet"), sink, f"{out}/checkpoint")
    return sink.result(spark)


def classify_files_stream(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Classifies test files as they arrive with the stored model."""
    root = _root_of(spark, folder)
    out = out or run_dir(spark, "classify_files_stream")
    sink = ST.ClassifyFiles(root, _fixed_model(spark, folder), f"{out}/predictions")
    run_to_end(stream_files(spark, folder, LISTING_SCHEMA, glob="corpus_files.parquet"), sink, f"{out}/checkpoint")
    return sink.result(spark)


def tree_class_volume_daily(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Files, bytes and empty files per day, split and class, updated as files arrive."""
    root = _root_of(spark, folder)
    out = out or run_dir(spark, "tree_class_volume_daily")
    sink = ST.DailyVolume(root, f"{out}/volume")
    source = stream_files(spark, folder, LISTING_SCHEMA, glob="corpus_files.parquet")
    run_to_end(sink.totals(source), sink, f"{out}/checkpoint", output_mode="update")
    return sink.result(spark)


def vocabulary_by_day(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """New and total training terms per day, updated as files arrive."""
    root = _root_of(spark, folder)
    out = out or run_dir(spark, "vocabulary_by_day")
    sink = ST.VocabularyByDay(root, f"{out}/vocabulary")
    run_to_end(stream_files(spark, folder, LISTING_SCHEMA, glob="corpus_files.parquet"), sink, f"{out}/checkpoint")
    return sink.result(spark)


def feed_arrival_lag(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Messages, distinct documents, redeliveries, late messages and largest lag per event hour."""
    return _stream_feed(spark, folder, SF.ArrivalLag, "feed_arrival_lag", out=out).result(spark)


def classify_feed_stream(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Classifies unlabelled feed documents as they arrive, keeping each document's current version."""
    model = _fixed_model(spark, folder)
    return _stream_feed(spark, folder, lambda log: SF.ClassifyFeed(model, log), "classify_feed_stream", True, out=out).result(spark)


def feed_predictions_hourly(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Per event hour, the share of each predicted class among current unlabelled documents."""
    model = _fixed_model(spark, folder)
    return _stream_feed(spark, folder, lambda log: SF.ClassifyFeed(model, log), "feed_predictions_hourly", True, out=out).hourly(spark)


def train_from_feed_stream(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Running per-class term counts from labelled feed documents."""
    return _stream_feed(spark, folder, SF.TrainFromFeed, "train_from_feed_stream", True, out=out).result(spark)


def label_from_path(spark: SparkSession, folder: str) -> DataFrame:
    """Each usable listing entry with its identity and label taken from the path."""
    return documents(spark, folder).select("split", "doc_id", "label", "file_name", "content")
