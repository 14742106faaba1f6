import corpus_pipeline as P


def test_stages_keep_columns_and_clean_documents(spark, data_root):
    folder = f"{data_root}/sf0.01"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = docs
    for _, stage in P.STAGES[:-1]:
        before, kept = kept, stage(spark, kept, folder)
        assert kept.columns == docs.columns
        assert kept.select("doc_id").exceptAll(before.select("doc_id")).count() == 0
    assert 0.6 * docs.count() < kept.count() < docs.count()


def test_one_of_each_group_stays(spark):
    text = "some words that several made up documents hold in common"
    rows = [(3, text), (2, text), (2, text), (None, text), (7, "another text altogether about other things"), (8, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    assert sorted(r.doc_id or 0 for r in P.drop_near_duplicates(spark, docs, "").collect()) == [0, 2, 7, 8]


def test_the_whole_run(spark, data_root):
    packed = P.run(spark, f"{data_root}/sf0.001")
    ids = {r.doc_id for r in packed.select("doc_id").distinct().collect()}
    assert ids and packed.groupBy("sequence_id").agg({"length": "sum"}).where("`sum(length)` > 1024").count() == 0


def test_odd_rows_and_no_rows(spark, data_root, odd_docs):
    for docs in (odd_docs, odd_docs.where("false")):
        for _, stage in P.STAGES:
            stage(spark, docs, f"{data_root}/odd").count()
