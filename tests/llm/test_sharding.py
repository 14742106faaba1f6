import numpy as np
import pytest

from lexitally.llm.sharding import invert, permute, shuffle_into_shards


@pytest.mark.parametrize("n", [1, 2, 3, 4, 5, 63, 64, 65, 1000, 4097])
def test_the_shuffle_is_a_bijection_that_can_be_undone(n):
    rows = np.arange(n)
    places = permute(rows, n, seed=3)
    assert sorted(places) == list(range(n))
    assert (invert(places, n, seed=3) == rows).all()


def test_the_shuffle_mixes():
    places = permute(np.arange(10_000), 10_000, seed=1)
    assert abs(np.corrcoef(np.arange(10_000), places)[0, 1]) < 0.05
    assert (places != permute(np.arange(10_000), 10_000, seed=2)).mean() > 0.99


def test_shards_are_even_gapless_and_independent_of_partitions(spark):
    rows = [(i, f"t{i}") for i in range(997)] + [(None, "null"), (5, "t5"), (5, "t5")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    one, other = (
        sorted(map(repr, shuffle_into_shards(d, "doc_id", "text", shards=7).collect()))
        for d in (docs.repartition(1), docs.repartition(9, "text"))
    )
    assert one == other
    placed = shuffle_into_shards(docs, "doc_id", "text", shards=7).toPandas()
    sizes = placed.groupby("shard").size()
    assert len(sizes) == 7 and sizes.max() - sizes.min() <= 1
    for _, shard in placed.groupby("shard"):
        assert sorted(shard.slot) == list(range(len(shard)))


def test_odd_rows_and_empty_tables(odd_docs):
    placed = shuffle_into_shards(odd_docs, "doc_id", shards=16)
    assert placed.count() == odd_docs.count()
    assert dict(placed.dtypes)["shard"] == "int"
    assert shuffle_into_shards(odd_docs.where("false"), "doc_id").count() == 0
