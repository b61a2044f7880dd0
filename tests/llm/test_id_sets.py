import pytest

from barlake.llm.id_sets import IdSet
from tests.helpers import NO_AQE_CONF, settings, collect_plan_metrics


@pytest.mark.parametrize("max_pages", [1, 100], ids=["crowded sieve", "roomy sieve"])
def test_keep_and_drop_filter_by_exact_membership(spark, without_broadcasts, max_pages):
    ids_df = spark.range(-1, 120_000).selectExpr("nullif(id, -1) AS id")
    id_set = IdSet(ids_df.filter("id % 3 = 0 OR id IS NULL"), max_pages)
    assert set(id_set.keep(ids_df).toArrow()["id"].to_pylist()) == {
        None,
        *range(0, 120_000, 3),
    }
    assert sorted(id_set.drop(ids_df).toArrow()["id"].to_pylist()) == [
        i for i in range(120_000) if i % 3
    ]


def test_drop_shuffles_few_non_member_rows(spark, without_broadcasts):
    with settings(spark, NO_AQE_CONF):
        assert (
            collect_plan_metrics(IdSet(spark.range(1000)).drop(spark.range(50_000)))[
                "shuffled"
            ]
            < 2 * 1000 + 0.04 * 50_000
        )
