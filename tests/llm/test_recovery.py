"""Test that results are unchanged when executor loss forces shuffle outputs and cached data to be recomputed."""

import pytest
from pyspark.sql.functions import udf

from barlake.llm import queries
from tests.llm.corpus import collect_sorted_rows


def simulate_executor_loss(spark):
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for cached_rdd in spark._jsc.getPersistentRDDs().values():
        cached_rdd.unpersist(True)


def test_executor_loss_forces_shuffle_recomputation(spark):
    udf_calls = spark.sparkContext.accumulator(0)
    shuffled_df = (
        spark.range(5).select(udf(lambda _: udf_calls.add(1))("id")).repartition(2)
    )
    assert (
        collect_sorted_rows(shuffled_df) == collect_sorted_rows(shuffled_df)
        and udf_calls.value == 5
    )
    simulate_executor_loss(spark)
    assert len(collect_sorted_rows(shuffled_df)) == 5 and udf_calls.value == 10


@pytest.mark.parametrize(
    "query",
    [
        queries.near_duplicate_documents,
        queries.page_main_texts,
        queries.repeated_passage_removal,
    ],
)
def test_result_is_unchanged_after_executor_loss(
    spark, data_dir, without_broadcasts, query
):
    result_df = query(spark, data_dir)
    expected = collect_sorted_rows(result_df)
    simulate_executor_loss(spark)
    assert expected and collect_sorted_rows(result_df) == expected
