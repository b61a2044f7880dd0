import pytest

from barlake.llm import queries
from barlake.llm.mixing import MIX_COLUMNS, apply_mix, assign_cyclic_weights, plan_mix
from tests.llm.corpus import (
    documents,
    collect_sorted_rows,
    with_clashing_columns,
    split_words,
)

SOURCE_DOCS_SCHEMA = "doc_id long, text string, source string"
WEIGHTS_SCHEMA = "source string, weight double"


def reference_water_filling(sizes, weights, budget, max_epochs):
    capped = {}
    while True:
        uncapped_weights = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        level = (budget - sum(capped.values())) / sum(uncapped_weights.values())
        allocations = {
            source: level * weight for source, weight in uncapped_weights.items()
        }
        newly_capped = {
            source: max_epochs * sizes[source]
            for source in allocations
            if allocations[source] > max_epochs * sizes[source]
        }
        if not newly_capped:
            return capped | allocations
        capped |= newly_capped


def assert_near_targets(plan_pdf):
    for _, source_pdf in plan_pdf.groupby("source", dropna=False):
        assert (
            abs(source_pdf.taken.sum() - source_pdf.target.iloc[0])
            <= source_pdf["size"].max() / 2
        )
        assert source_pdf.copies.max() - source_pdf.copies.min() <= 1


def test_query_meets_reference_targets(spark, data_dir):
    corpus_pdf = queries.load(spark, data_dir, "documents").toPandas()
    result_df = queries.source_mix(spark, data_dir)
    sizes = (
        corpus_pdf.text.map(lambda text: len(split_words(text)))
        .groupby(corpus_pdf.source)
        .sum()
        .to_dict()
    )
    weights = {source: (3, 1, 2)[i % 3] for i, source in enumerate(sorted(sizes))}
    plan_pdf = result_df.toPandas()
    assert (
        sorted(plan_pdf.doc_id) == sorted(corpus_pdf.doc_id)
        and (plan_pdf.taken <= 2 * plan_pdf["size"]).all()
    )
    assert dict(zip(plan_pdf.source, plan_pdf.source_size)) == sizes
    targets = reference_water_filling(sizes, weights, 1.5 * sum(sizes.values()), 2)
    assert dict(zip(plan_pdf.source, plan_pdf.target)) == pytest.approx(targets)
    assert_near_targets(plan_pdf)
    executed_plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert not any(
        operator in executed_plan
        for operator in ("Python", "Arrow", "Pandas", "Exchange hashpartitioning")
    )


def test_redistributes_excess_budget_and_handles_edge_case_rows(
    spark, without_broadcasts
):
    rows = [
        (1, "w " * 10, "a"),
        (2, "w " * 20, "b"),
        (2, "w " * 20, "b"),
        (None, "w\n" * 100, None),
        (4, None, None),
    ]
    rows += [(5, "", "empty"), (6, "w " * 50, "unweighted")]
    weights = [
        ("a", 1.0),
        ("a", 0.5),
        ("b", 1.0),
        (None, 1.0),
        ("empty", 9.0),
        ("absent", 9.0),
    ]
    docs_df = with_clashing_columns(documents(spark, rows, SOURCE_DOCS_SCHEMA))
    plan_df = plan_mix(
        docs_df,
        spark.createDataFrame(weights, WEIGHTS_SCHEMA),
        budget=1.0,
        max_epochs=2,
    )
    assert collect_sorted_rows(
        plan_df, "document.doc_id", "size", "source_size", "target", "taken"
    ) == [
        (1, 10, 10, 20.0, 20),
        (2, 20, 40, 80.0, 40),
        (2, 20, 40, 80.0, 40),
        (4, 0, 100, 100.0, 0),
        (5, 0, 0, 0.0, 0),
        (6, 50, 50, 0.0, 0),
        (None, 100, 100, 100.0, 100),
    ]
    assert collect_sorted_rows(apply_mix(plan_df), "doc_id") == [(1,)] * 2 + [
        (2,)
    ] * 4 + [(4,), (None,)]


def test_downsamples_skewed_source_to_target_regardless_of_partitioning(spark):
    docs_df = spark.range(30_000).selectExpr(
        "id AS doc_id",
        "repeat('w ', if(id = 7, 300000, int(id % 9))) AS text",
        "if(id % 3 = 0, 'hot', 'rest') AS source",
    )
    weights_df = spark.createDataFrame([("hot", 1.0), ("rest", 6.0)], WEIGHTS_SCHEMA)
    plan_dfs = [
        plan_mix(df, weights_df, seed=seed)
        for df, seed in ((docs_df, 0), (docs_df.repartition(5), 0), (docs_df, 1))
    ]
    flattened_dfs = (
        df.select("document.doc_id", "document.source", *MIX_COLUMNS) for df in plan_dfs
    )
    baseline_pdf, repartitioned_pdf, reseeded_pdf = (
        df.toPandas().sort_values("doc_id", ignore_index=True) for df in flattened_dfs
    )
    assert_near_targets(baseline_pdf)
    assert baseline_pdf.equals(repartitioned_pdf) and not baseline_pdf.equals(
        reseeded_pdf
    )


def test_weights_cycle_by_code_point_with_null_last(spark):
    docs_df = documents(
        spark,
        [(0, "", source) for source in (None, "é", "a", "B", "a", "")],
        SOURCE_DOCS_SCHEMA,
    )
    assert dict(collect_sorted_rows(assign_cyclic_weights(docs_df, (3, 1, 2)))) == {
        "": 3,
        "B": 1,
        "a": 2,
        "é": 3,
        None: 1,
    }


def test_oversized_budget_is_capped_by_max_epochs(spark):
    docs_df = documents(spark, [(1, "a b c", "x"), (2, "a", "y")], SOURCE_DOCS_SCHEMA)
    plan_df = plan_mix(
        docs_df,
        spark.createDataFrame([("x", 1.0), ("y", 2.0)], WEIGHTS_SCHEMA),
        budget=10,
        max_epochs=3,
    )
    assert collect_sorted_rows(plan_df, "document.doc_id", "taken") == [(1, 9), (2, 3)]


def test_handles_empty_input(spark):
    assert (
        apply_mix(
            queries.training_mix(documents(spark, [], SOURCE_DOCS_SCHEMA))
        ).count()
        == 0
    )
