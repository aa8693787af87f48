import itertools
import math
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from tests.llm.corpus import (
    assert_columns_untouched,
    create_documents,
    get_executed_plan,
    table,
    with_clashing_columns,
)
from wardlens.llm.mixing import mix_sources, poisson_quantile, repetition_rates
from wardlens.llm.queries import balanced_mix


@pytest.fixture(scope="module")
def docs(spark):
    sources = ["hot"] * 9000 + ["small"] * 1000 + [None] * 1000 + ["unwanted"] * 1000
    return create_documents(
        spark,
        [(doc_id, "text", source) for doc_id, source in enumerate(sources)],
        source=pa.string(),
    )


def test_poisson_quantile_matches_cumulative_pmf(spark):
    def compute_quantile(mean: float, probability: float) -> int:
        pmf = (
            math.exp(count * math.log(mean) - mean - math.lgamma(count + 1))
            for count in itertools.count()
        )
        return next(
            count
            for count, cdf in enumerate(itertools.accumulate(pmf))
            if cdf >= probability
        )

    cases = itertools.product(
        [0, 0.001, 0.7, 1, 12.5, 3000],
        [1e-12, 0.1, 0.3678, 0.3679, 0.5, 0.99, 1 - 1e-7],
    )
    cases_df = table(spark, cases, mean=pa.float64(), probability=pa.float64())
    for mean, probability, count in cases_df.select(
        "*", poisson_quantile(col("mean"), col("probability"))
    ).collect():
        assert count == (compute_quantile(mean, probability) if mean else 0)


def test_source_proportions_match_weights_and_copy_counts_are_poisson(docs):
    mixed_rows = mix_sources(
        docs, {"hot": 3, "small": 4, None: 1, "absent": 9}, epochs=2
    ).collect()
    assert Counter(row.source for row in mixed_rows) == pytest.approx(
        {"hot": 9000, "small": 12_000, None: 3000}, rel=0.05
    )
    copy_counts = Counter(row.copy for row in mixed_rows if row.source == "hot")
    assert [copy_counts[1] / 9000, copy_counts[2] / 9000] == pytest.approx(
        [1 - 1 / math.e, 1 - 2 / math.e], abs=0.02
    )
    assert [row.shuffle_key for row in mixed_rows] == sorted(
        row.shuffle_key for row in mixed_rows
    )
    assert sum(row.source == "small" for row in mixed_rows[:1000]) == pytest.approx(
        500, abs=60
    )


def test_mix_depends_on_seed_but_not_partitioning_or_join_strategy(docs):
    mixed_rows = mix_sources(docs).collect()
    assert (
        mix_sources(docs.repartition(5), max_broadcast_bytes=0).collect() == mixed_rows
    )
    assert mix_sources(docs, seed=1).collect() != mixed_rows


def test_rates_and_mix_handle_edge_cases(spark):
    rows = [
        (None, "x" * 999_996, "a"),
        (1, None, "a"),
        (2, "", "a"),
        (3, "é", "a"),
        (3, "é", "a"),
        (4, None, "b"),
    ]
    docs = with_clashing_columns(create_documents(spark, rows, source=pa.string()))
    rates = repetition_rates(docs, epochs=12).orderBy("source").collect()
    assert [tuple(row) for row in rates] == [
        ("a", 5, 1_000_000, 1.0, 12.0),
        ("b", 1, 0, 0.0, 0.0),
    ]

    result_df = mix_sources(docs.withColumn("copy", lit("replaced")), epochs=12)
    mixed_rows = result_df.collect()
    assert Counter(row.doc_id for row in mixed_rows if row.copy == 1) == {
        None: 1,
        1: 1,
        2: 1,
        3: 2,
    }
    assert_columns_untouched(result_df, docs, mixed_rows)


def test_empty_input_returns_no_rows(spark):
    assert mix_sources(create_documents(spark, [], source=pa.string())).isEmpty()


def test_plan_has_one_shuffle_and_no_python_udfs(spark, tiny):
    plan = get_executed_plan(balanced_mix(spark, tiny))
    assert plan.count("- Exchange") == 1
    assert "Python" not in plan and "Arrow" not in plan
