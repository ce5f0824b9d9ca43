"""Tests for the physical plan properties required to scale to large datasets."""

from __future__ import annotations

import re
import subprocess
import sys
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import DataFrame, functions as F

from cagewatch.operators.key_filter import FILTER_WORDS_SETTING, filter_possible_matches
from cagewatch.operators.pagerank import page_rank
from cagewatch.operators.skew import (
    DEFAULT_HOT_KEY_ROWS,
    HOT_KEY_ROWS_SETTING,
    HotKeys,
    salted_join,
)
from cagewatch.plans.alerts import alert_windows
from cagewatch.plans.defaults import DEFAULT_RUN
from cagewatch.plans.dry_runs import recent_alert_windows, rule_case_transactions
from cagewatch.plans.loading import load_window_transactions
from cagewatch.plans.metrics import combined_metrics
from cagewatch.rule.alerts import CASE_HASH, apply_rule
from cagewatch.rule.evaluation import RuleInputs
from cagewatch.rule.runs import Run, RunSet
from cagewatch.sources.specs import CUSTOMERS
from cagewatch.sources.tables import Tables, inline_table
from cagewatch.workspace import (
    CHECKPOINT_SETTING,
    materialize,
    released_afterwards,
    scratch_table,
    get_shared_folder,
)
from tests.builders import LARGE_SCALE_CONFIG, case_hash, configured, day, noon


def _explain_plan(df: DataFrame, capsys: pytest.CaptureFixture) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def test_run_pushes_down_date_filter_and_prunes_columns(spark, sample_dir, capsys):
    plan = _explain_plan(recent_alert_windows(spark, sample_dir), capsys)
    assert (
        "GreaterThanOrEqual(load_date,2024-01-18), LessThan(load_date,2024-02-01)"
        in plan
    )
    assert not re.search("remarks|creditamt|paperrefnum", plan)


def test_run_lists_only_partitions_in_load_window(spark, sample_dir):
    files = load_window_transactions(spark, sample_dir).inputFiles()
    load_dates = {re.search("load_date=([0-9-]+)", path)[1] for path in files}
    assert load_dates == set(map(str, DEFAULT_RUN.load_window))


def test_deduplication_and_patron_counts_use_partial_aggregation(
    spark, sample_dir, capsys
):
    plan = _explain_plan(alert_windows(spark, sample_dir), capsys)
    assert plan.count("/devtrans.parquet") == 1
    assert re.search(r"\[transid#\d+L, src_property#\d+\].*Partial", plan)
    assert "partial_count(transid" in plan
    assert not re.search(
        "Python|Arrow|CartesianProduct|NestedLoop|SinglePartition", plan
    )


def test_shuffle_count_is_independent_of_run_count(spark, sample_dir, capsys):
    inputs = RuleInputs.load(Tables(spark, sample_dir))
    single_run, many_runs = (
        RunSet(Run(day(n)) for n in range(count)) for count in (1, 40)
    )
    plans = [
        _explain_plan(inputs.windows(runs), capsys) for runs in (single_run, many_runs)
    ]
    assert plans[0].count("hashpartitioning") == plans[1].count("hashpartitioning")


def test_salted_join_distributes_hot_key_across_partitions(spark):
    skewed_df = spark.range(300_000).selectExpr("if(id % 10 = 0, id, -1) AS key", "id")
    lookup_df = spark.range(-1, 300_000).selectExpr("id AS key")
    options = {
        **LARGE_SCALE_CONFIG,
        HOT_KEY_ROWS_SETTING: "10000",
        "spark.sql.shuffle.partitions": "8",
    }
    with configured(spark, options):
        joined_df = salted_join(skewed_df, lookup_df, ["key"], spread_by=["id"])
        sizes = [
            size
            for _, size in joined_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert sum(sizes) == 300_000
    assert max(sizes) < 300_000 / 4


def test_scratch_table_writes_to_configured_shared_folder(spark):
    shared_folder = spark.conf.get(CHECKPOINT_SETTING)
    assert all(
        shared_folder in path for path in scratch_table(spark.range(3)).inputFiles()
    )


def test_get_shared_folder_raises_on_cluster_without_checkpoint_dir():
    mock_spark = Mock(**{"conf.get.return_value": None})
    mock_spark.sparkContext = Mock(
        master="yarn", **{"getCheckpointDir.return_value": None}
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_shared_folder(mock_spark)


def test_case_transaction_join_does_not_compute_hashes(spark, sample_dir, capsys):
    assert "sha2" not in _explain_plan(
        rule_case_transactions(spark, sample_dir), capsys
    )


def test_case_hash_is_exact_above_hot_key_threshold(spark):
    transids = range(2 * DEFAULT_HOT_KEY_ROWS)
    transactions_df = spark.range(len(transids)).selectExpr(
        "id AS transid",
        "7L AS ptnid",
        "'CAGE' AS transsource",
        f"TIMESTAMP_NTZ '{noon(0)}' AS transdt",
        "50.00 AS qualifieddebitamt",
        *[
            f"'' AS {name}"
            for name in ("src_property", "transtypname", "paperrefnum", "checknum")
        ],
    )
    alerts_df = apply_rule(
        transactions_df, inline_table(spark, [], CUSTOMERS.schema), DEFAULT_RUN
    )
    cases = alerts_df.groupBy(CASE_HASH).count().collect()
    assert cases == [(case_hash("720CAGE", *transids), len(transids))]


def test_split_and_join_handle_thousands_of_hot_keys(spark):
    df = spark.range(61_000).selectExpr("if(id < 60000, id % 6000, id) AS key", "id")
    with configured(spark, LARGE_SCALE_CONFIG):
        hot_keys = HotKeys.find(df, ["key"])
        assert [split_df.count() for split_df in hot_keys.split(df)] == [60_000, 1_000]
        joined_df = hot_keys.join(
            df, df.select("key").distinct(), ["key"], spread_by=["id"]
        )
        assert joined_df.count() == 61_000


@pytest.mark.parametrize(
    ("words", "most_passing"), [(1, 100_000), (200, 3_000), (2**21, 1_001)]
)
def test_key_filter_has_no_false_negatives_at_any_size(spark, words, most_passing):
    keys_df = spark.range(1_000).selectExpr("int(id * 100) AS id")
    with configured(spark, {FILTER_WORDS_SETTING: str(words)}):
        candidates_df = filter_possible_matches(spark.range(100_000), keys_df, ["id"])
    row_count, match_count = candidates_df.selectExpr(
        "count(*)", "count_if(id % 100 = 0)"
    ).first()
    assert match_count == 1_000 <= row_count <= most_passing


def test_join_does_not_reshuffle_cached_edges(spark, any_key_size):
    edges_df = spark.range(500).selectExpr("least(id, 100) AS node", "id AS neighbour")
    with HotKeys.find(edges_df, ["node"]).joined_in_place(
        edges_df, ["neighbour"]
    ) as join_edges:
        joined_df = join_edges(spark.range(99, 101).toDF("node"))
        assert len(joined_df.collect()) == 401
        plan = joined_df._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan[: plan.index("InMemoryTableScan")]


@pytest.mark.parametrize("hot_key_rows", [DEFAULT_HOT_KEY_ROWS, 7])
def test_page_rank_does_not_broadcast_graph(spark, monkeypatch, hot_key_rows):
    join_strategies = set()

    def run_and_record_joins(df: DataFrame) -> DataFrame:
        df.collect()
        plan = df._jdf.queryExecution().executedPlan().toString()
        join_strategies.update(re.findall(r"(\w+Join) \[node#", plan))
        return scratch_table(df)

    monkeypatch.setattr(
        "cagewatch.operators.pagerank.scratch_table", run_and_record_joins
    )
    star_edges_df = spark.range(1, 21).selectExpr(
        "0L AS source", "id AS target", "1L AS weight"
    )
    with configured(spark, {HOT_KEY_ROWS_SETTING: str(hot_key_rows)}):
        ranks_df = run_and_record_joins(page_rank(star_edges_df))
    assert join_strategies == {"SortMergeJoin"}
    expected = {0: 1 / 21.85} | dict.fromkeys(range(1, 21), (1 + 0.85 / 20) / 21.85)
    assert dict(ranks_df.select("node", "score").collect()) == pytest.approx(expected)


def test_released_afterwards_removes_only_results_created_in_scope(spark):
    shared_folder = Path(get_shared_folder(spark).removeprefix("file:"))
    existing_df = materialize(spark.range(3))
    existing_paths = set(shared_folder.iterdir())
    with released_afterwards(spark):
        scoped_dfs = materialize(spark.range(3)), scratch_table(spark.range(3))
        assert len(set(shared_folder.iterdir()) - existing_paths) == len(scoped_dfs)
    assert set(shared_folder.iterdir()) <= existing_paths
    assert existing_df.count() == 3


def test_caller_created_session_cleans_up_checkpoints_on_exit(tmp_path):
    script = f"""
from pyspark.sql import SparkSession
from cagewatch.workspace import materialize
options = {{"spark.ui.enabled": "false", "{CHECKPOINT_SETTING}": "{tmp_path}"}}
spark = SparkSession.builder.master("local[1]").config(map=options).getOrCreate()
held = materialize(spark.range(3))
"""
    # Capturing the output also waits for the JVM, which inherits the pipes and cleans up last.
    command = [sys.executable, "-c", script]
    subprocess.run(
        command, cwd=Path(__file__).parents[1], check=True, capture_output=True
    )
    assert list(tmp_path.iterdir()) and not list(tmp_path.rglob("rdd-*"))
