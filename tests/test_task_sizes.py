"""As the price table grows, window stages use more tasks and task size stays bounded in every stage."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id
from marketflow.operators import features, partitions
from marketflow.plans import quotes, quotes_sql, training, training_sql
from marketflow.sources.landing import read_daily_bars
from marketflow.sources.store import Store
from tests.support import (
    assert_same_rows,
    day,
    run_sql,
    collect_stage_metrics,
    write_landing,
)

TASK_ROWS = 600


@pytest.fixture
def wide_market(tmp_path, monkeypatch) -> str:
    """Create a landing folder with ten times the target number of bars per task."""
    monkeypatch.setattr(partitions, "TASK_ROWS", TASK_ROWS)
    bars = [
        (f"S{s}", day(n), 1.0, 1.0, 1.0, 10.0 + (n + s) % 7, 1)
        for s in range(100)
        for n in range(60)
    ]
    return write_landing(
        tmp_path,
        stock_prices=bars,
        macro_closes=[("^NSEI", day(n), 100.0 + n) for n in range(60)],
    )


def max_bars_per_task(df) -> int:
    symbols_per_task = (
        df.select("symbol", spark_partition_id().alias("task"))
        .distinct()
        .groupBy("task")
        .count()
    )
    return 60 * symbols_per_task.agg(F.max("count")).first()[0]


@pytest.mark.parametrize("ordered", [False, True])
def test_training_table_task_size_is_bounded(spark, wide_market, ordered):
    training_df = training.training_rows(spark, wide_market, ordered=ordered)
    assert max_bars_per_task(training_df) <= 2 * TASK_ROWS
    assert_same_rows(training_df, run_sql(wide_market, training_sql.TRAINING_TABLE))
    keys = [(row.symbol, row.date) for row in training_df.collect()]
    assert keys == sorted(keys) or not ordered


def test_live_history_task_size_is_bounded(spark, wide_market):
    history = quotes.stitched_history(spark, wide_market)
    assert max_bars_per_task(history) <= 2 * TASK_ROWS
    assert_same_rows(history, run_sql(wide_market, quotes_sql.STITCHED_HISTORY))


def test_price_table_write_tasks_do_not_buffer_rows_for_sorting(spark, wide_market):
    store = Store(spark, wide_market)
    bars = read_daily_bars(spark, wide_market)

    def create_and_rewrite():
        table = store.price_table()
        table.replace_partitions(
            bars.filter("symbol = 'S1'"), grouped=table.read().filter("symbol <> 'S1'")
        )

    write_stages = [
        stage
        for stage in collect_stage_metrics(spark, create_and_rewrite)
        if stage.outputRecords()
    ]
    assert [
        (stage.outputRecords(), stage.peakExecutionMemory()) for stage in write_stages
    ] == [(6000, 0)] * 2
    assert_same_rows(store.bars(), bars)
