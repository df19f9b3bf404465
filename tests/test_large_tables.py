"""A small change to a large table shuffles only rows close to the changed date range."""

import pytest

from marketflow.plans import training
from marketflow.sources import tables
from marketflow.sources.store import Store
from tests.support import assert_same_rows, day, write_landing

BARS = [
    (f"S{symbol}", day(n), 1.0, 1.0, 1.0, 10.0 + n % 7, 1)
    for symbol in range(50)
    for n in range(90)
]


@pytest.fixture
def shuffled_rows(spark, monkeypatch):
    """Treat every file as large and return a function that counts the rows shuffled by an action."""
    monkeypatch.setattr(tables, "LEAST_FILE_ROWS", 1)
    sc = spark.sparkContext

    def count_shuffled_rows(action) -> int:
        tracker = sc.statusTracker()
        previous_job_ids = set(tracker.getJobIdsForGroup())
        action()
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        job_ids = set(tracker.getJobIdsForGroup()) - previous_job_ids
        stage_ids = {
            stage_id
            for job_id in job_ids
            for stage_id in tracker.getJobInfo(job_id).stageIds
        }
        # Long-running sessions evict skipped stages immediately. They wrote no shuffle data, so ignore them.
        executed_ids = [
            stage_id
            for stage_id in stage_ids
            if (info := tracker.getStageInfo(stage_id)) and info.numCompletedTasks
        ]
        return sum(
            sc._jsc.sc().statusStore().lastStageAttempt(stage_id).shuffleWriteRecords()
            for stage_id in executed_ids
        )

    return count_shuffled_rows


def test_refresh_does_not_shuffle_rows_before_change_date(
    spark, frame, tmp_path, settings, shuffled_rows
):
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    table = Store(spark, write_landing(tmp_path, stock_prices=BARS)).price_table()
    changed_from = {"S1": day(20), "S2": day(85)}
    new_rows = [("S1", day(21), 2.0, 2.0, 2.0, 2.0, 2)]
    change_dates = spark.createDataFrame(
        list(changed_from.items()), "symbol string, changed_from date"
    )
    affected_df = frame("stock_prices", new_rows).join(change_dates, "symbol")
    shuffled_count = shuffled_rows(
        lambda: training._replace_affected_rows(
            table, table.partitions(), affected_df, change_dates
        )
    )
    assert 0 < shuffled_count < len(BARS) / 10
    assert_same_rows(
        table.read(),
        [bar for bar in BARS if bar[1] < changed_from.get(bar[0], day(90))] + new_rows,
    )
