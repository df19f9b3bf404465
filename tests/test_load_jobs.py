"""Tests for load job output, failure recovery and idempotency."""

import csv
import json

import pyarrow.compute as pc
from pyspark.sql.functions import lit

from marketflow.plans import (
    quotes,
    storage,
    training,
)
from marketflow.schemas import TRAINING_TABLE
from marketflow.sources.store import Store
from tests.support import (
    assert_same_rows,
    list_data_files,
    day,
    records,
    write_landing,
    read_written_rows,
)


def test_table_creation_preserves_existing_tables_and_reports_duplicate_keys(
    spark, awkward_market, store_folder, tmp_path
):
    first_result = storage.create_market_tables(
        spark, awkward_market, store_folder
    ).toArrow()
    assert_same_rows(
        storage.create_market_tables(
            spark, write_landing(tmp_path / "empty"), store_folder
        ),
        first_result,
    )
    assert_same_rows(
        read_written_rows(store_folder, "key_violations"),
        [("news_articles", '{"url":"https://x.example/0"}', 2)],
    )


class AlwaysNegativeScorer:
    def classify(self, articles):
        return articles.withColumns({"label": lit("negative"), "score": lit(0.5)})


def test_training_export_is_globally_sorted_and_overwritten_on_rerun(
    spark, awkward_market, small_market, store_folder, settings
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": False})
    training.build_training_table(spark, small_market, store_folder)
    training_df = training.build_training_table(spark, awkward_market, store_folder)
    rows_per_file = []
    for path in list_data_files(store_folder, "training_csv"):
        with path.open(newline="", encoding="utf-8") as file:
            rows_per_file.append(list(csv.reader(file)))
    keys = [(row[1], row[0]) for rows in rows_per_file for row in rows[1:]]
    assert len(rows_per_file) > 1 and all(
        rows[0] == TRAINING_TABLE.names for rows in rows_per_file
    )
    assert keys == sorted(set(keys)) and len(keys) == training_df.count()


def test_history_records_are_in_date_order_with_explicit_nulls(
    spark, tmp_path, store_folder
):
    bars = [
        ("A", day(1), None, 2.0, float("nan"), 1.5, 7),
        ("A", day(0), 1.0, 1.0, 1.0, 1.0, 7),
    ]
    for _ in range(2):
        quotes.export_price_history(
            spark, write_landing(tmp_path / "in", stock_prices=bars), store_folder
        )
    files = list_data_files(store_folder, "price_history_json")
    lines = [line for path in files for line in path.read_text().splitlines()]
    assert [json.loads(line) for line in lines] == [
        {
            "symbol": "A",
            "date": "2024-01-01",
            "open": 1.0,
            "high": 1.0,
            "low": 1.0,
            "close": 1.0,
        },
        {
            "symbol": "A",
            "date": "2024-01-02",
            "open": None,
            "high": 2.0,
            "low": None,
            "close": 1.5,
        },
    ]


def test_incremental_refresh_matches_full_build_after_interruption(
    spark, awkward_market, store_folder, stop_before
):
    store = Store(spark, awkward_market, store_folder)
    table = store.dated_table("training_table", TRAINING_TABLE)
    with stop_before("training_table", write=2):
        training.incremental_training_refresh(spark, awkward_market, store_folder)
    rising_count_before = table.read().filter("symbol = 'RISING'").count()

    training.incremental_training_refresh(spark, awkward_market, store_folder)
    assert_same_rows(
        table.read(), training.training_rows(spark, [store_folder, awkward_market])
    )
    assert table.read().filter("symbol = 'RISING'").count() < rising_count_before
    assert_same_rows(training.get_or_build_training_export(store), table.read())

    files = list_data_files(store_folder, "training_table")
    assert training.incremental_training_refresh(
        spark, awkward_market, store_folder
    ).isEmpty()
    assert list_data_files(store_folder, "training_table") == files
