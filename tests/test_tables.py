"""File formats, the landing folder and the store's tables."""

from datetime import date
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql.functions import raise_error, spark_partition_id

from marketflow.operators.prices import unpivot_quotes
from marketflow.plans.storage import compact_store
from marketflow.schemas import BAR_KEY
from marketflow.session import CHECKPOINT_SETTING, new_scratch_path, get_shared_dir
from marketflow.sources.database import read_database_table
from marketflow.sources.files import FORMAT_OPTIONS, write_files
from marketflow.sources.landing import read_bar_files, read_table
from marketflow.sources.scratch import Scratch
from marketflow.sources.store import PERIOD_SETTING, Store
from tests.support import (
    assert_same_rows,
    list_data_files,
    day,
    utc_timestamp,
    write_landing,
)


def make_bar(symbol: str, day_offset: int, close: float) -> tuple:
    return (symbol, day(day_offset), close, close, close, close, 1)


@pytest.fixture
def table(spark, frame, store_folder):
    price_table = Store(spark, [], store_folder).price_table(create=False)
    price_table.overwrite(
        frame(
            "stock_prices",
            [make_bar("A", 0, 10.0), make_bar("A", 40, 11.0), make_bar("B", 40, 20.0)],
        )
    )
    return price_table


@pytest.mark.parametrize("file_format", FORMAT_OPTIONS)
def test_edge_case_symbols_and_values_round_trip(spark, frame, tmp_path, file_format):
    symbols = [
        "",
        " a ",
        '""',
        'a"',
        '"a',
        'a\\"',
        "a\r\nb",
        "symbol",
        *' "\\,\n\r\t#\0',
        "\N{BYTE ORDER MARK}",
    ]
    rows = [
        (symbol, day(0), 0.1 + 0.2, 1e-300, None, 1.7e308, -(2**63))
        for symbol in symbols
    ]
    rows.append(("OLD", date(1500, 3, 1), None, None, None, None, None))
    write_files(frame("stock_prices", rows), str(tmp_path / "bars"), file_format)
    assert_same_rows(read_bar_files(spark, str(tmp_path / "bars"), file_format), rows)


def test_csv_without_multiline_values_is_splittable(spark, frame, tmp_path, settings):
    settings({"spark.sql.files.maxPartitionBytes": 500})
    rows = [
        make_bar(symbol, day_offset, 1.0)
        for symbol in ["", " a ", '"a', "symbol", *' "\\,\t#\0']
        for day_offset in range(9)
    ]
    write_files(frame("stock_prices", rows).coalesce(1), str(tmp_path / "bars"), "csv")
    bars = read_bar_files(spark, str(tmp_path / "bars"), "csv")
    assert bars.select(spark_partition_id()).distinct().count() > 3
    assert_same_rows(bars, rows)


def test_csv_reader_accepts_crlf_but_rejects_reordered_columns(spark, tmp_path):
    for file_name, price_columns in {
        "sound": "open,high,low,close",
        "swapped": "close,high,low,open",
    }.items():
        (tmp_path / file_name).write_bytes(
            f"symbol,date,{price_columns},volume\r\nA,2024-01-01,1,2,3,4,5\r\n".encode()
        )
    assert_same_rows(
        read_bar_files(spark, str(tmp_path / "sound"), "csv"),
        [("A", day(0), 1.0, 2.0, 3.0, 4.0, 5)],
    )
    with pytest.raises(Exception, match="swapped"):
        read_bar_files(spark, str(tmp_path / "swapped"), "csv").collect()


def test_read_table_detects_format_and_allows_only_optional_tables_to_be_missing(
    spark, frame, tmp_path
):
    write_files(
        frame("watchlist", [("A", 1, "A, Ltd")]), str(tmp_path / "watchlist.csv"), "csv"
    )
    assert_same_rows(
        read_table(spark, str(tmp_path), "watchlist"), [("A", 1, "A, Ltd")]
    )
    assert read_table(spark, str(tmp_path), "minute_bars").isEmpty()
    with pytest.raises(FileNotFoundError, match="stock_prices"):
        read_table(spark, str(tmp_path), "stock_prices")
    with pytest.raises(FileNotFoundError, match="mistyped"):
        read_table(spark, str(tmp_path / "mistyped"), "minute_bars")


def test_wide_download_unpivots_to_one_row_per_ticker(spark):
    fields = ["Open", "High", "Low", "Close", "Volume"]
    columns = [
        "Date",
        *[f"{ticker}_{field}" for field in fields for ticker in ("M&M.NS", "A_B.NS")],
    ]
    wide_df = spark.createDataFrame(
        [("2024-01-01", 1, 6, 2, 7, 3, 8, 4, 9, "5", "n/a")], columns
    )
    expected = [
        (7, 1, day(0), "M&M.NS", 1.0, 2.0, 3.0, 4.0, 5.0),
        (7, 2, day(0), "A_B.NS", 6.0, 7.0, 8.0, 9.0, None),
    ]
    assert_same_rows(unpivot_quotes(wide_df, frame_id=7), expected)


def test_jdbc_read_is_range_partitioned_and_treats_timestamps_as_utc(spark):
    stored_df = spark.sql(
        "SELECT 3 id, 'A' symbol, 't' title, TIMESTAMP_NTZ '2024-03-10 02:30:00.5' published_date, 's' source, 'u' url,"
        " 0.5 sentiment_score"
    )
    mock_spark = mock.Mock(
        **{"read.load.side_effect": [spark.sql("SELECT 3, 90"), stored_df]}
    )
    articles = read_database_table(
        mock_spark, "jdbc:made-up", "news_articles", connections=4
    )
    assert_same_rows(
        articles, [(3, "A", "t", utc_timestamp("2024-03-10 02:30:00.5"), "s", "u", 0.5)]
    )
    partition_options = {
        "partitionColumn": "id",
        "lowerBound": 3,
        "upperBound": 90,
        "numPartitions": 4,
    }
    assert partition_options.items() <= mock_spark.read.load.call_args.kwargs.items()


UPDATES = [make_bar("A", 40, 12.0), make_bar("A", 70, 13.0)]
EXPECTED_AFTER_UPSERT = [make_bar("A", 0, 10.0), *UPDATES, make_bar("B", 40, 20.0)]


def test_upsert_rewrites_only_affected_partitions_and_is_visible_to_any_reader(
    spark, frame, table, store_folder
):
    january_files = list_data_files(store_folder, "stock_prices/month=202401")
    table.upsert(frame("stock_prices", UPDATES), BAR_KEY)
    assert_same_rows(table.read(), EXPECTED_AFTER_UPSERT)
    assert_same_rows(
        spark.read.parquet(f"{store_folder}/stock_prices").drop("month"),
        EXPECTED_AFTER_UPSERT,
    )
    assert list_data_files(store_folder, "stock_prices/month=202401") == january_files


@pytest.mark.parametrize(
    ("whole", "moved"), [(True, 0), (False, 0), (False, 1), (False, 2)]
)
def test_next_writer_completes_interrupted_commit(
    spark, frame, table, store_folder, stop_before, whole, moved
):
    with stop_before("stock_prices", moved=moved):
        if whole:
            table.overwrite(frame("stock_prices", EXPECTED_AFTER_UPSERT))
        table.upsert(frame("stock_prices", UPDATES), BAR_KEY)
    with pytest.raises(OSError, match="being replaced"):
        read_table(spark, store_folder, "stock_prices")
    assert_same_rows(
        Store(spark, [], store_folder).price_table().read(), EXPECTED_AFTER_UPSERT
    )


def test_table_keeps_original_partition_granularity(
    spark, frame, table, store_folder, tmp_path, settings
):
    settings({PERIOD_SETTING: "day"})
    assert Store(spark, [], store_folder).price_table().partitions() == [202401, 202402]
    assert Store(
        spark, store_folder, str(tmp_path / "daily")
    ).price_table().partitions() == [20240101, 20240210]


def test_partition_can_be_emptied(frame, table):
    table.replace_partitions(frame("stock_prices", []), [202402])
    assert_same_rows(table.read(), [make_bar("A", 0, 10.0)])


def test_failed_write_leaves_table_intact(frame, table):
    original_rows = table.read().toArrow()
    with pytest.raises(Exception, match="disk on fire"):
        table.replace_partitions(
            table.read().filter(raise_error("disk on fire").isNull()), [202402]
        )
    assert_same_rows(table.read(), original_rows)
    table.append(frame("stock_prices", [make_bar("C", 40, 1.0)]))
    assert table.read().count() == 4


def test_compaction_preserves_rows_and_reports_obsolete_dirs_without_deleting(
    spark, frame, tmp_path, store_folder
):
    rows = [
        (article_id, "A", "t", utc_timestamp("2024-01-01"), "s", f"u{article_id}", 0.5)
        for article_id in range(3)
    ]
    source = write_landing(tmp_path / "in", news_articles=rows[:1])
    article_table = Store(spark, source, store_folder).article_table()
    for batch in (rows[1:2], [], rows[2:]):
        article_table.append(frame("news_articles", batch))
    obsolete_dirs = [
        Path(row.folder) for row in compact_store(spark, source, store_folder).collect()
    ]
    assert sum(len(list(path.rglob("part-*"))) for path in obsolete_dirs) == 3
    assert_same_rows(article_table.read(), rows)
    assert len(list_data_files(store_folder, "news_articles")) == 1


def test_scratch_tables_are_deleted_on_context_exit(spark):
    with Scratch(spark) as scratch:
        df = scratch.table(spark.range(5))
        files = [Path(uri.removeprefix("file://")) for uri in df.inputFiles()]
        assert df.count() == 5 and all(path.exists() for path in files)
    assert not any(path.exists() for path in files)


def test_scratch_space_and_checkpoints_use_configured_dir():
    mock_spark = mock.Mock(**{"conf.get.return_value": "hdfs:///shared"})
    mock_spark.sparkContext.getCheckpointDir.return_value = None
    assert new_scratch_path(mock_spark).startswith("hdfs:///shared/")
    mock_spark.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


def test_cluster_without_shared_dir_raises():
    mock_spark = mock.Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    mock_spark.sparkContext.master = "local-cluster[2,1,1024]"
    with pytest.raises(ValueError, match=CHECKPOINT_SETTING):
        get_shared_dir(mock_spark)
