"""Build and incrementally refresh the training table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode, lit

from marketflow.operators import features
from marketflow.operators.lookups import split_by_key_range
from marketflow.operators.partitions import partition_by_symbol
from marketflow.plans.prices import change_log, load_prices
from marketflow.schemas import BAR_KEY, LONG, TRAINING_TABLE, struct_of
from marketflow.sources.files import create_small_dataframe
from marketflow.sources.landing import Source, read_daily_bars, read_table
from marketflow.sources.store import Store
from marketflow.sources.tables import Table

_PROGRESS_SCHEMA = struct_of(last_load=LONG)


def training_rows(
    spark: SparkSession, source: Source, *, ordered: bool = False
) -> DataFrame:
    """Compute the training table without exporting it."""
    macro_closes, articles = (
        read_table(spark, source, name) for name in ("macro_closes", "news_articles")
    )
    return features.training_table(
        read_daily_bars(spark, source), macro_closes, articles, ordered
    )


def _get_export_table(store: Store) -> Table:
    return store.table("training_csv", TRAINING_TABLE, file_format="csv")


def export_training_table(store: Store) -> DataFrame:
    """Write the training table as CSV, overwriting any previous export, then read it back."""
    _get_export_table(store).overwrite(
        training_rows(store.spark, store.source, ordered=True)
    )
    return get_or_build_training_export(store)


def get_or_build_training_export(store: Store) -> DataFrame:
    """Return the exported training table, building it first if it does not exist."""
    export = _get_export_table(store)
    if not export.exists():
        return export_training_table(store)
    # The CSV reader parses an empty symbol as null.
    return export.read().fillna("", ["symbol"])


def build_training_table(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Join indicators, macro features and daily sentiment into the training table.

    Only complete rows are kept. The table is exported to ``training_csv``, sorted by symbol and date.
    """
    return export_training_table(Store(spark, source, output))


def training_row_attrition(spark: SparkSession, source: Source) -> DataFrame:
    """Report, per symbol, how many bars are kept in the training table and why the rest are dropped."""
    return features.attrition_report(
        read_daily_bars(spark, source), read_table(spark, source, "macro_closes")
    )


def _replace_affected_rows(
    table: Table,
    partitions: list[int],
    affected_rows: DataFrame,
    start_dates: DataFrame,
) -> None:
    """Merge ``affected_rows`` into the given partitions. Rows before a symbol's earliest change bypass the join."""
    key_bounds = start_dates.select(
        "symbol", explode(array("changed_from", lit(date.max))).alias("date")
    )
    in_range, out_of_range = split_by_key_range(
        table.read(partitions), key_bounds, BAR_KEY
    )
    table.rewrite(
        partitions,
        out_of_range,
        features.replace_affected_rows(in_range, affected_rows, start_dates),
    )


def incremental_training_refresh(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    rebuild: bool = False,
) -> DataFrame:
    """Load the landed prices, then rewrite and return only the ``training_table`` rows they can affect.

    ``training_refresh_progress`` checkpoints the last price change log entry applied to the table, so the refresh is
    idempotent and also picks up loads made by other jobs. After any change, the table is exported to ``training_csv``
    for model training. Changes to news or macro data are not tracked; set ``rebuild`` to include them by running a
    full rebuild first.
    """
    store = Store(spark, source, output)
    table = store.dated_table("training_table", TRAINING_TABLE)
    price_change_log = change_log(store)
    checkpoint = store.table("training_refresh_progress", _PROGRESS_SCHEMA)
    prices = store.price_table(create=False)

    def save_checkpoint() -> None:
        checkpoint.overwrite(
            create_small_dataframe(
                spark,
                [(max(price_change_log.partitions(), default=0),)],
                _PROGRESS_SCHEMA,
            )
        )

    if rebuild := rebuild or not checkpoint.exists():
        table.overwrite(training_rows(spark, store.source))
        save_checkpoint()
    load_prices(store)

    (last_applied_load,) = checkpoint.read().first()
    pending_loads = [
        load_id
        for load_id in price_change_log.partitions()
        if load_id > last_applied_load
    ]
    start_dates = (
        price_change_log.read(pending_loads)
        .groupBy("symbol")
        .agg(F.min("date").alias("changed_from"))
    )
    start_dates = store.publish("training_refresh_starts", start_dates)
    affected_rows = features.recompute_affected_rows(
        store.bars(),
        store.read("macro_closes"),
        store.read("news_articles"),
        start_dates,
    )
    affected_rows = store.publish("training_refresh_rows", affected_rows)

    if pending_loads or rebuild:
        partitions = table.partitions_of(
            prices.read().join(start_dates, "symbol").filter("date >= changed_from")
        )
        _replace_affected_rows(table, partitions, affected_rows, start_dates)
        df = table.read()
        _get_export_table(store).overwrite(
            partition_by_symbol(df, df.count(), in_order=True).sortWithinPartitions(
                *BAR_KEY
            )
        )
        save_checkpoint()
    return affected_rows
