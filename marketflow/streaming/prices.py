"""Streaming upserts of vendor downloads into the price table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from marketflow.operators import prices
from marketflow.plans.prices import clean_price_table, merge_quotes
from marketflow.session import materialize
from marketflow.sources.landing import Source
from marketflow.sources.store import Store
from marketflow.streaming.runner import Intake, foreach_batch_sink, run_stream


def stream_price_upserts(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    intake: Intake = Intake(),
) -> DataFrame:
    """Upsert a stream of downloads into the price table and return that table.

    The state store holds the latest quote for each bar, so a late-arriving older download cannot overwrite a newer one.
    No watermark is set, because downloads may be days late. Invalid quotes are appended to ``rejected_quote_log``.
    A retried batch compares its quotes with the current table contents, so no quotes are lost.
    """
    store = Store(spark, source, output)
    clean_price_table(store)

    def explode_and_validate(frames: DataFrame) -> DataFrame:
        return prices.validate_quotes(
            prices.explode_quotes(frames), store.read("watchlist")
        )

    def build_upsert_sink(frames: DataFrame) -> DataStreamWriter:
        def upsert_batch(latest_quotes: DataFrame, batch: int) -> None:
            merge_quotes(store, materialize(latest_quotes))

        return foreach_batch_sink(
            prices.get_latest_quotes(
                prices.get_valid_quotes(explode_and_validate(frames))
            ),
            upsert_batch,
            "update",
        )

    def build_reject_sink(frames: DataFrame) -> DataStreamWriter:
        rejected = prices.get_rejected_quotes(
            explode_and_validate(frames)
        ).dropDuplicates(["frame_id", "slot"])
        return rejected.writeStream.format("parquet").option(
            "path", f"{store.root}/rejected_quote_log"
        )

    run_stream(
        store,
        ["quote_frames"],
        intake,
        {"price_upserts": build_upsert_sink, "price_rejects": build_reject_sink},
    )
    return store.bars()
