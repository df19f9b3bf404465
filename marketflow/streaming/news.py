"""Streaming jobs that ingest and score news headlines and update daily sentiment."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from marketflow.models.headlines import HeadlineScorer, rescored
from marketflow.operators import feeds
from marketflow.operators.sentiment import aggregate_daily_sentiment
from marketflow.plans.sentiment import supplied_scorer
from marketflow.schemas import BAR_KEY, DATE, DOUBLE, INSTANT, LONG, STRING, struct_of
from marketflow.sources.landing import Source
from marketflow.sources.store import Store
from marketflow.streaming.changes import BatchTable
from marketflow.streaming.runner import Intake, foreach_batch_sink, run_stream

# In this table, ``id`` is a sequence number within the batch.
_ARRIVALS_SCHEMA = struct_of(
    id=LONG,
    url=STRING,
    feed_id=LONG,
    symbol=STRING,
    title=STRING,
    published_date=INSTANT,
    source=STRING,
    sentiment_score=DOUBLE,
)
_DAILY_SENTIMENT_SCHEMA = struct_of(
    symbol=STRING, date=DATE, articles=LONG, scores=LONG, daily_sentiment=DOUBLE
)


def stream_news_ingest(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    intake: Intake = Intake(),
    scorer: HeadlineScorer | None = None,
) -> DataFrame:
    """Parse a stream of feeds, score the new articles, append them to the article table and return them.

    URLs are deduplicated against the article table, since a watermark would evict old ones. Each article's feed is
    recorded in ``article_arrivals``, and every entry with its status in ``feed_entry_log``. Articles are deduplicated
    and assigned IDs at append time, so a load that runs while the stream is stopped creates no duplicates.
    """
    store = Store(spark, source, output)
    scorer = scorer or supplied_scorer(spark, source)
    articles = store.article_table()
    arrivals = BatchTable(store, "article_arrivals", _ARRIVALS_SCHEMA)

    def process_batch(documents: DataFrame, batch: int) -> None:
        batch_range = range(batch, batch + 1)
        existing_articles = articles.read()
        if arrivals.has_batch(batch):
            new_articles = feeds.not_stored(
                arrivals.read(batch_range), existing_articles
            )
        else:
            entries = feeds.parse_entries(documents)
            entry_log = BatchTable(store, "feed_entry_log", entries.schema)
            entry_log.write(entries, batch)
            arrivals.write(
                rescored(
                    feeds.new_articles(
                        entry_log.read(batch_range), existing_articles, last_id=0
                    ),
                    scorer,
                ),
                batch,
            )
            new_articles = arrivals.read(batch_range)
        articles.append(
            new_articles.withColumn(
                "id", col("id") + feeds.last_article_id(existing_articles)
            )
        )

    run_stream(
        store,
        ["news_feeds"],
        intake,
        {"news_ingest": lambda documents: foreach_batch_sink(documents, process_batch)},
    )
    return arrivals.read().drop("id")


def stream_daily_sentiment(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    intake: Intake = Intake(),
) -> DataFrame:
    """Consume a stream of scored articles and return the mean score per symbol and day.

    Each batch writes its updated days to ``daily_sentiment_changes``. No watermark is set, so late articles
    always update their day; the state holds three numbers per symbol and day.
    """
    store = Store(spark, source, output)
    changes = BatchTable(store, "daily_sentiment_changes", _DAILY_SENTIMENT_SCHEMA)
    sinks = {
        "daily_sentiment": lambda articles: foreach_batch_sink(
            aggregate_daily_sentiment(articles), changes.write, "update"
        )
    }
    run_stream(store, ["news_articles"], intake, sinks)
    return changes.current(BAR_KEY)
