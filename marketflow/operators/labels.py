"""Next-day labels, sequential train/validation splits and accuracy metrics."""

import math
from datetime import date
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    floor,
    inline,
    lead,
    least,
    lit,
    struct,
    try_divide,
    when,
)

from marketflow.functions.signals import predicted_class, signal_columns
from marketflow.operators.ordering import with_running_total
from marketflow.operators.series import bar_number, date_ordered_window

TRAIN, VALIDATION = "train", "validation"
TRAIN_FRACTION = Fraction(4, 5)


def with_labels(df: DataFrame) -> DataFrame:
    """Add ``bar_no``, the symbol's ``next_date`` and ``next_close``, and ``target`` (1 if the next close is higher).

    The last three are null on a symbol's last row, so labels never leak across symbols.
    """
    lead_columns = {
        f"next_{name}": lead(name).over(date_ordered_window())
        for name in ("date", "close")
    }
    target = (col("next_close") > col("close")).cast("int")
    return df.withColumns({"bar_no": bar_number(), **lead_columns}).withColumn(
        "target", target
    )


def filter_labelled(df: DataFrame) -> DataFrame:
    """Return the rows with a non-null ``target``."""
    return df.filter(col("target").isNotNull())


def _split(is_train: Column) -> Column:
    return when(is_train, TRAIN).otherwise(VALIDATION)


def assign_split(
    position: Column, total: int, train_fraction: Fraction = TRAIN_FRACTION
) -> Column:
    """Assign the first ``train_fraction`` of ``total`` positions (1-based) to ``train`` and the rest to ``validation``."""
    return _split(position <= math.floor(total * train_fraction))


def _compute_symbol_offsets(df: DataFrame) -> tuple[DataFrame, int]:
    """Return each symbol's row offset as ``before``, and the total row count. Only the per-symbol counts are sorted."""
    cumulative_counts, total = with_running_total(
        df.groupBy("symbol").count(), ["symbol"], "count", "end"
    )
    return (
        cumulative_counts.select("symbol", (col("end") - col("count")).alias("before")),
        total,
    )


def with_row_numbers(df: DataFrame) -> tuple[DataFrame, int]:
    """Add a global ``row_no`` ordered by symbol, then date, and also return the row count. Requires ``bar_no``."""
    offsets, total = _compute_symbol_offsets(df)
    return (
        df.join(offsets, "symbol")
        .withColumn("row_no", col("before") + col("bar_no"))
        .drop("before"),
        total,
    )


def position_split(df: DataFrame, train_fraction: Fraction = TRAIN_FRACTION) -> Column:
    """Return a split column based on (symbol, date) order. This holds out the last symbols, not the last dates.

    The last training row is looked up once, so applying the split needs no join.
    """
    offsets, total = _compute_symbol_offsets(df)
    train_count = math.floor(total * train_fraction)
    symbol, offset = (
        offsets.filter(col("before") < train_count)
        .agg(F.max("symbol"), F.max("before"))
        .first()
    )
    if symbol is None:
        return lit(VALIDATION)
    return _split(
        (col("symbol") < symbol)
        | ((col("symbol") == symbol) & (col("bar_no") <= train_count - offset))
    )


def last_training_date(
    df: DataFrame, train_fraction: Fraction = TRAIN_FRACTION
) -> date | None:
    """Return the latest date whose cumulative row count is at most ``train_fraction`` of the total, or None."""
    cumulative_counts, total = with_running_total(
        df.groupBy("date").count(), ["date"], "count", "end"
    )
    return (
        cumulative_counts.filter(col("end") <= math.floor(total * train_fraction))
        .agg(F.max("date"))
        .first()[0]
    )


def date_split(df: DataFrame, train_fraction: Fraction = TRAIN_FRACTION) -> Column:
    """Return a split column based on a cutoff date, so that all validation rows are later than the training rows."""
    return _split(col("date") <= lit(last_training_date(df, train_fraction)))


def side(df: DataFrame, split_name: str) -> DataFrame:
    """Return the rows whose ``split`` equals ``split_name``."""
    return df.filter(col("split") == split_name)


def _is_correct() -> Column:
    return (predicted_class() == col("target")).cast("int")


def accuracy() -> Column:
    """Aggregate the fraction of rows whose ``p_up`` correctly predicts ``target``; null if there are no predictions."""
    return avg(_is_correct()).alias("accuracy")


def daily_accuracy(predictions: DataFrame) -> DataFrame:
    """Compute the accuracy and the actual and predicted number of price increases for each date."""
    return predictions.groupBy("date").agg(
        count("*").alias("row_count"),
        F.sum("target").alias("rises"),
        F.sum(predicted_class()).alias("predicted_rises"),
        F.sum(_is_correct()).alias("correct"),
        accuracy(),
    )


def calibration(predictions: DataFrame, bin_width_pct: int = 5) -> DataFrame:
    """Compare mean confidence with observed accuracy for each predicted class and confidence bin."""
    bin_start = least(
        floor(col("confidence") * 100 / bin_width_pct) * bin_width_pct,
        lit(100 - bin_width_pct),
    )
    return (
        predictions.filter(col("p_up").isNotNull())
        .withColumns(signal_columns())
        .groupBy("prediction", bin_start.cast("int").alias("from_percent"))
        .agg(
            count("*").alias("signals"),
            avg("confidence").alias("confidence"),
            accuracy(),
        )
    )


def majority_baseline(df: DataFrame, splits: dict[str, Column]) -> DataFrame:
    """For each named split, compute the validation accuracy of always predicting the training set's majority class."""
    is_positive = col("target") == 1

    def build_metrics(name: str, is_train: Column) -> Column:
        predicts_positive = 2 * count_if(is_train & is_positive) > count_if(is_train)
        return struct(
            lit(name).alias("split_by"),
            count_if(is_train).alias("train_rows"),
            count_if(~is_train).alias("validation_rows"),
            predicts_positive.cast("int").alias("prediction"),
            when(predicts_positive, count_if(~is_train & is_positive))
            .otherwise(count_if(~is_train & ~is_positive))
            .alias("correct"),
        )

    metrics = array(
        *[build_metrics(name, split == TRAIN) for name, split in splits.items()]
    )
    per_split = df.agg(metrics.alias("tallies")).select(inline("tallies"))
    return per_split.withColumn("accuracy", try_divide("correct", "validation_rows"))
