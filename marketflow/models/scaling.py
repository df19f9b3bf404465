"""Scalers that are fitted and saved with a model. Each holds a few statistics, which are applied as literals."""

from collections.abc import Iterable
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    stddev_pop,
    transform,
    try_divide,
    zeroifnull,
)

from marketflow.functions.numbers import as_column, finite, finite_or_zero
from marketflow.schemas import DOUBLE, INT, LONG, MODEL_FEATURES, STRING, struct_of
from marketflow.sources.files import read_files, create_small_dataframe

_SCALER_SCHEMA = struct_of(
    feature=STRING, ordinal=INT, row_count=LONG, mean=DOUBLE, scale=DOUBLE
)
_RANGE_SCHEMA = struct_of(minimum=DOUBLE, maximum=DOUBLE)

# A standard deviation below this is floating-point noise on a constant feature.
_MIN_STDDEV = 1e-12


def _finite_array(values: Iterable[Column]) -> Column:
    return transform(array(*values), finite_or_zero)


@dataclass(frozen=True)
class FeatureScaler:
    """Standardizes the model features with the population standard deviation. MLlib's scaler uses the sample one."""

    row_count: int
    means: tuple[float, ...]
    scales: tuple[float, ...]

    @classmethod
    def fit(cls, df: DataFrame) -> "FeatureScaler":
        """Compute all feature statistics in one pass, ignoring non-finite values. A constant feature gets scale 1."""
        values = list(map(finite, MODEL_FEATURES))
        means, stddevs = (
            _finite_array(map(agg_fn, values)) for agg_fn in (avg, stddev_pop)
        )
        row_count, means, stddevs = df.agg(count("*"), means, stddevs).first()
        return cls(
            row_count,
            tuple(means),
            tuple(value if value >= _MIN_STDDEV else 1.0 for value in stddevs),
        )

    def standardized(self) -> Column:
        """Return the standardized features as an array. Values that overflow become 0, since MLlib rejects them."""
        stats = zip(MODEL_FEATURES, self.means, self.scales, strict=True)
        return _finite_array((col(name) - mean) / scale for name, mean, scale in stats)

    def table(self, spark: SparkSession) -> DataFrame:
        """Return the statistics as a DataFrame with one row per feature."""
        stats = enumerate(
            zip(MODEL_FEATURES, self.means, self.scales, strict=True), start=1
        )
        rows = [
            (name, ordinal, self.row_count, mean, scale)
            for ordinal, (name, mean, scale) in stats
        ]
        return create_small_dataframe(spark, rows, _SCALER_SCHEMA)

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the statistics into a model's folder."""
        self.table(spark).write.parquet(f"{folder}/scaler")

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "FeatureScaler":
        """Read the statistics from a model's folder."""
        rows = read_files(
            spark, f"{folder}/scaler", _SCALER_SCHEMA, "parquet"
        ).collect()
        features, _, counts, means, scales = zip(
            *sorted(rows, key=lambda row: row.ordinal)
        )
        if list(features) != MODEL_FEATURES:
            raise ValueError(f"{folder} was fitted on other features: {features}")
        return cls(counts[0], means, scales)


@dataclass(frozen=True)
class CloseRange:
    """Min-max scaler that maps closing prices to [0, 1] and back. Prices outside the training range are not clipped."""

    minimum: float
    maximum: float

    @classmethod
    def fit(cls, df: DataFrame) -> "CloseRange":
        """Compute the minimum and maximum ``close`` across all symbols."""
        return cls(
            *df.agg(zeroifnull(F.min("close")), zeroifnull(F.max("close"))).first()
        )

    @property
    def span(self) -> float:
        """The width of the range, or 1 if the width is zero."""
        return self.maximum - self.minimum or 1.0

    def scale(self, close: Column | str) -> Column:
        """Min-max scale a price."""
        return (as_column(close) - self.minimum) / self.span

    def scale_all(self, closes: Column | str) -> Column:
        """Min-max scale each price in an array."""
        return transform(closes, lambda close: self.scale(close))

    def restore(self, scaled: Column | str) -> Column:
        """Convert a scaled value back to a price."""
        return as_column(scaled) * self.span + self.minimum

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the range into a model's folder."""
        create_small_dataframe(spark, [astuple(self)], _RANGE_SCHEMA).write.parquet(
            f"{folder}/range"
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "CloseRange":
        """Read the range from a model's folder."""
        return cls(
            *read_files(spark, f"{folder}/range", _RANGE_SCHEMA, "parquet").first()
        )


def compute_symbol_ranges(df: DataFrame) -> DataFrame:
    """Compute the ``minimum`` and ``maximum`` close per symbol."""
    return df.groupBy("symbol").agg(
        F.min("close").alias("minimum"), F.max("close").alias("maximum")
    )


def with_symbol_scale(df: DataFrame, ranges: DataFrame) -> DataFrame:
    """Add ``symbol_scaled``, the close min-max scaled by its symbol's range, or 0 if that range has zero width."""
    scaled_close = try_divide(
        col("close") - col("minimum"), col("maximum") - col("minimum")
    )
    return df.join(ranges, "symbol").select(
        *df.columns, zeroifnull(scaled_close).alias("symbol_scaled")
    )
