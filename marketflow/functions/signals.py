"""Convert class probabilities to sentiment scores and trading signals."""

from pyspark.sql import Column
from pyspark.sql.functions import greatest, when

from marketflow.functions.numbers import as_column, finite_or_zero


def signed_sentiment(label: Column | str, score: Column | str) -> Column:
    """Return ``score`` for a positive label, ``-score`` for a negative label, and 0 otherwise."""
    label, score = as_column(label), as_column(score)
    return (
        when(label == "positive", score)
        .when(label == "negative", 0.0 - score)
        .otherwise(0.0)
    )


def is_pending(score: Column | str = "sentiment_score") -> Column:
    """Check whether a headline needs scoring. A stored 0 may mean neutral or unscored, so it counts as pending."""
    return finite_or_zero(score) == 0


def predicted_class(p_up: Column | str = "p_up") -> Column:
    """Return 1 if the probability of a price increase exceeds 0.5, else 0."""
    return (as_column(p_up) > 0.5).cast("int")


def signal_columns(p_up: Column | str = "p_up") -> dict[str, Column]:
    """Build ``prediction`` (BUY or SELL, never HOLD) and ``confidence`` (the predicted class's probability)."""
    p_up, prediction = as_column(p_up), predicted_class(p_up)
    return {
        "prediction": when(prediction == 1, "BUY").when(prediction == 0, "SELL"),
        "confidence": greatest(p_up, 1 - p_up),
    }
