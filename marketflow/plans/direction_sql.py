"""DuckDB reference queries for the plans in :mod:`marketflow.plans.direction` that do not need a trained tree model."""

from marketflow.plans.training_sql import TRAINING_TABLE
from marketflow.schemas import MODEL_FEATURES

_WITH_LABELS = f"""
SELECT *, lead(date) OVER w AS next_date, lead(close) OVER w AS next_close, (next_close > close)::INT AS target
FROM ({TRAINING_TABLE}) WINDOW w AS (PARTITION BY symbol ORDER BY date)
"""

NEXT_DAY_LABELS = (
    f"SELECT symbol, date, close, next_date, next_close, target FROM ({_WITH_LABELS})"
)

_WITH_SPLITS = f"""
SELECT symbol, date, row_no, CASE WHEN row_no <= cut THEN 'train' ELSE 'validation' END AS position_split,
       CASE WHEN so_far <= cut THEN 'train' ELSE 'validation' END AS date_split, target
FROM (SELECT *, row_number() OVER (ORDER BY symbol, date) AS row_no, count(*) OVER (ORDER BY date) AS so_far,
             floor(0.8 * count(*) OVER ()) AS cut
      FROM ({_WITH_LABELS}) WHERE target IS NOT NULL)
"""

HOLDOUT_SPLIT = f"SELECT * EXCLUDE (target) FROM ({_WITH_SPLITS})"

BASELINE_ACCURACY = " UNION ALL ".join(f"""
    SELECT '{split_by}' AS split_by, train_rows, validation_rows, (2 * train_rises > train_rows)::INT AS prediction,
           CASE WHEN prediction = 1 THEN rises ELSE validation_rows - rises END AS correct,
           correct / nullif(validation_rows, 0) AS accuracy
    FROM (SELECT count(*) FILTER (trains) AS train_rows, count(*) FILTER (NOT trains) AS validation_rows,
                 count(*) FILTER (trains AND target = 1) AS train_rises,
                 count(*) FILTER (NOT trains AND target = 1) AS rises
          FROM (SELECT target, {split_by}_split = 'train' AS trains FROM ({_WITH_SPLITS})))
    """ for split_by in ("position", "date"))

SCALER_STATS = (
    f"WITH labelled AS (SELECT * FROM ({_WITH_LABELS}) WHERE target IS NOT NULL)"
    + " UNION ALL ".join(f"""
    SELECT '{name}' AS feature, {ordinal} AS ordinal, count(*) AS row_count, coalesce(avg({name}), 0) AS mean,
           CASE WHEN stddev_pop({name}) >= 1e-12 THEN stddev_pop({name}) ELSE 1 END AS scale
    FROM labelled
    """ for ordinal, name in enumerate(MODEL_FEATURES, start=1))
)

FEATURE_VECTORS = f"""
SELECT symbol, date, list((value - mean) / scale ORDER BY ordinal) AS features, target
FROM (SELECT symbol, date, target, unnest({MODEL_FEATURES}) AS feature, unnest([{", ".join(MODEL_FEATURES)}]) AS value
      FROM ({_WITH_LABELS}))
JOIN ({SCALER_STATS}) USING (feature)
GROUP BY symbol, date, target
"""
