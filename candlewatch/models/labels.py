"""Analyst labels for weekly windows of a series, and train/test splits grouped by symbol."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from candlewatch.config import WINDOW

NUM_FOLDS = 4


def get_latest_labels(labels: DataFrame) -> DataFrame:
    """Return the latest non-null ``pumped`` label for each window. Windows with only null labels are dropped."""
    return (
        labels.filter("pumped IS NOT NULL")
        .groupBy(*WINDOW)
        .agg(expr("max_by(pumped, label_id) AS pumped"))
    )


def fold() -> Column:
    """Return a deterministic fold index below ``NUM_FOLDS``, derived from the first hex digit of the symbol's MD5."""
    return expr(f"int(int(conv(left(md5(symbol), 1), 16, 10)) div {16 // NUM_FOLDS})")


def is_held_out() -> Column:
    """Return whether the symbol is in the holdout set, the quarter of symbols excluded from training."""
    return fold() == 0
