"""Time-based train/test split that holds out the most recent dates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc

TEST_DAYS = 5


def in_test_period(df: DataFrame, date_col: str, test_days: int = TEST_DAYS) -> Column:
    """Return a predicate matching the latest ``test_days`` distinct dates in ``date_col``."""
    test_dates = df.select(date_col).distinct().orderBy(desc(date_col)).limit(test_days)
    return col(date_col).isin([day for (day,) in test_dates.collect()])
