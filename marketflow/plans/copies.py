"""Deduplication of redelivered rows."""

from pyspark.sql import DataFrame


def drop_duplicate_rows(df: DataFrame) -> DataFrame:
    """Drop whole-row duplicates, with partial aggregation before the shuffle.

    Grouping by the whole row keeps this a hash aggregate, whereas ``dropDuplicates`` on the position
    would sort. Double columns are excluded from the grouping, which would normalize -0.0 to 0.0.
    """
    double_columns = [name for name, dtype in df.dtypes if dtype == "double"]
    return df.dropDuplicates(
        [name for name in df.columns if name not in double_columns]
    )
