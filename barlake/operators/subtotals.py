"""Report aggregation levels: month, exchange and grand total."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SUBTOTAL_LABEL = "all"


def expand_subtotal_levels(df: DataFrame, month_col: str) -> DataFrame:
    """Explode each row into one row per aggregation ``level``: month, exchange and grand total.

    ``exchange`` and ``month_col`` are set to ``all`` at levels that roll them up. ``own_exchange``
    preserves the original exchange for distinct counts.
    """
    level = F.col("level")
    exploded_df = df.withColumn(
        "level", F.explode(F.lit(["month", "exchange", SUBTOTAL_LABEL]))
    )
    return exploded_df.withColumns(
        {
            "own_exchange": F.col("exchange"),
            "exchange": F.when(level == SUBTOTAL_LABEL, SUBTOTAL_LABEL).otherwise(
                F.col("exchange")
            ),
            month_col: F.when(level == "month", F.col(month_col)).otherwise(
                SUBTOTAL_LABEL
            ),
        }
    )
