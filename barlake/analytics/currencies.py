"""Conversion rates to an anchor currency, derived from the currency pairs in the archive."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlake.analytics.windows import filter_positive_close
from barlake.functions.columns import drop_null_rows
from barlake.schemas import ASSET_KEY
from barlake.session import materialize, new_scratch_path
from barlake.sources.tables import AppendLog

RATES_SCHEMA = "currency string, hops int, via string, rate double"


def latest_prices(file_rows: DataFrame) -> DataFrame:
    """Return each asset's latest positive close as ``price``. Ties go to the last row written."""
    by_asset = drop_null_rows(filter_positive_close(file_rows), "ts").groupBy(
        *ASSET_KEY
    )
    return by_asset.agg(F.max_by("close", F.struct("ts", "row_id")).alias("price"))


def build_currency_edges(currencies: DataFrame, prices: DataFrame) -> DataFrame:
    """Build edges in both directions, where ``worth`` is the price of one ``currency`` in ``via``.

    If several assets connect the same two currencies, the first by asset key is used.
    """

    def build_edge(currency_col: str, via_col: str, rate: Column) -> Column:
        endpoints = F.col(currency_col).alias("currency"), F.col(via_col).alias("via")
        return F.struct(*endpoints, rate.alias("worth"))

    price = F.col("price")
    edge_pair = F.array(
        build_edge("base", "quote", price), build_edge("quote", "base", 1 / price)
    )
    edges = currencies.join(prices, ASSET_KEY).select(*ASSET_KEY, F.inline(edge_pair))
    return edges.groupBy("currency", "via").agg(
        F.min_by("worth", F.struct(*ASSET_KEY)).alias("worth")
    )


def conversion_rates(edges: DataFrame, anchor: str) -> DataFrame:
    """Compute the rate of each currency reachable from the anchor, along a shortest path.

    Runs a breadth-first search with one join per hop. Each frontier is written to shared scratch
    storage, which truncates the lineage and limits recomputation after executor loss to one hop.
    """
    spark = edges.sparkSession
    edges = materialize(edges)
    rates_log = AppendLog(spark, new_scratch_path(spark, "rates"), RATES_SCHEMA)
    anchor_rate = spark.range(1, numPartitions=1).select(
        F.lit(anchor).alias("currency"),
        F.lit(0).alias("hops"),
        F.lit(1.0).alias("rate"),
    )
    previous_frontier = frontier = rates_log.append("hop0", anchor_rate)
    hops = 0
    while not frontier.isEmpty():
        hops += 1
        neighbours = edges.join(
            frontier.select(F.col("currency").alias("via"), "rate"), "via"
        )
        candidates = neighbours.groupBy("currency").agg(
            F.min("via").alias("via"),
            F.min_by(F.col("worth") * F.col("rate"), "via").alias("rate"),
        )
        # Edges are bidirectional, so any visited neighbour is in the current or previous frontier.
        unvisited = candidates.join(
            frontier.unionByName(previous_frontier), "currency", "left_anti"
        )
        previous_frontier = frontier
        frontier = rates_log.append(
            f"hop{hops}", unvisited.withColumn("hops", F.lit(hops))
        )
    return rates_log.read()
