"""Networks to block: address ranges that raise a large share of all alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alertscope.functions.addresses import address_digits, network_text

#: Lengths of the networks in bits, longest first, by version of the address.
LENGTHS = {4: (32, 24, 16, 8), 6: (128, 64, 48, 32)}


def attacking_networks(alerts: DataFrame, share: float = 0.01) -> DataFrame:
    """Networks with at least `share` of all alerts that no longer network on the list accounts for.

    Columns: network, alerts (all inside it), own_alerts (those outside longer
    networks on the list). Alerts without a valid address don't count.

    Alerts are counted per address once. From there on, each length adds up
    the counts of the one before. The networks found so far travel along; at
    most 1 / `share` of them per length can lie inside a row.
    """
    spelled = alerts.groupBy("ip").agg(F.count(F.lit(1)).alias("alerts"))
    found = "array<struct<digits: string, bits: int, alerts: bigint, own_alerts: bigint>>"
    rows = (
        spelled.select(address_digits("ip").alias("digits"), "alerts").where("digits is not null")
        .groupBy("digits").agg(F.sum("alerts").alias("alerts"))
    )
    total = rows.agg((F.sum("alerts") * F.lit(share)).alias("enough"))
    rows = rows.select(
        F.when(F.length("digits") == 8, 4).otherwise(6).alias("version"), "digits", "alerts",
        F.col("alerts").alias("own"), F.array().cast(found).alias("found"),
    ).join(F.broadcast(total))
    for level in range(4):
        bits = F.when(F.col("version") == 4, LENGTHS[4][level]).otherwise(LENGTHS[6][level])
        rows = rows.groupBy("version", "enough", F.expr("digits").substr(F.lit(1), (bits / 4).cast("int")).alias("digits")).agg(
            F.sum("alerts").alias("alerts"), F.sum("own").alias("own"), F.flatten(F.collect_list("found")).alias("found")
        )
        heavy = F.col("own") >= F.col("enough")
        this = F.array(F.struct("digits", bits.alias("bits"), "alerts", F.col("own").alias("own_alerts")))
        rows = rows.withColumns({"found": F.when(heavy, F.concat("found", this)).otherwise(F.col("found")), "own": F.when(heavy, 0).otherwise(F.col("own"))})
    networks = rows.select("version", F.explode("found").alias("network")).select("version", "network.*")
    return networks.select(network_text("digits", F.col("bits").cast("string"), "version").alias("network"), "alerts", "own_alerts")
