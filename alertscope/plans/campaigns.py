"""Attack campaigns: source addresses linked through the customers they hit.

An address and a customer are linked by any alert that names both; a
campaign is a connected group of that graph, named after its smallest
customer id.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from alertscope.operators.graph import connected_components
from alertscope.sources.feeds import ALERTS_CTE_SQL


def attacker_client_campaigns(alerts: DataFrame) -> DataFrame:
    """Per linked address (unordered): its campaign and the campaign's numbers of addresses and customers."""
    edges = alerts.where(
        F.col("ip").isNotNull() & (F.col("ip") != "") & F.col("id_cliente").isNotNull()
    ).select("ip", "id_cliente")
    edges = edges.distinct()
    # All customers of an address are linked through the smallest one.
    firsts = edges.groupBy("ip").agg(F.min("id_cliente").alias("first"))
    links = edges.join(firsts, "ip").select("id_cliente", "first").distinct()
    labels = connected_components(links, "id_cliente", "first")

    def labelled(rows: DataFrame, client: str) -> DataFrame:
        return rows.join(labels, F.col(client) == F.col("node"), "left").withColumn("label", F.coalesce("label", client))

    ips = labelled(firsts, "first").select("ip", "label")
    clients = labelled(edges.select("id_cliente").distinct(), "id_cliente")
    sizes = ips.groupBy("label").agg(F.count(F.lit(1)).alias("campaign_ips")).join(
        clients.groupBy("label").agg(F.count(F.lit(1)).alias("campaign_clients")), "label"
    )
    return ips.join(sizes, "label").select("ip", F.col("label").alias("campaign"), "campaign_ips", "campaign_clients")


def campaign_summary(alerts: DataFrame) -> DataFrame:
    """One row per campaign: its size, the alerts raised by its addresses, their families and period.

    Columns: campaign (smallest customer id), campaign_ips, campaign_clients,
    alerts (alerts whose address belongs to the campaign), families (sorted),
    first_seen and last_seen (earliest and latest non-NULL instant).
    """
    members = attacker_client_campaigns(alerts).select("ip", "campaign", "campaign_ips", "campaign_clients")
    per_ip = (
        alerts.where(F.col("ip").isNotNull() & (F.col("ip") != ""))
        .groupBy("ip")
        .agg(
            F.count(F.lit(1)).alias("alerts"),
            F.array_sort(F.collect_set("familia")).alias("families"),
            F.min("ts").alias("first_seen"),
            F.max("ts").alias("last_seen"),
        )
    )
    return (
        members.join(per_ip, "ip")
        .groupBy("campaign", "campaign_ips", "campaign_clients")
        .agg(
            F.sum("alerts").cast("bigint").alias("alerts"),
            # Distinct sorted family lists: at most 31 per campaign, however many addresses it has.
            F.array_sort(F.array_distinct(F.flatten(F.collect_set("families")))).alias("families"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
        .orderBy(F.desc("alerts"), "campaign")
    )


#: Bits of an address's sketch: each says whether an odd number of its customers fall on it.
BITS = 1024


def similar_candidates(links: DataFrame, similarity: float, min_customers: int) -> DataFrame:
    """Pairs of addresses that may attack nearly the same customers: all that do, and few others.

    `links` has one row per ip and id_cliente. Columns: ip_a, ip_b (the smaller
    text first), size_a, size_b (their numbers of customers).

    Customers are ranked from the least to the most attacked. Two similar
    addresses must share several of their first few customers, few enough that
    the rest alone couldn't make them similar. Only addresses that share up to
    three of these at once meet, so customers that many addresses attack bring
    few together. Sketches, which never differ more than the sets, then rule
    out most of those that aren't similar.
    """
    attackers = links.groupBy("id_cliente").agg(F.count(F.lit(1)).alias("attackers"))
    rarest_first = Window.partitionBy("ip").orderBy("attackers", "id_cliente")
    ranked = links.select("ip", "id_cliente").join(attackers, "id_cliente").withColumn("rank", F.row_number().over(rarest_first))
    ranked = ranked.withColumn("size", F.count(F.lit(1)).over(Window.partitionBy("ip")))

    # The small allowance keeps rounding from losing a pair at the limit.
    least = lambda number: F.ceil(number - 1e-6)
    most = min(3, max(1, math.ceil(similarity * min_customers - 1e-6)))

    def together(size: Column) -> Column:
        """How many shared customers two addresses meet by, given the larger one's size. Large ones would have too many choices of several."""
        return F.when(size <= 20, most).when(size <= 200, min(2, most)).otherwise(1)

    # The other address may be the larger one.
    numbers = F.sequence(together(F.floor(F.col("size") / similarity + 1e-6)), together(F.col("size")))
    leading = ranked.withColumn("together", F.explode(numbers)).where(F.col("rank") <= F.col("size") - least(similarity * F.col("size")) + F.col("together"))
    key = ["ip", "size", "together"]
    choices = leading.groupBy(*key).agg(F.array_sort(F.collect_list(F.struct("rank", "id_cliente"))).alias("rest"))
    choices = choices.select(*key, F.array().cast("array<bigint>").alias("chosen"), F.lit(0).alias("rank"), "rest")
    for number in range(1, most + 1):
        left = lambda i: F.when(F.col("together") > number, F.slice("rest", i + 2, F.size("rest"))).otherwise(F.slice("rest", 1, 0))
        longer = F.transform("rest", lambda c, i: F.struct(F.concat("chosen", F.array(c["id_cliente"])).alias("chosen"), c["rank"].alias("rank"), left(i).alias("rest")))
        itself = F.array(F.struct("chosen", "rank", "rest"))
        choices = choices.select(*key, F.explode(F.when(F.col("together") >= number, longer).otherwise(itself)).alias("c")).select(*key, "c.*")

    side = lambda s: choices.select(F.xxhash64("chosen").alias("met_by"), "together", *(F.col(c).alias(f"{c}_{s}") for c in ("ip", "size", "rank")))
    needed = least((F.col("size_a") + F.col("size_b")) * (similarity / (1 + similarity)))
    # What both can share if these are the first customers they have in common.
    possible = F.col("together") + F.least(F.col("size_a") - F.col("rank_a"), F.col("size_b") - F.col("rank_b"))
    met = side("a").join(side("b"), ["met_by", "together"]).where((F.col("ip_a") < F.col("ip_b")) & (possible >= needed))
    pairs = met.select("ip_a", "ip_b", "size_a", "size_b").distinct()

    place = F.pmod(F.xxhash64("id_cliente"), F.lit(BITS))
    bit = F.expr(f"shiftleft(1L, cast(pmod(xxhash64(id_cliente), {BITS}) % 64 as int))")
    words = [F.bit_xor(F.when(F.floor(place / 64) == word, bit).otherwise(F.lit(0).cast("bigint"))) for word in range(BITS // 64)]
    sketches = links.groupBy("ip").agg(F.array(*words).alias("sketch"))
    sketched = lambda s: sketches.select(F.col("ip").alias(f"ip_{s}"), F.col("sketch").alias(f"sketch_{s}"))
    apart = sum(F.bit_count(F.col("sketch_a")[word].bitwiseXOR(F.col("sketch_b")[word])) for word in range(BITS // 64))
    pairs = pairs.join(sketched("a"), "ip_a").join(sketched("b"), "ip_b").where(apart <= F.col("size_a") + F.col("size_b") - 2 * needed)
    return pairs.select("ip_a", "ip_b", "size_a", "size_b")


def coordinated_sources(alerts: DataFrame, similarity: float = 0.8, min_customers: int = 3) -> DataFrame:
    """Pairs of addresses that attack nearly the same customers, a sign of one botnet.

    Columns: ip_a, ip_b (the smaller text first), shared and combined (customers
    that both, or at least one, have alerts of), similarity (their ratio, at
    least the given one). Both addresses have at least `min_customers`.
    """
    links = alerts.where((F.col("ip") != "") & F.col("id_cliente").isNotNull()).select("ip", "id_cliente").distinct()
    sized = links.withColumn("size", F.count(F.lit(1)).over(Window.partitionBy("ip"))).where(F.col("size") >= min_customers)
    pairs = similar_candidates(sized, similarity, min_customers)
    pairs = pairs.select("ip_a", "ip_b", (F.col("size_a") + F.col("size_b")).alias("sizes"))
    # `links` still lie by address and customer, so only the customers of the pairs' first addresses move.
    both = pairs.join(sized.select(F.col("ip").alias("ip_a"), "id_cliente"), "ip_a").join(links.withColumnRenamed("ip", "ip_b"), ["ip_b", "id_cliente"])
    counted = both.groupBy("ip_a", "ip_b", "sizes").agg(F.count(F.lit(1)).alias("shared")).withColumn("combined", F.col("sizes") - F.col("shared"))
    return counted.select("ip_a", "ip_b", "shared", "combined", (F.col("shared") / F.col("combined")).alias("similarity")).where(F.col("similarity") >= similarity)


COORDINATED_SOURCES_SQL = ALERTS_CTE_SQL + """, links AS (
    SELECT DISTINCT ip, id_cliente FROM alerts WHERE ip <> '' AND id_cliente IS NOT NULL
), sizes AS (
    SELECT ip, count(*) AS size FROM links GROUP BY ip HAVING count(*) >= 3
), pairs AS (
    SELECT a.ip AS ip_a, b.ip AS ip_b, count(*) AS shared
    FROM links a JOIN links b ON a.id_cliente = b.id_cliente AND a.ip < b.ip GROUP BY ALL
)
SELECT ip_a, ip_b, shared, a.size + b.size - shared AS combined, shared / (a.size + b.size - shared) AS similarity
FROM pairs JOIN sizes a ON a.ip = ip_a JOIN sizes b ON b.ip = ip_b
WHERE 10 * shared >= 8 * (a.size + b.size - shared)
"""
