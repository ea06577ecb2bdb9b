"""Dashboard figures kept current as new alert files land.

Each report is a streaming aggregation in complete mode over the file
streams: the state store (checkpointed with the query) holds one running
count per key, and late rows update their key whatever their date, since no
watermark ever drops them. After each micro-batch the complete aggregate is
finished into the report (a join with the type dimension, a top-k, the KPI
record) and written as a new committed snapshot of the result table, so
readers always see the figures of one whole batch.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from alertscope.functions import hour_of_day, hour_start, risk_label, risk_score, rolling_cutoff
from alertscope.operators import top_k
from alertscope.schema import FAMILIES, GEO_FAMILIES
from alertscope.sources.feeds import read_attack_types
from alertscope.sources.tables import read_snapshot, remove_own_snapshot, write_snapshot
from alertscope.streaming.ingest import alert_stream


def _by_type(stream: DataFrame, as_of) -> DataFrame:
    return stream.where(F.col("id_tipo").isNotNull()).groupBy("id_tipo").agg(F.count(F.lit(1)).alias("n"))


def _finish_by_type(state: DataFrame, spark: SparkSession, location: str) -> DataFrame:
    dim = read_attack_types(spark, location).where(F.col("id_tipo").isNotNull())
    return (
        state.join(dim, "id_tipo")
        .groupBy(F.col("descripcion").alias("name"))
        .agg(F.sum("n").cast("bigint").alias("value"))
    )


def _by_hour(stream: DataFrame, as_of) -> DataFrame:
    return (
        stream.where(F.col("hora_us").isNotNull())
        .groupBy(hour_of_day("hora_us").alias("hour"))
        .agg(F.count(F.lit(1)).alias("count"))
    )


def _by_day(stream: DataFrame, as_of) -> DataFrame:
    return stream.groupBy("fecha").agg(F.count(F.lit(1)).alias("count"))


def _by_country(stream: DataFrame, as_of) -> DataFrame:
    return stream.where(F.col("country").isNotNull()).groupBy("country").agg(F.count(F.lit(1)).alias("count"))


def _by_ip(stream: DataFrame, as_of) -> DataFrame:
    return stream.where(F.col("ip").isNotNull()).groupBy("ip").agg(F.count(F.lit(1)).alias("count"))


def _finish_top_ips(state: DataFrame, spark: SparkSession, location: str) -> DataFrame:
    return top_k(state, "ip", 10)


def _kpi_state(stream: DataFrame, as_of) -> DataFrame:
    # Exact distinct customers need one state row per customer; the other
    # figures are running sums kept in the same rows.
    return stream.groupBy("id_cliente").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("ts") >= rolling_cutoff(as_of, dt.timedelta(days=1))).alias("n_24h"),
        F.sum(risk_score("riesgo")).alias("score_sum"),
        F.count(risk_score("riesgo")).alias("scored"),
    )


def _finish_kpis(state: DataFrame, spark: SparkSession, location: str) -> DataFrame:
    return state.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("total_alertas"),
        F.coalesce(F.sum("n_24h"), F.lit(0)).cast("bigint").alias("ultimas_24h"),
        risk_label(F.sum("score_sum") / F.sum("scored")).alias("nivel_riesgo"),
        F.count("id_cliente").alias("clientes_afectados"),
    )


def _family_hour(stream: DataFrame, as_of) -> DataFrame:
    return (
        stream.where(F.col("ts").isNotNull())
        .groupBy("familia", hour_start("ts").alias("window_start"))
        .agg(F.count(F.lit(1)).alias("count"))
    )


def _as_is(state: DataFrame, spark: SparkSession, location: str) -> DataFrame:
    return state


# Report name -> (families read, running aggregation, finishing step).
STREAMING_REPORTS: dict[str, tuple[tuple[str, ...], Callable, Callable]] = {
    "attacks_by_type": (FAMILIES, _by_type, _finish_by_type),
    "attacks_by_hour": (FAMILIES, _by_hour, _as_is),
    "attacks_by_day": (FAMILIES, _by_day, _as_is),
    "attacks_by_country": (GEO_FAMILIES, _by_country, _as_is),
    "top_ips": (FAMILIES, _by_ip, _finish_top_ips),
    "kpis": (FAMILIES, _kpi_state, _finish_kpis),
    "family_hour_counts": (FAMILIES, _family_hour, _as_is),
}


def start_streaming_report(
    spark: SparkSession,
    report: str,
    location: str,
    table: str,
    checkpoint: str,
    as_of=None,
    available_now: bool = False,
    processing_time: str = "1 minute",
    type_location: str | None = None,
    keep_snapshots: int = 3,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start keeping `report` current in the snapshot table `table`.

    `location` holds the feed folders (and the type table unless
    `type_location` names another folder). `as_of` fixes the rolling cutoff of
    the KPIs; when omitted the query's start time is used for its whole life,
    so one state never mixes cutoffs. Of the snapshots this run publishes,
    only the newest `keep_snapshots` are kept (readers may still be reading
    the previous ones); snapshots of earlier runs are left alone.
    """
    families, aggregate, finish = STREAMING_REPORTS[report]
    if as_of is None:
        as_of = dt.datetime.now().replace(microsecond=0)
    dims = type_location or location
    running = aggregate(alert_stream(spark, location, families, max_files_per_trigger), as_of)

    published: list[str] = []

    def publish(state: DataFrame, batch_id: int) -> None:
        published.append(write_snapshot(finish(state, state.sparkSession, dims), table))
        while len(published) > max(1, keep_snapshots):
            remove_own_snapshot(state.sparkSession, published.pop(0))

    writer = (
        running.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(publish)
        .queryName(f"{report}_{abs(hash(table)) % 10**8}")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def read_streaming_report(spark: SparkSession, table: str) -> DataFrame:
    """The latest committed result of a streaming report."""
    return read_snapshot(spark, table)
