"""Jobs: every report run over the tables stored under one data folder.

Each job takes a SparkSession and the folder that holds the tables
(`<location>/<table>.parquet`), plus the report's own parameters, and returns
the result DataFrame. Jobs with `as_of` default to the current wall-clock
time of the session.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from alertscope.plans import (
    activity,
    approximate,
    arrival,
    breakdowns,
    building_blocks,
    campaigns,
    cleaning,
    dashboard,
    forecast,
    incidents,
    networks,
    origins,
    periods,
    quality,
    reconciliation,
    refresh,
    sequences,
    templates,
    two_feed,
)
from alertscope.schema import FAMILIES, GEO_FAMILIES, TWO_FEED_FAMILIES
from alertscope.sources import conform_feed, read_alerts, read_attack_types, read_raw_feed, read_raw_feeds, unified
from alertscope.sources.feeds import read_receipts
from alertscope.sources.tables import latest_snapshot, new_run_dir, read_snapshot, write_snapshot
from alertscope.streaming.ingest import read_ingested_alerts


def alerts_of(spark: SparkSession, location: str, families=FAMILIES) -> DataFrame:
    """The conformed raw feeds of a data folder, as they are now."""
    return read_alerts(spark, location, families)


def attacks_by_type(spark: SparkSession, location: str) -> DataFrame:
    return dashboard.attacks_by_type(alerts_of(spark, location), read_attack_types(spark, location))


def attacks_by_hour(spark: SparkSession, location: str) -> DataFrame:
    return dashboard.attacks_by_hour(alerts_of(spark, location))


def attacks_by_day(spark: SparkSession, location: str) -> DataFrame:
    return dashboard.attacks_by_day(alerts_of(spark, location))


def attacks_by_country(spark: SparkSession, location: str) -> DataFrame:
    return dashboard.attacks_by_country(alerts_of(spark, location))


def kpis(spark: SparkSession, location: str, as_of=None) -> DataFrame:
    return dashboard.kpis(alerts_of(spark, location), as_of)


def attacks_last_7_days(spark: SparkSession, location: str, as_of=None) -> DataFrame:
    return dashboard.attacks_last_7_days(alerts_of(spark, location), as_of)


def attacks_last_24h(spark: SparkSession, location: str, as_of=None) -> DataFrame:
    return dashboard.attacks_last_24h(alerts_of(spark, location), as_of)


def top_ips(spark: SparkSession, location: str, k: int = 10) -> DataFrame:
    return dashboard.top_ips(alerts_of(spark, location), k)


def kpi_total_alerts(spark: SparkSession, location: str) -> DataFrame:
    return dashboard.kpi_total_alerts(alerts_of(spark, location))


def kpi_last_24h(spark: SparkSession, location: str, as_of=None) -> DataFrame:
    return dashboard.kpi_last_24h(alerts_of(spark, location), as_of)


def kpi_risk_level(spark: SparkSession, location: str) -> DataFrame:
    return dashboard.kpi_risk_level(alerts_of(spark, location))


def kpi_affected_clients(spark: SparkSession, location: str) -> DataFrame:
    return dashboard.kpi_affected_clients(alerts_of(spark, location))


# Row-level building blocks --------------------------------------------------

def conformed_feed(spark: SparkSession, location: str, familia: str = "phishing") -> DataFrame:
    """One feed conformed to the canonical alert columns."""
    return conform_feed(read_raw_feed(spark, location, familia), familia)


def attack_types(spark: SparkSession, location: str) -> DataFrame:
    """The attack-type dimension as stored (shared descriptions and a NULL description included)."""
    return read_attack_types(spark, location)


def geo_alerts(spark: SparkSession, location: str) -> DataFrame:
    return building_blocks.geo_alerts(alerts_of(spark, location, GEO_FAMILIES))


def two_feed_alerts(spark: SparkSession, location: str, families=TWO_FEED_FAMILIES) -> DataFrame:
    return building_blocks.two_feed_alerts(alerts_of(spark, location, families), families)


def alerts_with_type(spark: SparkSession, location: str) -> DataFrame:
    return building_blocks.alerts_with_type(alerts_of(spark, location), read_attack_types(spark, location))


def scored_alerts(spark: SparkSession, location: str) -> DataFrame:
    return building_blocks.scored_alerts(alerts_of(spark, location))


def recent_alerts(spark: SparkSession, location: str, as_of=None, window=dt.timedelta(hours=24)) -> DataFrame:
    return building_blocks.recent_alerts(alerts_of(spark, location), as_of, window)


def calendar_week_alerts(spark: SparkSession, location: str, as_of=None, days: int = 7) -> DataFrame:
    return building_blocks.calendar_week_alerts(alerts_of(spark, location), as_of, days)


# Two-feed dashboard ------------------------------------------------------------

def attacks_by_family(spark: SparkSession, location: str, families=TWO_FEED_FAMILIES) -> DataFrame:
    return two_feed.attacks_by_family(alerts_of(spark, location, families), families)


def attacks_calendar_week(spark: SparkSession, location: str, as_of=None, families=TWO_FEED_FAMILIES) -> DataFrame:
    return two_feed.attacks_calendar_week(alerts_of(spark, location, families), as_of, families)


def attacks_by_timestamp_hour(spark: SparkSession, location: str, families=TWO_FEED_FAMILIES) -> DataFrame:
    return two_feed.attacks_by_timestamp_hour(alerts_of(spark, location, families), families)


def kpis_basic(spark: SparkSession, location: str, as_of=None, families=TWO_FEED_FAMILIES) -> DataFrame:
    return two_feed.kpis_basic(alerts_of(spark, location, families), as_of, families, "ts")


def kpis_basic_by_date(spark: SparkSession, location: str, as_of=None, families=TWO_FEED_FAMILIES) -> DataFrame:
    """Two-feed total and recent alerts, where "recent" compares only the alert date's midnight."""
    return two_feed.kpis_basic(alerts_of(spark, location, families), as_of, families, "fecha")


# Breakdowns ---------------------------------------------------------------------

def attacks_by_type_and_day(spark: SparkSession, location: str) -> DataFrame:
    return breakdowns.attacks_by_type_and_day(alerts_of(spark, location), read_attack_types(spark, location))


def attacks_by_family_and_hour(spark: SparkSession, location: str) -> DataFrame:
    return breakdowns.attacks_by_family_and_hour(alerts_of(spark, location))


def attacks_by_family_and_day(spark: SparkSession, location: str) -> DataFrame:
    return breakdowns.attacks_by_family_and_day(alerts_of(spark, location))


def attacks_by_country_and_family(spark: SparkSession, location: str) -> DataFrame:
    return breakdowns.attacks_by_country_and_family(alerts_of(spark, location, GEO_FAMILIES))


def risk_level_by_family(spark: SparkSession, location: str) -> DataFrame:
    return breakdowns.risk_level_by_family(alerts_of(spark, location))


def risk_level_by_day(spark: SparkSession, location: str) -> DataFrame:
    return breakdowns.risk_level_by_day(alerts_of(spark, location))


def mean_risk_score(spark: SparkSession, location: str) -> DataFrame:
    return breakdowns.mean_risk_score(alerts_of(spark, location))


def daily_kpis(spark: SparkSession, location: str) -> DataFrame:
    return breakdowns.daily_kpis(alerts_of(spark, location))


def affected_clients_by_family(spark: SparkSession, location: str) -> DataFrame:
    return breakdowns.affected_clients_by_family(alerts_of(spark, location))


def affected_clients_by_day(spark: SparkSession, location: str) -> DataFrame:
    return breakdowns.affected_clients_by_day(alerts_of(spark, location))


def top_ips_by_family(spark: SparkSession, location: str, k: int = 10) -> DataFrame:
    return breakdowns.top_ips_by_family(alerts_of(spark, location), k)


# Activity windows and profiles -----------------------------------------------

def top_ips_last_24h(spark: SparkSession, location: str, as_of=None, k: int = 10) -> DataFrame:
    return activity.top_ips_last_24h(alerts_of(spark, location), as_of, k)


def top_countries_last_7_days(spark: SparkSession, location: str, as_of=None, k: int = 10) -> DataFrame:
    return activity.top_countries_last_7_days(alerts_of(spark, location, GEO_FAMILIES), as_of, k)


def hourly_counts_last_7_days(spark: SparkSession, location: str, as_of=None) -> DataFrame:
    return activity.hourly_counts_last_7_days(alerts_of(spark, location), as_of)


def attacks_by_type_last_7_days(spark: SparkSession, location: str, as_of=None) -> DataFrame:
    return activity.attacks_by_type_last_7_days(
        alerts_of(spark, location), read_attack_types(spark, location), as_of
    )


def trailing_24h_by_hour(spark: SparkSession, location: str) -> DataFrame:
    return activity.trailing_24h_by_hour(alerts_of(spark, location))


def trailing_7_days_by_day(spark: SparkSession, location: str) -> DataFrame:
    return activity.trailing_7_days_by_day(alerts_of(spark, location))


def weekday_hour_heatmap(spark: SparkSession, location: str) -> DataFrame:
    return activity.weekday_hour_heatmap(alerts_of(spark, location))


def peak_hour_by_day(spark: SparkSession, location: str) -> DataFrame:
    return activity.peak_hour_by_day(alerts_of(spark, location))


def client_attack_summary(spark: SparkSession, location: str) -> DataFrame:
    return activity.client_attack_summary(alerts_of(spark, location))


def ip_profile(spark: SparkSession, location: str) -> DataFrame:
    return activity.ip_profile(alerts_of(spark, location))


def new_ips_by_day(spark: SparkSession, location: str) -> DataFrame:
    return activity.new_ips_by_day(alerts_of(spark, location))


def week_over_week_by_family(spark: SparkSession, location: str, as_of=None) -> DataFrame:
    return activity.week_over_week_by_family(alerts_of(spark, location), as_of)


def top_clients(spark: SparkSession, location: str, k: int = 10) -> DataFrame:
    return activity.top_clients(alerts_of(spark, location), k)


def future_dated_alerts(spark: SparkSession, location: str, as_of=None) -> DataFrame:
    return activity.future_dated_alerts(alerts_of(spark, location), as_of)


# Data quality -------------------------------------------------------------------

def feed_quality_report(spark: SparkSession, location: str, output: str | None = None) -> DataFrame:
    """Per-feed defect counts, written as a committed snapshot table and returned as read back.

    `output` is usually a folder next to the unified table; without it, the
    report goes to a fresh folder under the shared work folder.
    """
    report = quality.feed_quality_report(
        read_raw_feeds(spark, location, stored_country=True), read_attack_types(spark, location)
    )
    if output is None:
        output = new_run_dir(spark, "feed_quality_report")
    write_snapshot(report.coalesce(1), output)
    return read_snapshot(spark, output).orderBy("familia")


def repeated_alert_rows(spark: SparkSession, location: str) -> DataFrame:
    return quality.repeated_alert_rows(read_raw_feeds(spark, location, stored_country=True))


def conflicting_alert_ids(spark: SparkSession, location: str) -> DataFrame:
    return quality.conflicting_alert_ids(read_raw_feeds(spark, location, stored_country=True))


def orphan_type_alerts(spark: SparkSession, location: str) -> DataFrame:
    return quality.orphan_type_alerts(alerts_of(spark, location), read_attack_types(spark, location))


def unused_attack_types(spark: SparkSession, location: str) -> DataFrame:
    return quality.unused_attack_types(alerts_of(spark, location), read_attack_types(spark, location))


def type_description_collisions(spark: SparkSession, location: str) -> DataFrame:
    return quality.type_description_collisions(read_attack_types(spark, location))


def risk_label_distribution(spark: SparkSession, location: str) -> DataFrame:
    return quality.risk_label_distribution(alerts_of(spark, location))


def unscored_risk_labels(spark: SparkSession, location: str) -> DataFrame:
    return quality.unscored_risk_labels(alerts_of(spark, location))


def multi_family_ips(spark: SparkSession, location: str) -> DataFrame:
    return quality.multi_family_ips(alerts_of(spark, location))


# Tables and sinks ---------------------------------------------------------------

def unify_alert_feeds(spark: SparkSession, location: str, table: str | None = None) -> DataFrame:
    """Write the unified alert table (default: under the shared work folder) and return it."""
    return unified.unify_alert_feeds(spark, location, table or new_run_dir(spark, "unified_alerts"))


def stored_alerts(spark: SparkSession, table: str) -> DataFrame:
    """A stored unified table, whether it is replaced as a whole or kept by the streaming or incremental ingest."""
    whole = latest_snapshot(spark, table)
    return unified.read_unified_alerts(spark, table) if whole else read_ingested_alerts(spark, table)


def load_reconciliation(spark: SparkSession, location: str, table: str) -> DataFrame:
    """The stored unified table against the feeds that it was loaded from."""
    return reconciliation.load_reconciliation(alerts_of(spark, location), stored_alerts(spark, table))


def repair_unified_table(spark: SparkSession, location: str, table: str) -> DataFrame:
    """Correct the dates on which the unified table at `table` differs from the feeds; return what was corrected.

    The table is one that `unify_alert_feeds` wrote. One that the streaming or
    incremental ingest keeps has no snapshots and is refused.
    """
    alerts = alerts_of(spark, location)
    return unified.correct_unified_alerts(alerts, reconciliation.corrections(alerts, unified.read_unified_alerts(spark, table)), table)


def clean_alerts(spark: SparkSession, location: str, output: str | None = None) -> DataFrame:
    """Write clean and quarantined alerts (default: under the shared work folder); return the clean ones."""
    output = output or new_run_dir(spark, "clean_alerts")
    cleaning.write_clean_alerts(read_raw_feeds(spark, location, stored_country=True), read_attack_types(spark, location), output)
    return cleaning.read_clean_alerts(spark, output)


def dashboard_refresh(spark: SparkSession, location: str, as_of=None, output: str | None = None) -> DataFrame:
    """Write the eight live reports as JSON (default: under the shared work folder); return the records."""
    return refresh.refresh_dashboard(
        alerts_of(spark, location),
        read_attack_types(spark, location),
        output or new_run_dir(spark, "dashboard"),
        as_of,
    )


def unified_table_reports(spark: SparkSession, location: str, table: str, as_of=None) -> DataFrame:
    """The eight live reports over the unified table that the streaming or incremental ingest keeps at `table`.

    Only the type dimension comes from `location`; feed rows that aren't loaded
    yet don't count. Rows are those that `dashboard_refresh` returns.
    """
    return refresh.dashboard_records(read_ingested_alerts(spark, table), read_attack_types(spark, location), as_of)[0]


# Approximate figures, campaigns and arrival lateness --------------------------

def approx_affected_clients(spark: SparkSession, location: str) -> DataFrame:
    return approximate.approx_affected_clients(alerts_of(spark, location))


def approx_affected_clients_by_family(spark: SparkSession, location: str) -> DataFrame:
    return approximate.approx_affected_clients_by_family(alerts_of(spark, location))


def approx_distinct_ips_by_day(spark: SparkSession, location: str) -> DataFrame:
    return approximate.approx_distinct_ips_by_day(alerts_of(spark, location))


def approx_top_ips(spark: SparkSession, location: str, k: int = 10) -> DataFrame:
    return approximate.approx_top_ips(alerts_of(spark, location), k)


def approx_hourly_volume_quantiles(spark: SparkSession, location: str) -> DataFrame:
    return approximate.approx_hourly_volume_quantiles(alerts_of(spark, location))


def sampled_risk_level(spark: SparkSession, location: str, fraction: float = 0.05) -> DataFrame:
    return approximate.sampled_risk_level(alerts_of(spark, location), fraction)


def attacker_client_campaigns(spark: SparkSession, location: str) -> DataFrame:
    return campaigns.attacker_client_campaigns(alerts_of(spark, location))


def late_arrival_monitor(spark: SparkSession, location: str, late_after_hours: float = 1.0) -> DataFrame:
    return arrival.late_arrival_monitor(alerts_of(spark, location), read_receipts(spark, location), late_after_hours)


def hot_source_share(spark: SparkSession, location: str) -> DataFrame:
    return activity.hot_source_share(alerts_of(spark, location))


def risk_level_by_family_and_day(spark: SparkSession, location: str) -> DataFrame:
    return breakdowns.risk_level_by_family_and_day(alerts_of(spark, location))


def campaign_summary(spark: SparkSession, location: str) -> DataFrame:
    return campaigns.campaign_summary(alerts_of(spark, location))


# Incidents and attack waves ----------------------------------------------------

def attack_incidents(spark: SparkSession, location: str, gap="1 hour") -> DataFrame:
    return incidents.attack_incidents(alerts_of(spark, location), gap)


def suspected_account_takeovers(spark: SparkSession, location: str, window="24 hours") -> DataFrame:
    return incidents.suspected_account_takeovers(alerts_of(spark, location, ("fuerza_bruta", "login_sospechoso")), window)


def volume_spikes(spark: SparkSession, location: str, factor: float = 2.0) -> DataFrame:
    return incidents.volume_spikes(alerts_of(spark, location), factor)


def attack_forecast(spark: SparkSession, location: str, as_of=None) -> DataFrame:
    return forecast.attack_forecast(alerts_of(spark, location), as_of)


def alerts_with_inferred_country(spark: SparkSession, location: str) -> DataFrame:
    return origins.alerts_with_inferred_country(read_raw_feeds(spark, location, stored_country=True))


def coordinated_sources(spark: SparkSession, location: str, similarity: float = 0.8, min_customers: int = 3) -> DataFrame:
    return campaigns.coordinated_sources(alerts_of(spark, location), similarity, min_customers)


def attacking_networks(spark: SparkSession, location: str, share: float = 0.01) -> DataFrame:
    return networks.attacking_networks(alerts_of(spark, location), share)


def attack_sequences(spark: SparkSession, location: str, gap="1 hour", support: float = 0.01) -> DataFrame:
    return sequences.attack_sequences(alerts_of(spark, location), gap, support)


def alert_message_templates(spark: SparkSession, location: str, similarity: float = 0.7) -> DataFrame:
    return templates.alert_message_templates(read_raw_feeds(spark, location), similarity)


def customers_in_any_period(spark: SparkSession, location: str, asked=None, table: str | None = None) -> DataFrame:
    """Store daily customer summaries (default: under the shared work folder) and answer periods from them."""
    table = table or new_run_dir(spark, "customer_summaries")
    periods.add_customer_summaries(alerts_of(spark, location), table)
    return periods.customers_in_any_period(spark, table, asked)
