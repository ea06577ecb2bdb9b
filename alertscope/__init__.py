"""alertscope: security-alert analytics on Spark.

Five detection feeds (phishing, brute force, DoS, DDoS, suspicious login) are
conformed into one alert DataFrame; dashboard reports, KPIs, data-quality
checks, profiles and streaming aggregates are declared over it with the
DataFrame API so Catalyst can prune columns, push filters to the Parquet scan
and plan partial aggregation before every shuffle.
"""

from alertscope.schema import FAMILIES, FEED_TABLES, TYPES_TABLE

__all__ = ["FAMILIES", "FEED_TABLES", "TYPES_TABLE"]
