"""contentpulse: content-behaviour analytics on Spark.

Raw behaviour logs, dimension extracts and posted JSON events are cleansed,
deduplicated and loaded into a partitioned star schema; daily content marts and
KPI tables (active users, click-through, dwell, funnels, revisit and churn,
cohort retention, activity deciles, content rankings) are computed as
DataFrame and Structured Streaming jobs.

Layout:
    functions   column expressions (lenient parsing, id and JSON repair, exact rounding)
    sources     readers for landing tables and raw CSV drops
    operators   reusable table operators (cleansing, dedup, dimensions, facts, positions)
    plans       the analytical jobs built from them (KPIs, retention, rankings, marts, loads)
    streaming   micro-batch intake, live DAU and live mart, continuous file load
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
