"""cardlake: payment-card analytics on Spark.

Raw transaction, card-holder and card records are typed, validated,
deduplicated and stripped of sensitive fields (``operators.cleaning``), then
rolled up into curated tables and reports (``operators.marts``,
``operators.reports`` and friends). Everything is expressed with the DataFrame
API so Catalyst can prune, push down and plan the shuffles.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
