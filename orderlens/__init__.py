"""orderlens: order, delivery and review analytics for an online marketplace, on Spark.

The package turns raw marketplace exports (orders, items, payments, reviews,
catalogue, sellers, customers, zip geolocation) into an order-level master
table, business reports, model features, risk models, review-text mining and
batch or streaming risk scoring. Everything is expressed as DataFrame / Spark
SQL plans so Catalyst and AQE choose the physical strategy.

Layout:
    sources/    declared schemas, readers, the stored master table, request feeds
    functions/  column expressions shared by every operator (rounding, hashing, text)
    operators/  DataFrame -> DataFrame operators and ML stages
    plans/      jobs of (spark, data_dir) that compose operators end to end
    streaming/  Structured Streaming jobs over the scoring-request feed
"""

__all__ = ["session"]
