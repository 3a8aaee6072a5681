"""strata: a Spark-native retail sales warehouse.

Raw CRM, ERP and order-system extracts are landed as a bronze layer, checked
and cleaned into a silver layer, and published as a star schema (gold): a
customer dimension, a product dimension and a sales fact. Reports, data-quality
checks, streaming variants of the cleansing jobs and a few large-scale analytics
are built on top of those layers.

Everything is expressed with DataFrame operations and built-in Spark
expressions so that Catalyst plans it and the same code runs on a laptop or a
cluster.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
