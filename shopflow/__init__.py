"""shopflow: a PySpark clickstream lakehouse for a mobile shop.

Queue deliveries of JSON events are landed raw (bronze), validated, deduplicated
and flattened into typed events and items (silver), sessionised into event and
item facts with product and user dimensions (gold), and summarised into list
engagement, click-through and conversion metrics.

Every builder is a plain ``DataFrame -> DataFrame`` function so that batch jobs,
``foreachBatch`` streaming jobs and ad-hoc analyst code share one definition.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
