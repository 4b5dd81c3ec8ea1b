"""Marketing-mix models built on the feature matrix.

Spark aggregates the feeds to one row per advertiser and day and partitions them by advertiser.
Per-advertiser models are then fitted in parallel with NumPy. Pooled models aggregate fixed-size
statistics across the cluster. Scoring and planning are implemented as DataFrame expressions.
"""
