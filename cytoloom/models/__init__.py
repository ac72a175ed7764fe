"""Statistical models fitted from Spark aggregates. Some are initialized from a fixed-size sample."""
