"""Credit-risk features, boosted-tree models and ranking metrics as Spark DataFrame jobs."""

__version__ = "0.1.0"
