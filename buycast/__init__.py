"""Purchase prediction on Spark: point-in-time features, training sets, scores and backtests."""

from buycast.settings import Task, TreeSettings

__all__ = ["Task", "TreeSettings"]
