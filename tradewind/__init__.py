"""tradewind: Spark jobs that clean, load and report on online marketplace exports."""

__version__ = "0.1.0"
