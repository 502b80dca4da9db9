"""Air-quality pipelines on Spark: station discovery, daily loads, quality control and analytics."""

__version__ = "0.1.0"
