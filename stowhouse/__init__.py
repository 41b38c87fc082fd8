"""Load, partition, summarise, publish and validate Parquet warehouse tables with PySpark."""

__version__ = "0.1.0"
