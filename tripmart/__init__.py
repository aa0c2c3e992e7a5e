"""Load, maintain and analyse a data lake of bike hire trips with Apache Spark."""

__version__ = "0.1.0"
