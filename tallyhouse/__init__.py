"""Data quality, cleaning, KPI marts and reporting for marketplace exports, on Spark."""

__version__ = "0.1.0"
