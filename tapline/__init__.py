"""Retail sales data quality, profiling and outlet potential on Apache Spark."""
