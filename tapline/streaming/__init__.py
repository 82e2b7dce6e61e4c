"""Structured Streaming jobs that clean incoming sales data and maintain the related reports.

Late rows are never dropped, so no watermarks are used. Every stream can be stopped at any point
and restarted against the same lakehouse without data loss or duplicates.
"""
