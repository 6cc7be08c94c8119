"""Runnable queries: each function takes ``(spark, folder)`` and returns a DataFrame.

``folder`` holds the captured tables as ``<table>.parquet``.
"""
