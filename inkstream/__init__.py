"""inkstream: news-article analytics as Spark DataFrame and Structured Streaming jobs.

The package ingests news feeds and message topics, extracts and normalises article
text, samples, hashes and scores articles, and delivers the results to topics, files
and keyed index tables. Operators are plain functions from DataFrame to DataFrame;
``inkstream.plans`` wires them to tables into runnable queries.
"""

__version__ = "0.1.0"
