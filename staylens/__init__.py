"""staylens: batch and streaming analytics for short-term-rental scrape data on Spark.

Raw listings, calendar and reviews files are cleaned with native column
expressions, stored as Parquet tables partitioned by city and snapshot, and
analysed with DataFrame jobs that scale with the data.
"""

__version__ = "0.1.0"
