"""tributary: Spark-native ETL and analytics for activity logs, song catalogues,
daily event exports and scraped fight statistics.

Subpackages:
  sources    readers for raw JSON/CSV trees and the stored input tables
  functions  column expressions (casts, calendar parts, text and HTML parsing)
  operators  reusable DataFrame operators (dedupe, natural-key match, upserts,
             dense ids, sinks and layouts, data-quality checks, ranking)
  plans      jobs built from the operators (lake and warehouse star schemas,
             reports, serving tables, fight statistics, stored pages)
  streaming  Structured Streaming jobs over arriving log and CSV files
"""

__version__ = "0.1.0"
