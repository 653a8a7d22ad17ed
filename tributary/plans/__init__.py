"""Jobs composed from the operators. Functions named after a report or table
take ``(spark, root)`` where ``root`` holds the input tables, and return a
DataFrame; the lower-level builders take and return DataFrames."""
