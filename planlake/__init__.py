"""planlake: Spark operators for nested health-plan documents.

The library reads stored plan documents, API requests, broker records and
database change records, and turns them into validated plans, a star-schema
warehouse, search tables and cost reports.  Every operator is a function from
DataFrames to a DataFrame; the functions in ``planlake.plans`` bind those
operators to a folder of Parquet tables.
"""

__all__ = ["schemas", "functions", "sources", "operators", "plans", "streaming"]
