"""All jobs and analyses, exposed as ``(spark, data_dir) -> DataFrame`` functions over a directory of table extracts.

The input directory is never modified. Jobs that write tables run in a new temporary lake and return their
output as read back from storage. Queries expressible in SQL have an adjacent constant with the equivalent
DuckDB query, over views named after the extracts. The tests compare the Spark and DuckDB results.
"""
