"""Independent SQL statements (DuckDB dialect) stating what queries return.

``layers.sql`` derives every lake layer from the feed tables; each
``<name>.sql`` appends the final SELECT of one query to it.  Tests run them
over views named like the feed tables and compare with the Spark results.
"""
