"""Read-only queries: functions that take ``(spark, data_dir)`` and apply the operators to the input tables.

Each module has a ``*_sql`` counterpart that defines the same results in plain DuckDB SQL. The SQL is a concise,
single-node reference implementation that the Spark plans are tested against.
"""
