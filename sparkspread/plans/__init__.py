"""Named queries: functions of (spark, data_dir) that read the input tables and return a DataFrame.

Each subpackage's `queries` module wires tables to operators and jobs. Queries that write use a
fresh warehouse in the cluster's shared directory, then read back and return the output. Most
queries have a .sql file of the same name alongside them that defines the expected result in DuckDB SQL.
"""
