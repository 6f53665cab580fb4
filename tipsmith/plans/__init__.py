"""Named queries that each take a SparkSession and a data directory and return a DataFrame.

Queries that write output use a new scratch lake in the session's shared directory and return the
data read back from it. Each module has a ``<module>_sql`` counterpart that implements its exact
(non-approximate) queries in DuckDB SQL, as an independent reference for the tests.
"""
