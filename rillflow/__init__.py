"""rillflow: Spark-native operators and jobs for shop event logs and database change streams.

The package is organised by role:

* ``sources``   – readers and writers (landed topics, delimited files, JDBC, day-bucketed files).
* ``functions`` – column-level clean-up steps built from Spark built-in functions.
* ``operators`` – DataFrame-to-DataFrame operators (filters, joins, aggregations, windows,
  ordered per-key state).
* ``streaming`` – Structured Streaming forms of the stateful operators.
* ``plans``     – runnable jobs that read the shop tables from a folder and compose operators.
"""

__version__ = "0.1.0"
