"""tidewater: event analytics on Spark for fraud alerts, ride pricing, sensor
telemetry and operator metrics.

The package is organised by layer:

* ``functions`` - column expressions (number grammars, exact formatting, time).
* ``sources``   - readers and writers for landed message topics, logs and CSV.
* ``operators`` - DataFrame -> DataFrame building blocks (ingest, joins,
  windows, folds, roll-ups).
* ``plans``     - whole jobs over a folder of tables, ``f(spark, tables_dir)``.
* ``streaming`` - the same jobs as Structured Streaming queries.
"""

__version__ = "0.1.0"
