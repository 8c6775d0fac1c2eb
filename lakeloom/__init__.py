"""lakeloom: load a relational source into a lakehouse and analyse it there, on Spark.

The package is organised by role:

* ``sources``   – read a source system: a folder of table files or a JDBC database,
                  including table and primary-key discovery from the source catalog.
* ``functions`` – column expressions (dates, whole-number text, prefixes).
* ``operators`` – DataFrame -> DataFrame building blocks (upserts, de-duplication,
                  sampling, profiling, custom reductions).
* ``lake``      – versioned lake tables, catalog registration, views and the load state.
* ``ingest``    – bootstrap, incremental and full-refresh loads and their audit.
* ``plans``     – the analytic and pipeline queries, each a function of
                  ``(spark, source_dir)`` returning a DataFrame.
* ``streaming`` – Structured Streaming versions of the change upsert and the weekly counts.
"""

__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Pickle this package's functions by value, so Python workers on executors run the
    vectorised steps without the package installed there."""
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
