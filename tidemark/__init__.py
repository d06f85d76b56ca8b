"""tidemark: keyed event analytics on Spark.

Plain functions from DataFrame to DataFrame for sensor readings, card
transactions, user actions, text feeds and table copies: running
aggregates, event-time and count windows, watermarks and late data,
stateful alerts, stream joins and loads between files and JDBC tables.
Every function works on a batch DataFrame; the ``streaming`` package
holds the Structured Streaming forms of the stateful jobs.
"""

import sys

__version__ = "0.1.0"


def _pickle_by_value() -> None:
    """Ship this package's Python functions to workers by value, so Arrow
    tasks run even where the package is not installed on executors."""
    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_pickle_by_value()
