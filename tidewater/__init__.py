"""tidewater: Spark jobs for a four-feed ingestion and analytics system.

Landed code-hosting events, news articles, research-paper listings and DNS
captures are validated, normalised, deduplicated and written to a ten-day
recent tier and a partitioned historical tier; search, trend, metric and alert
jobs run over the stored tables.  Every job is a plain function from
DataFrames to a DataFrame, planned by Catalyst.
"""

import sys as _sys

try:
    # Ship this package's code with each Python task by value, so executors run
    # the Arrow/pandas functions without the package installed on their nodes.
    from pyspark import cloudpickle as _cloudpickle

    _cloudpickle.register_pickle_by_value(_sys.modules[__name__])
except (ImportError, ValueError):
    pass
