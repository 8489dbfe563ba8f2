"""kestrel: product rankings, corpus statistics and cluster evaluation as Spark DataFrame jobs.

Operators live in :mod:`kestrel.operators` (DataFrame in, DataFrame out), raw-file readers in
:mod:`kestrel.sources`, column expressions in :mod:`kestrel.functions`, ready-made jobs over a
folder of tables in :mod:`kestrel.plans`, and Structured Streaming jobs in
:mod:`kestrel.streaming`.
"""

__version__ = "0.1.0"
