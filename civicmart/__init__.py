"""A Spark data warehouse combining public trust surveys with economic and census indicators.

Jobs are functions of ``(spark, data_dir, warehouse_dir=None, **options)`` that return a DataFrame.
They live in ``plans``, ``streaming``, ``quality``, ``analysis``, ``models`` and ``steps``, and are
built from the DataFrame-level helpers in ``functions``, ``operators``, ``sources`` and ``storage``.
"""

__version__ = "0.1.0"
