"""PySpark back-office data pipelines for an online shop.

Records are extracted from API responses, staged as CSV files, loaded into five warehouse tables with enforced
constraints, and aggregated into reports. ``functions`` contains column expressions, ``operators`` DataFrame
transformations, ``sources`` readers and writers, ``plans`` batch jobs and ``streaming`` their streaming equivalents.
"""

__version__ = "0.2.0"
