"""Batch jobs, organized into one package per domain.

In each package, ``queries`` holds the job entry points, which take ``(spark, data_dir)``, read a
:class:`~trastienda.sources.dataset.Dataset` and return a DataFrame. Jobs that write output take an optional
``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``. The other modules hold
source-independent DataFrame transformations. A package's ``sql`` directory holds the reference SQL used by the tests.
"""
