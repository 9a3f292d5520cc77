"""End-to-end pipelines over a dataset. Each writes ``staging`` and ``warehouse`` under ``output_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from trastienda.plans.runs.shop import bootstrap, refresh
from trastienda.runtime import new_folder
from trastienda.sources.dataset import Dataset
from trastienda.sources.staging import Staging
