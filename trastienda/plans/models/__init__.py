"""Prediction and clustering models built from the shop's tables with Spark ML or plain aggregations."""
