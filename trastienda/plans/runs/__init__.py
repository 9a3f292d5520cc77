"""End-to-end pipelines that chain extraction or user preparation, loading and reporting."""
