"""The three standard sales reports, their incremental refresh, and the denormalised fact table for dashboards."""
