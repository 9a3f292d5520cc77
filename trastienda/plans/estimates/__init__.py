"""Approximate aggregates with bounded error, using fixed-size sketches to avoid shuffles for exact counts and sorts."""
