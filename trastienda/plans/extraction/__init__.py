"""Extract data from the shop's API, or a log of its responses, into five CSV staging tables."""
