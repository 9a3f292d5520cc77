"""Load staged records into the warehouse: cast, validate, deduplicate and quarantine invalid rows."""
