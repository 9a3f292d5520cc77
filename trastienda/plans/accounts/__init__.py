"""Cross-table customer account maintenance: merging duplicates and erasing personal data."""
