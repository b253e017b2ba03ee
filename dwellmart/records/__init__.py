"""Validation, type conversion, deduplication and previews of scraped records."""
