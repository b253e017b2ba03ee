"""The history table: shared views, data quality checks, change tracking and repost detection."""
