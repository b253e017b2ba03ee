"""Column functions for parsing listing text: URLs, feature items, numbers, words and settings."""
