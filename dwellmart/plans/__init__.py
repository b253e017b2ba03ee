"""Jobs that write to the history table: loads, their entry points, and the daily pipeline."""
