"""Data sources and sinks: declared schemas, input tables, output tables and work directories."""
