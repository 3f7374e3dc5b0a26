"""Data sources and sinks: source files, feeds, tables and the shared scratch directory."""
