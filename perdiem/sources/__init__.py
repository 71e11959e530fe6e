"""Data sources and sinks: source files, layer directories and the catalog."""
