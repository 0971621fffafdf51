"""Sources and sinks: snapshot tables, repository trees, listings and JSON files."""
