"""Sources and sinks: input tables, CSV exports, stored tables and model bundles."""
