"""Sources and sinks: raw extracts, stored tables, run history and models."""
