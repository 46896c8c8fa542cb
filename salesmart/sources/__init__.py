"""Sources and sinks: named tables, landed files and their lines."""
