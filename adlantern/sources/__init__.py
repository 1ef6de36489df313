"""Sources and sinks: tables, headerless CSV feeds and CSV reports."""
