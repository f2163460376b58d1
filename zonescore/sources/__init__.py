"""Table sources and sinks: raw logs, response decoding, marts and CSV."""
