"""End-to-end batch jobs composed from sources, operators, models and sinks."""
