"""Sources and sinks: landing zone, raw zone, catalog tables and the warehouse."""
