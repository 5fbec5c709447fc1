"""Sources and sinks: raw JSON files, raw tables, and the warehouse tables."""
