"""Output sinks: versioned outputs, keyed tables, the document store and metrics files."""
