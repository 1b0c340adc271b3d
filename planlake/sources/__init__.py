"""Sources and sinks: the plan store, request bodies, change feeds, broker records."""
