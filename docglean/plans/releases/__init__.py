"""Release feed analysis: release history, cadence and changes between polls."""
