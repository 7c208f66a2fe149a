"""Archive runtime pages, parse their library tables and build the version matrix."""
