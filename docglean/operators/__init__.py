"""Generic, table-agnostic DataFrame operators shared across jobs."""
