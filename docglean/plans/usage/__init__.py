"""Compare the SQL functions that accounts use with those that products document."""
