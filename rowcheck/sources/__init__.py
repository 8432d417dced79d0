"""Reading inputs, publishing tables, and the quality run log."""
