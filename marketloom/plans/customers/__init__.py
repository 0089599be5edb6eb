"""Customer analytics jobs for retail invoice data."""
