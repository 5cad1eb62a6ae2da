"""Feature builders that aggregate credit history to one row per client or loan."""
