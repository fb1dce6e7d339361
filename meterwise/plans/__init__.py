"""Jobs over the warehouse and the per-query entry functions."""
