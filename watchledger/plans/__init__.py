"""Pipeline steps that write to the store, and the runs that orchestrate them."""
