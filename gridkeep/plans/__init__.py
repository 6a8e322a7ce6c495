"""End-to-end runs: plan, fetch, land, store, then commit state."""
