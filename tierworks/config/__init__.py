"""Table specs and the config tables that store them."""
