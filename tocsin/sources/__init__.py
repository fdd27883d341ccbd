"""Tables persisted between job runs."""
