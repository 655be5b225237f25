"""Input readers, output writers and storage for intermediate tables."""
