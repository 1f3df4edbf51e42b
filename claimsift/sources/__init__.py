"""Storage for tables, the model registry, encoder checkpoints and run logs."""
