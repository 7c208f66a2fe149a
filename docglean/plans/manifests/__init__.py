"""Runtime manifest jobs: library versions across runtimes, products and time."""
