"""DataFrame operators: core batch transformations and shared skew-safe building blocks."""
