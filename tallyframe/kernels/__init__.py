"""NumPy kernels that run inside tasks, for operations with no built-in Spark expression."""
