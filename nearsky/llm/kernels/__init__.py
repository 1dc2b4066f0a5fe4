"""NumPy and Arrow kernels that run inside tasks, on batches already sized by Spark."""
