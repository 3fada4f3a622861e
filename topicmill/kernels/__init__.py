"""NumPy kernels that tasks run on a single batch, block or tile of bounded size."""
