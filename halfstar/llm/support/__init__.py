"""Shared corpus operator utilities: array kernels, batching, checkpoints, connected components."""
