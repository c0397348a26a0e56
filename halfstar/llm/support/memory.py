"""Limit the memory footprint of a long-lived Python process."""

import ctypes
import sys

import pyarrow as pa


def release_freed_memory() -> None:
    """Return freed memory retained by the Arrow and libc allocators to the operating system."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(ctypes.c_size_t(0))
