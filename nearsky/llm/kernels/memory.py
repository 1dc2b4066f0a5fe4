"""Reduce the memory footprint of long-lived Python workers."""

from __future__ import annotations

import ctypes
import platform

import pyarrow as pa


def release_memory() -> None:
    """Release freed memory to the OS so that a worker does not retain its peak usage across later tasks."""
    pa.default_memory_pool().release_unused()
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).malloc_trim(0)
