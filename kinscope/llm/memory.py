"""Python worker memory cleanup. Spark reuses workers, so even idle ones use executor memory."""

import ctypes
import platform

import pyarrow as pa


def release_free_memory() -> None:
    """Return memory freed by large arrays to the OS; the allocators would otherwise retain it."""
    pa.default_memory_pool().release_unused()
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).malloc_trim(0)


def release_memory_after(result: pa.Table) -> pa.Table:
    """Release unused memory left over from computing `result`, and return `result` unchanged."""
    release_free_memory()
    return result
