"""Content fingerprints and name ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def sha256_hex(c: Column | str) -> Column:
    """SHA-256 of a string's UTF-8 bytes as 64 lower-case hex characters."""
    return F.sha2(F.col(c) if isinstance(c, str) else c, 256)


def sha256_bytes(c: Column | str) -> Column:
    """SHA-256 of a string's UTF-8 bytes as 32 raw bytes."""
    return F.unhex(sha256_hex(c))


def name_id(c: Column | str) -> Column:
    """A 64-bit id computed from a name alone (xxHash64, seed 42).

    Stable across runs and tables; 64 bits make collisions between distinct
    names unlikely, and callers check for them (see ``index_names``).
    """
    return F.xxhash64(F.col(c) if isinstance(c, str) else c)
