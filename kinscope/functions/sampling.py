"""Random draws that depend on a key alone, so a retried task draws the same rows."""

from pyspark.sql import Column
from pyspark.sql.functions import expr


def uniform_hash(key: str, seed: int) -> Column:
    """A number from 0 up to 1 for each key."""
    return expr(f"pmod(xxhash64({seed}, {key}), {2**53}) / {2**53}")


def portable_uniform_hash(key: str, seed: int) -> Column:
    """The same from MD5, which is slower but which any other tool can repeat."""
    return expr(
        f"bigint(conv(left(md5(concat('{seed}:', {key})), 8), 16, 10)) / {2**32}"
    )
