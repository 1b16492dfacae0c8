"""Seeded hashing that is deterministic across engines and runs."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, conv, lit, md5, substring

HASH_RANGE = 2**32


def seeded_hash(text: Column, seed: int | str) -> Column:
    """Hash text into ``[0, HASH_RANGE)`` using the first 32 bits of the MD5 of ``"<seed>:<text>"``."""
    digest = md5(concat(lit(f"{seed}:"), text))
    return conv(substring(digest, 1, 8), 16, 10).cast("bigint")
