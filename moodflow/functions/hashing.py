"""Hash expressions: seeded unit-interval hashes for splits and signed word buckets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = 4294967296.0
TWO_POW_31 = 2147483648


def md5_prefix_uint(s: Column) -> Column:
    """First 8 hex digits of the MD5 of ``s`` (UTF-8) as an unsigned 32-bit integer."""
    return F.conv(F.substring(F.md5(s), 1, 8), 16, 10).cast("long")


def unit_hash(key: Column, seed: int) -> Column:
    """``u`` in [0, 1): the MD5 prefix of ``'<seed>:<key>'`` divided by 2^32.

    It depends only on the key and the seed, never on partitioning or order.
    """
    return md5_prefix_uint(F.concat(F.lit(f"{seed}:"), key.cast("string"))) / F.lit(TWO_POW_32)


def record_key(line_id: Column, rec_key: Column) -> Column:
    """Row key of a feed record: ``'<line_id>:<rec_key>'``."""
    return F.concat_ws(":", line_id.cast("string"), rec_key)


def signed_bucket(word: Column, width: int) -> Column:
    """``struct(bucket, sign)`` of a word: MD5 prefix modulo ``width``, sign from its top bit."""
    h = md5_prefix_uint(word)
    return F.struct(
        F.pmod(h, F.lit(width)).cast("int").alias("bucket"),
        F.when(h < F.lit(TWO_POW_31), F.lit(1.0)).otherwise(F.lit(-1.0)).alias("sign"),
    )
