"""Portable, seeded uniform draws from row keys.

``u = int(first 8 hex digits of md5(seed|key...)) / 2**32``. The same text gives
the same number on any engine, so samples are reproducible across clusters and
do not depend on partitioning. Null key parts are skipped.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def key_uniform(seed: int, *keys: Column | str) -> Column:
    text = F.concat_ws("|", F.lit(str(seed)), *[F.col(k) if isinstance(k, str) else k for k in keys])
    head = F.substring(F.md5(text), 1, 8)
    return F.conv(head, 16, 10).cast("double") / F.lit(4294967296.0)
