"""Session settings the jobs are tuned for.

``apply_recommended`` sets them on a running session wherever the cluster
configuration (``spark-submit --conf`` or ``spark-defaults.conf``) does not
already name them, so explicit cluster settings always win.
``shuffle_partitions`` sizes ``spark.sql.shuffle.partitions`` from the bytes
of the largest input, so that each shuffle partition stays near a target
size that fits comfortably in executor memory.
"""

from __future__ import annotations

import math

from pyspark.sql import SparkSession

# Target bytes per shuffle partition and per file split.
PARTITION_BYTES = 256 * 1024 * 1024

RECOMMENDED = {
    # Re-plan at stage boundaries: coalesce small partitions, split skewed join partitions,
    # and turn shuffle joins into broadcast joins when a side turns out small.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(PARTITION_BYTES),
    "spark.sql.files.maxPartitionBytes": str(PARTITION_BYTES),
    # Dates are calendar days; keep timestamps (audit log) in UTC.
    "spark.sql.session.timeZone": "UTC",
    # Bad casts fail instead of turning into NULL; the jobs use try_ functions where NULL is wanted.
    "spark.sql.ansi.enabled": "true",
}


def shuffle_partitions(input_bytes: int, partition_bytes: int = PARTITION_BYTES, minimum: int = 200) -> int:
    """Shuffle partitions for a job whose largest shuffle moves about ``input_bytes``."""
    return max(minimum, math.ceil(input_bytes / partition_bytes))


def apply_recommended(spark: SparkSession, input_bytes: int | None = None) -> dict[str, str]:
    """Set ``RECOMMENDED`` (and, given ``input_bytes``, the shuffle partitions) where unset.

    Returns the settings it changed.
    """
    configured = spark.sparkContext.getConf()
    wanted = dict(RECOMMENDED)
    if input_bytes is not None:
        wanted["spark.sql.shuffle.partitions"] = str(shuffle_partitions(input_bytes))
    changed = {}
    for key, value in wanted.items():
        if not configured.contains(key):
            spark.conf.set(key, value)
            changed[key] = value
    return changed
