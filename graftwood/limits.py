"""Size thresholds at which an operator switches to a more distributed plan. They never affect results."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Limit:
    """A threshold that can be overridden in the Spark session config."""

    setting: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.setting, str(self.default)))


# Maximum rows per key in one task. Larger groups are split or salted.
GROUP_ROWS = Limit("spark.graftwood.groupRows", 250_000)

# Maximum measured size of a broadcast lookup table. Larger tables use a salted join.
BROADCAST_BYTES = Limit("spark.graftwood.broadcastBytes", 32 * 2**20)

# Maximum tree nodes per task. Larger ensembles are sharded and co-located with the flows by a shuffle.
MODEL_NODES = Limit("spark.graftwood.modelNodes", 1_000_000)

# Feature vectors scored against one shard of trees in one task.
BLOCK_FLOWS = Limit("spark.graftwood.blockFlows", 20_000)

# Maximum root-and-branch combination counts precomputed in one scan. Above this, they are computed per generation.
GRAFT_COUNTS = Limit("spark.graftwood.graftCounts", 100_000)
