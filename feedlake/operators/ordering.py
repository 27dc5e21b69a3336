"""Per-group ordering that stays balanced when one group holds a large share of the rows.

A window partitioned by the group key sends each group to a single task, so a
group holding a third of the data is processed by one task.  The operator
here splits such groups:

* ``top_k_per_group`` ranks within hash sub-buckets of each group first and then
  ranks only the survivors (at most k per sub-bucket) per group.  The global top
  k of a group is always among the per-bucket top k.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def top_k_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    k: int,
    rank_col: str = "rank",
    spread: int = 64,
    spread_on: Sequence[str] | None = None,
) -> DataFrame:
    """The first ``k`` rows of each group by ``order`` (a total order), ranked from 1.

    ``spread`` sub-buckets per group, chosen by a hash of ``spread_on`` (default:
    every column), bound the rows any single task ranks in the first pass.
    """
    group = list(group)
    cols = list(spread_on) if spread_on else df.columns
    bucket = F.pmod(F.xxhash64(*[F.col(c) for c in cols]), F.lit(spread))
    first = (
        df.withColumn("_bucket", bucket)
        .withColumn(
            "_r", F.row_number().over(Window.partitionBy(*group, "_bucket").orderBy(*order))
        )
        .filter(F.col("_r") <= k)
        .drop("_bucket", "_r")
    )
    w = Window.partitionBy(*group).orderBy(*order)
    return first.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= k)
