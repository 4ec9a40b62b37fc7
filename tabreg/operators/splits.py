"""Train/test splits as a ``side`` column ('train' or 'test'), in one pass.

Both splits are a projection, not a sort or a sample per side: the side is
computed once per row and later stages filter on it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabreg.spec import SPLIT, SplitParams


def random_side(params: SplitParams = SPLIT) -> Column:
    """'test' with probability ``test_fraction``, seeded per partition.

    The draw depends on how rows are laid out in partitions. Apply it before any
    shuffle, so that recomputing a lost partition gives the same draw.
    """
    return F.when(F.rand(params.seed) < F.lit(1.0 - params.test_fraction), F.lit("train")) \
        .otherwise(F.lit("test"))


def key_unit_interval(key: Column, seed: int) -> Column:
    """A uniform number in [0, 1) that depends on ``seed`` and ``key`` only."""
    top53 = F.shiftrightunsigned(F.xxhash64(F.lit(seed), key), 11)
    return top53.cast("double") / F.lit(float(1 << 53))


def key_side(key: Column, params: SplitParams = SPLIT) -> Column:
    """'test' for a fixed ``test_fraction`` of keys, whatever the data layout."""
    return F.when(key_unit_interval(key, params.seed) < F.lit(params.test_fraction), F.lit("test")) \
        .otherwise(F.lit("train"))


def add_split_draw(df: DataFrame, params: SplitParams = SPLIT, column: str = "split_draw") -> DataFrame:
    """Attach each row's uniform draw for a later random split.

    Draw before any shuffle: the draw then travels with its row through exchanges
    and caches, so a recomputed partition assigns every row the same side.
    """
    return df.withColumn(column, F.rand(params.seed))


def split_random(df: DataFrame, params: SplitParams = SPLIT, side: str = "side",
                 draw: str | None = None) -> DataFrame:
    """Each row, copies separately, goes to test with probability ``test_fraction``.

    ``draw`` names a column made by :func:`add_split_draw`; without it the rows are
    drawn here, which is only stable when no shuffle precedes this step.
    """
    if draw is None:
        return df.withColumn(side, random_side(params))
    is_train = F.col(draw) < F.lit(1.0 - params.test_fraction)
    return df.withColumn(side, F.when(is_train, F.lit("train")).otherwise(F.lit("test")))


def split_by_key(df: DataFrame, key: str, params: SplitParams = SPLIT, side: str = "side") -> DataFrame:
    """All rows sharing ``key`` land on the same side; reruns and repartitions agree."""
    return df.withColumn(side, key_side(F.col(key), params))
