"""Feature engineering: category vocabularies, category indexes and the feature vector.

Vocabularies are learned from one aggregation: the category columns are stacked
into (column, value) pairs and counted with map-side partial aggregation, so a
value that fills most of the table (a hot model or 'Manual') costs one row per
task in the shuffle. The same aggregate gives the vocabulary report and the labels
of MLlib :class:`StringIndexerModel` stages, so learning all four vocabularies
reads the table once instead of once per column.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.ml import PipelineModel
from pyspark.ml.feature import StringIndexerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabreg.spec import LISTINGS, ListingSpec

# Vocabularies travel to the driver and inside the model to every task; a column
# with more distinct values than this is an identifier, not a category.
MAX_VOCABULARY = 100_000


def category_frequencies(df: DataFrame, columns: tuple[str, ...] | list[str]) -> DataFrame:
    """``(column_name, value, frequency)`` for every non-NULL value, values compared exactly."""
    pairs = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
        for c in columns
    ])
    stacked = df.select(F.inline(pairs))
    return (
        stacked.where(F.col("value").isNotNull())
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("frequency"))
    )


def category_vocabulary(df: DataFrame, spec: ListingSpec = LISTINGS) -> DataFrame:
    """The index of each category value: most frequent first, ties by code point.

    Rows ``(column_name, value, frequency, idx, size)``; ``size`` is the number of
    values of the column and the index that NULL and unseen values receive. The
    ranking window runs on the aggregated values, one task per column, so it suits
    category columns; :func:`vocabulary_labels` refuses identifier-like ones.
    """
    freq = category_frequencies(df, spec.categorical_columns)
    order = Window.partitionBy("column_name").orderBy(F.desc("frequency"), F.asc("value"))
    whole = Window.partitionBy("column_name")
    return freq.select(
        "column_name", "value", "frequency",
        (F.row_number().over(order) - 1).cast("double").alias("idx"),
        F.count(F.lit(1)).over(whole).cast("int").alias("size"),
    )


def vocabulary_labels(vocabulary: DataFrame, columns: tuple[str, ...],
                      max_vocabulary: int = MAX_VOCABULARY) -> list[list[str]]:
    """Collect each column's values in index order, refusing unbounded vocabularies.

    The vocabulary is checked for size before anything is collected: a column with
    more than ``max_vocabulary`` values raises instead of filling the driver.
    """
    vocabulary = vocabulary.select("column_name", "value", "idx", "size").persist()
    sizes = {r["column_name"]: r["size"] for r in vocabulary.groupBy("column_name").agg(
        F.max("size").alias("size")).collect()}
    too_large = sorted(c for c, n in sizes.items() if n > max_vocabulary)
    if too_large:
        vocabulary.unpersist()
        raise ValueError(
            f"columns {too_large} have more than {max_vocabulary} distinct values; "
            "index them as identifiers, not categories"
        )
    rows = vocabulary.collect()
    vocabulary.unpersist()
    by_column: dict[str, list[tuple[float, str]]] = defaultdict(list)
    for r in rows:
        by_column[r["column_name"]].append((r["idx"], r["value"]))
    return [[v for _, v in sorted(by_column.get(c, []))] for c in columns]


def feature_stages(labels: list[list[str]], spec: ListingSpec = LISTINGS) -> PipelineModel:
    """Fitted feature stages: category indexes then the feature vector.

    NULL and unseen category values take the extra index (the vocabulary size);
    rows with a NULL or NaN feature are dropped by the assembler.
    """
    # One indexer per column: each column's unseen index must be its own vocabulary
    # size, which a single multi-column indexer would pad to the longest vocabulary.
    indexers = [
        StringIndexerModel.from_labels(
            column_labels, inputCol=column, outputCol=index_column, handleInvalid="keep",
        )
        for column_labels, column, index_column in zip(labels, spec.categorical_columns, spec.index_columns)
    ]
    assembler = VectorAssembler(
        inputCols=list(spec.feature_columns), outputCol=spec.features_column, handleInvalid="skip",
    )
    return PipelineModel(stages=[*indexers, assembler])


def fit_feature_stages(df: DataFrame, spec: ListingSpec = LISTINGS,
                       max_vocabulary: int = MAX_VOCABULARY) -> PipelineModel:
    """Learn vocabularies on ``df`` (one aggregation) and return the feature stages."""
    vocabulary = category_vocabulary(df, spec)
    return feature_stages(vocabulary_labels(vocabulary, spec.categorical_columns, max_vocabulary), spec)


def encode_categories(df: DataFrame, stages: PipelineModel) -> DataFrame:
    """Attach the ``<column>_index`` doubles; no row is dropped."""
    indexers = [s for s in stages.stages if isinstance(s, StringIndexerModel)]
    return PipelineModel(stages=indexers).transform(df)


def without_regression(model: PipelineModel) -> PipelineModel:
    """The feature stages of a price model (indexes and assembler), without the regression."""
    return PipelineModel(stages=[s for s in model.stages if isinstance(s, (StringIndexerModel, VectorAssembler))])


def assemble(df: DataFrame, stages: PipelineModel) -> DataFrame:
    """Attach indexes and the feature vector, dropping rows with a missing feature."""
    return stages.transform(df)


def assemble_indexed(df: DataFrame, stages: PipelineModel) -> DataFrame:
    """Attach the feature vector to rows that carry their category indexes already."""
    return PipelineModel(stages=[s for s in stages.stages if isinstance(s, VectorAssembler)]).transform(df)


def feature_columns(assembled: DataFrame, spec: ListingSpec = LISTINGS,
                    keep: tuple[str, ...] = ()) -> DataFrame:
    """The feature vector spread into named DOUBLE columns, after the ``keep`` columns."""
    arr = vector_to_array(F.col(spec.features_column))
    return assembled.select(
        *keep, *[arr[i].alias(name) for i, name in enumerate(spec.feature_columns)]
    )


# Reference SQL (DuckDB) of `category_vocabulary` over the cleaned listings, view `clean`.
CATEGORY_VOCABULARY_SQL = """
WITH pairs AS (
  SELECT 'fuel' AS column_name, fuel AS value FROM clean
  UNION ALL SELECT 'seller_type', seller_type FROM clean
  UNION ALL SELECT 'transmission', transmission FROM clean
  UNION ALL SELECT 'owner', owner FROM clean
), freq AS (
  SELECT column_name, value, count(*) AS frequency FROM pairs
  WHERE value IS NOT NULL GROUP BY column_name, value
)
SELECT column_name, value, frequency,
       CAST(row_number() OVER (PARTITION BY column_name
            ORDER BY frequency DESC, value COLLATE "binary" ASC) - 1 AS DOUBLE) AS idx,
       CAST(count(*) OVER (PARTITION BY column_name) AS INTEGER) AS size
FROM freq
"""

# Reference SQL (DuckDB) of `encode_categories`, over views `clean` and `vocab` (the
# vocabulary above): exact-match lookup, NULL and unseen values take the column's size.
ENCODE_CATEGORIES_SQL = """
WITH sizes AS (SELECT column_name, max(size) AS size FROM vocab GROUP BY column_name)
SELECT c.listing_id, c.ingested_at,
  coalesce(vf.idx, (SELECT CAST(size AS DOUBLE) FROM sizes WHERE column_name = 'fuel'), 0) AS fuel_index,
  coalesce(vs.idx, (SELECT CAST(size AS DOUBLE) FROM sizes WHERE column_name = 'seller_type'), 0) AS seller_type_index,
  coalesce(vt.idx, (SELECT CAST(size AS DOUBLE) FROM sizes WHERE column_name = 'transmission'), 0) AS transmission_index,
  coalesce(vo.idx, (SELECT CAST(size AS DOUBLE) FROM sizes WHERE column_name = 'owner'), 0) AS owner_index,
  c.selling_price, c.year, c.km_driven, c.mileage, c.engine, c.max_power, c.seats
FROM clean c
LEFT JOIN vocab vf ON vf.column_name = 'fuel' AND vf.value = c.fuel
LEFT JOIN vocab vs ON vs.column_name = 'seller_type' AND vs.value = c.seller_type
LEFT JOIN vocab vt ON vt.column_name = 'transmission' AND vt.value = c.transmission
LEFT JOIN vocab vo ON vo.column_name = 'owner' AND vo.value = c.owner
"""
