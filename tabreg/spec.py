"""Column roles and declared schemas of the used-car price model.

Every operator in the package takes a :class:`ListingSpec` instead of hard-coding
column names, so the same code cleans, checks and models any table that follows
the same pattern (a key, a numeric label, unit-bearing text columns, integer
columns and categories).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T


@dataclass(frozen=True)
class ListingSpec:
    """Roles of the columns of a priced-listings table."""

    key: str = "listing_id"
    key_type: str = "bigint"
    label: str = "selling_price"
    # Text columns that carry a number followed by a unit ("23.4 kmpl").
    unit_columns: tuple[str, ...] = ("mileage", "engine", "max_power")
    # Columns typed as 32-bit integers after cleaning.
    integer_columns: tuple[str, ...] = ("year", "selling_price", "km_driven", "seats")
    # A NULL (or NaN) in any of these drops the row during cleaning.
    critical_columns: tuple[str, ...] = (
        "year", "selling_price", "km_driven", "mileage", "engine", "max_power",
    )
    # Columns the quality report expects, in report order.
    required_columns: tuple[str, ...] = (
        "year", "selling_price", "km_driven", "fuel", "seller_type", "transmission",
        "owner", "mileage", "engine", "max_power", "seats",
    )
    numeric_features: tuple[str, ...] = (
        "year", "km_driven", "mileage", "engine", "max_power", "seats",
    )
    categorical_columns: tuple[str, ...] = ("fuel", "seller_type", "transmission", "owner")
    # First maximal run of ASCII digits and dots is the number of a unit text.
    number_pattern: str = "[0-9.]+"
    index_suffix: str = "_index"
    features_column: str = "features"
    prediction_column: str = "prediction"

    @property
    def index_columns(self) -> tuple[str, ...]:
        return tuple(f"{c}{self.index_suffix}" for c in self.categorical_columns)

    @property
    def feature_columns(self) -> tuple[str, ...]:
        """Feature vector layout: the numbers, then the category indexes."""
        return self.numeric_features + self.index_columns


@dataclass(frozen=True)
class RegressionParams:
    """Elastic-net settings of the price model."""

    max_iter: int = 100
    reg_param: float = 0.3
    elastic_net_param: float = 0.8


@dataclass(frozen=True)
class SplitParams:
    """Train/test split settings: the test share and the seed."""

    test_fraction: float = 0.2
    seed: int = 42


LISTINGS = ListingSpec()
PRICE_MODEL = RegressionParams()
SPLIT = SplitParams()

# Field order of a delivered partner CSV record.
FEED_RECORD_FIELDS: tuple[str, ...] = (
    "listing_id", "car_name", "year", "selling_price", "km_driven", "fuel",
    "seller_type", "transmission", "owner", "mileage", "engine", "max_power", "seats",
)

LISTINGS_SCHEMA = T.StructType([
    T.StructField("listing_id", T.LongType()),
    T.StructField("car_name", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("selling_price", T.IntegerType()),
    T.StructField("km_driven", T.IntegerType()),
    T.StructField("fuel", T.StringType()),
    T.StructField("seller_type", T.StringType()),
    T.StructField("transmission", T.StringType()),
    T.StructField("owner", T.StringType()),
    T.StructField("mileage", T.StringType()),
    T.StructField("engine", T.StringType()),
    T.StructField("max_power", T.StringType()),
    T.StructField("seats", T.IntegerType()),
    T.StructField("listed_at", T.TimestampType()),
    T.StructField("ingested_at", T.TimestampType()),
    T.StructField("source_file", T.StringType()),
])

FEED_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

REQUESTS_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("car_name", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("km_driven", T.IntegerType()),
    T.StructField("fuel", T.StringType()),
    T.StructField("seller_type", T.StringType()),
    T.StructField("transmission", T.StringType()),
    T.StructField("owner", T.StringType()),
    T.StructField("mileage", T.StringType()),
    T.StructField("engine", T.StringType()),
    T.StructField("max_power", T.StringType()),
    T.StructField("seats", T.IntegerType()),
    T.StructField("channel", T.StringType()),
])

# Raw partner records: every field is text until cleaning types it.
FEED_RECORD_SCHEMA = T.StructType(
    [T.StructField(name, T.StringType()) for name in FEED_RECORD_FIELDS]
)

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "car_listings": LISTINGS_SCHEMA,
    "listing_feed": FEED_SCHEMA,
    "score_requests": REQUESTS_SCHEMA,
}
