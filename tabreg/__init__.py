"""tabreg: a Spark-native pipeline from messy listing tables to an evaluated price model.

Load and stage tables or partner CSV lines, read numbers out of unit-bearing text,
drop incomplete rows, profile and validate, encode categories and assemble
features, split reproducibly, fit an elastic-net regression, and report
predictions, errors, RMSE and R². Batch and streaming jobs share the operators.
"""

from tabreg.spec import LISTINGS, PRICE_MODEL, SPLIT, ListingSpec, RegressionParams, SplitParams

__all__ = ["LISTINGS", "PRICE_MODEL", "SPLIT", "ListingSpec", "RegressionParams", "SplitParams"]
