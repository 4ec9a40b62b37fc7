"""DataFrame operators: cleaning, quality reports, sketches, features, splits, regression."""

from tabreg.operators.cleaning import (
    clean, coerce_integers, drop_incomplete, extract_numbers, incomplete_rows,
)
from tabreg.operators.features import (
    assemble, category_frequencies, category_vocabulary, encode_categories, feature_columns,
    feature_stages, fit_feature_stages, vocabulary_labels,
)
from tabreg.operators.quality import (
    describe, missing_columns, null_profile, preview, row_count, schema_report, validate,
)
from tabreg.operators.regression import (
    coefficient_report, fit_regression, metric_columns, predict, prediction_errors, price_model,
    regression_metrics,
)
from tabreg.operators.sketches import approx_distinct_counts, approx_quantiles
from tabreg.operators.splits import key_side, random_side, split_by_key, split_random

__all__ = [
    "clean", "coerce_integers", "drop_incomplete", "extract_numbers", "incomplete_rows",
    
    "assemble", "category_frequencies", "category_vocabulary", "encode_categories",
    "feature_columns", "feature_stages", "fit_feature_stages", "vocabulary_labels",
    "describe", "missing_columns", "null_profile", "preview", "row_count", "schema_report",
    "validate", "coefficient_report", "fit_regression", "metric_columns", "predict",
    "prediction_errors", "price_model", "regression_metrics", "approx_distinct_counts",
    "approx_quantiles", "key_side", "random_side", "split_by_key", "split_random",
]
