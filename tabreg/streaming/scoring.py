"""Price requests as they arrive with a saved model."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from tabreg.plans.scoring import score_requests
from tabreg.sources.models import load_model
from tabreg.spec import LISTINGS, REQUESTS_SCHEMA, ListingSpec
from tabreg.streaming.common import append_to_files, read_landing


def score_requests_stream(spark: SparkSession, model_path: str, landing_dir: str, output_dir: str,
                          checkpoint_dir: str, spec: ListingSpec = LISTINGS,
                          max_files_per_trigger: int | None = None,
                          until_caught_up: bool = True) -> StreamingQuery:
    """Load the saved model once and append ``(request_id, requested_at, prediction)``
    for every arriving request with all numeric features present.

    Scoring is row-local, so requests arriving out of order are scored like any
    other and the stream keeps no state.
    """
    model = load_model(model_path)
    requests = read_landing(spark, landing_dir, REQUESTS_SCHEMA, max_files_per_trigger)
    scored = score_requests(model, requests, spec, keep=("request_id", "requested_at"))
    return append_to_files(scored, output_dir, checkpoint_dir, until_caught_up)
