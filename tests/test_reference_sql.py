"""Every job with an exact result equals its reference SQL run by DuckDB on the same tables."""

import pytest

from comparing import duck, same_rows
from tabreg import jobs

CASES = {
    "clean": (jobs.clean_listings, jobs.CLEAN_LISTINGS_SQL),
    "numbers": (jobs.extract_numbers, jobs.LISTING_NUMBERS_SQL),
    "incomplete": (jobs.incomplete_listings, jobs.INCOMPLETE_LISTINGS_SQL),
    "row_count": (jobs.row_count, jobs.LISTING_ROW_COUNT_SQL),
    "schema": (jobs.schema_report, jobs.LISTING_SCHEMA_SQL),
    "null_profile": (jobs.null_profile, jobs.NULL_PROFILE_SQL),
    "validate": (jobs.validate_listings, jobs.VALIDATE_LISTINGS_SQL),
    "validate_requests": (jobs.validate_requests, jobs.VALIDATE_REQUESTS_SQL),
    "missing_columns": (jobs.missing_request_columns, jobs.MISSING_REQUEST_COLUMNS_SQL),
    "describe": (jobs.describe_listings, jobs.DESCRIBE_LISTINGS_SQL),
    "price_guide": (jobs.price_guide, jobs.PRICE_GUIDE_SQL),
    "comparable_listings": (jobs.comparable_listings, jobs.COMPARABLE_LISTINGS_SQL),
    "vocabulary": (jobs.category_vocabulary, jobs.CATEGORY_VOCABULARY_SQL),
    "indexes": (jobs.encode_listing_categories, jobs.LISTING_CATEGORY_INDEXES_SQL),
    "features": (jobs.assemble_listing_features, jobs.LISTING_FEATURES_SQL),
    "request_features": (jobs.request_features, jobs.REQUEST_FEATURES_SQL),
    "unseen": (jobs.unseen_request_categories, jobs.UNSEEN_REQUEST_CATEGORIES_SQL),
    "feed_records": (jobs.scan_feed, jobs.FEED_RECORDS_SQL),
    "feed_integers": (jobs.coerce_feed_integers, jobs.FEED_INTEGERS_SQL),
    "clean_feed": (jobs.clean_feed_listings, jobs.CLEAN_FEED_LISTINGS_SQL),
    "feed_quality": (jobs.feed_file_quality, jobs.FEED_FILE_QUALITY_SQL),
}


@pytest.mark.parametrize("tables", ["odd", "sf0.001"])
@pytest.mark.parametrize("case", sorted(CASES))
def test_job_equals_reference_sql(spark, data_root, tables, case):
    job, sql = CASES[case]
    folder = f"{data_root}/{tables}"
    assert same_rows(job(spark, folder).collect(), duck(folder).execute(sql).fetchall())


def test_daily_counts_equal_reference_sql(spark, odd_dir):
    from tabreg.sources.tables import read_listings
    from tabreg.streaming.listings import daily_counts
    got = daily_counts(read_listings(spark, odd_dir)).collect()
    assert same_rows(got, duck(odd_dir).execute(jobs.DAILY_QUALITY_SQL).fetchall())
