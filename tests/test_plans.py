"""Physical plans stay on the JVM: no Python evaluation nodes in any job's plan."""

import pytest

from tabreg import jobs

JOBS = [
    jobs.clean_listings, jobs.extract_numbers, jobs.incomplete_listings, jobs.validate_listings,
    jobs.describe_listings, jobs.null_profile, jobs.category_vocabulary, jobs.encode_listing_categories,
    jobs.assemble_listing_features, jobs.request_features, jobs.unseen_request_categories,
    jobs.scan_feed, jobs.coerce_feed_integers, jobs.clean_feed_listings, jobs.feed_file_quality,
    jobs.listing_text_cardinality, jobs.clean_listing_quantiles, jobs.split_listings_random,
    jobs.split_listings_by_key, jobs.batch_score_requests,
]


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_plan_has_no_python_evaluation(spark, small_dir, capsys, job):
    df = job(spark, small_dir)
    capsys.readouterr()
    df.explain("formatted")
    plan = capsys.readouterr().out
    assert "EvalPython" not in plan and "PythonUDF" not in plan and "MapInPandas" not in plan


def test_cleaning_pushes_null_tests_and_prunes_columns(spark, small_dir, capsys):
    capsys.readouterr()
    jobs.validate_listings(spark, small_dir).explain("formatted")
    plan = capsys.readouterr().out
    assert "PushedFilters: [IsNotNull(year), IsNotNull(selling_price), IsNotNull(km_driven)]" in plan
    read_schema = [line for line in plan.splitlines() if line.startswith("ReadSchema")][0]
    assert "car_name" not in read_schema and "source_file" not in read_schema
    assert plan.count("regexp_extract(") == 3
