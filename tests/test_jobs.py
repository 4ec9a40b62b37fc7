import math

import pytest

from comparing import duck, multiset
from tabreg import jobs
from tabreg.operators.cleaning import CLEAN_LISTINGS_SQL, clean
from tabreg.plans.training import DataQualityError, train_and_evaluate
from tabreg.sources.staging import stage_table
from tabreg.sources.tables import read_listings


def test_train_and_evaluate_laws(spark, small_dir):
    row = jobs.train_and_evaluate(spark, small_dir).first()
    assembled = jobs.assemble_listing_features(spark, small_dir).count()
    assert row["train_rows"] + row["test_rows"] == assembled
    n = assembled
    assert abs(row["test_rows"] / n - 0.2) <= 4 * math.sqrt(0.16 / n)
    assert row["rmse"] > 0 and row["r2"] is not None


def test_training_stops_on_empty_or_missing_columns(spark, small_dir):
    raw = read_listings(spark, small_dir)
    with pytest.raises(DataQualityError):
        train_and_evaluate(raw.limit(0))
    with pytest.raises(DataQualityError):
        train_and_evaluate(raw.drop("owner"))


def test_train_from_feed_laws(spark, small_dir):
    row = jobs.train_from_feed(spark, small_dir).first()
    clean_rows = jobs.clean_feed_listings(spark, small_dir)
    ready = clean_rows.where("selling_price IS NOT NULL AND year IS NOT NULL AND km_driven IS NOT NULL "
                             "AND seats IS NOT NULL").count()
    assert row["clean_rows"] == clean_rows.count()
    assert row["train_rows"] + row["test_rows"] == ready


def test_full_training_run_summary_and_reports(spark, small_dir, scratch):
    from tabreg.plans.training import full_training_run
    raw = read_listings(spark, small_dir)
    run = full_training_run(raw, f"{scratch}/model", f"{scratch}/reports")
    s = run.summary.first()
    assert s["raw_rows"] >= s["clean_rows"] >= s["train_rows"] + s["test_rows"]
    assert s["feature_count"] == 10 and s["model_path"] == f"{scratch}/model"
    assert run.reports["raw_preview"].count() == 10
    assert run.reports["coefficients"].count() == 11
    assert run.reports["test_errors"].count() == s["test_rows"]
    assert run.reports["clean_nulls"].count() == 11
    again = full_training_run(raw, f"{scratch}/model", f"{scratch}/reports")
    assert again.summary.first()["clean_rows"] == s["clean_rows"]


def test_batch_scores_equal_attributes_equally(spark, small_dir):
    scored = jobs.batch_score_requests(spark, small_dir)
    requests = spark.read.parquet(f"{small_dir}/score_requests.parquet")
    attrs = [c for c in requests.columns if c not in ("request_id", "requested_at", "channel")]
    joined = scored.join(requests, "request_id")
    spread = joined.groupBy(*attrs).agg({"prediction": "max"}).withColumnRenamed("max(prediction)", "hi") \
        .join(joined.groupBy(*attrs).agg({"prediction": "min"}).withColumnRenamed("min(prediction)", "lo"), attrs, "left")
    assert spread.where("hi <> lo").count() == 0
    features = jobs.request_features(spark, small_dir)
    assert scored.count() == features.count()


def test_request_features_refit_gives_same_rows(spark, small_dir):
    a = jobs.request_features(spark, small_dir).collect()
    b = jobs.request_features(spark, small_dir).collect()
    assert multiset(a) == multiset(b)


def test_unseen_categories_match_sql(spark, odd_dir):
    got = jobs.unseen_request_categories(spark, odd_dir).collect()
    sql = f"""
    WITH clean AS ({CLEAN_LISTINGS_SQL}),
    known AS (SELECT 'fuel' c, fuel v FROM clean UNION SELECT 'seller_type', seller_type FROM clean
              UNION SELECT 'transmission', transmission FROM clean UNION SELECT 'owner', owner FROM clean),
    asked AS (SELECT 'fuel' c, fuel v FROM score_requests UNION ALL SELECT 'seller_type', seller_type FROM score_requests
              UNION ALL SELECT 'transmission', transmission FROM score_requests UNION ALL SELECT 'owner', owner FROM score_requests)
    SELECT c, v, count(*) FROM asked WHERE v IS NOT NULL AND (c, v) NOT IN (SELECT (c, v) FROM known WHERE v IS NOT NULL)
    GROUP BY c, v"""
    expected = duck(odd_dir).execute(sql).fetchall()
    assert multiset(got) == multiset(expected)
    assert any(r["value"] == "Hybrid" for r in got)


def test_stage_twice_leaves_one_copy(spark, small_dir, scratch):
    raw = read_listings(spark, small_dir)
    stage_table(raw, "staging_test", "listings", f"{scratch}/ns")
    staged = stage_table(raw, "staging_test", "listings", f"{scratch}/ns")
    assert multiset(staged.collect()) == multiset(raw.collect())
    assert staged.schema == raw.schema


def test_model_roundtrip_matches_predict(spark, small_dir):
    reloaded = {(r[0], r[1]): r[2] for r in jobs.model_roundtrip(spark, small_dir).collect()}
    fresh = {(r[0], r[1]): r[3] for r in jobs.predict_listings(spark, small_dir).collect()}
    assert reloaded.keys() == fresh.keys()
    for k, v in fresh.items():
        assert reloaded[k] == pytest.approx(v, rel=1e-6, abs=1e-3)


def test_clean_rows_match_sql_at_small_scale(spark, small_dir):
    got = clean(read_listings(spark, small_dir)).collect()
    assert multiset(got) == multiset(duck(small_dir).execute(CLEAN_LISTINGS_SQL).fetchall())


def test_key_split_training_is_reproducible_across_layouts(spark, small_dir):
    from tabreg.operators.splits import split_by_key
    raw = read_listings(spark, small_dir)
    a = train_and_evaluate(raw, split_key="listing_id")
    b = train_and_evaluate(raw.repartition(5, "car_name"), split_key="listing_id")
    assert (a.train_rows, a.test_rows) == (b.train_rows, b.test_rows)
    assert a.rmse == pytest.approx(b.rmse, rel=1e-6)
    cleaned = clean(raw).where("seats IS NOT NULL")
    sides = split_by_key(cleaned, "listing_id").groupBy("side").count().collect()
    assert {r["side"]: r["count"] for r in sides}["test"] == a.test_rows


def test_held_out_errors_cover_the_test_side(spark, small_dir):
    errors = jobs.held_out_prediction_errors(spark, small_dir)
    run = jobs.train_and_evaluate(spark, small_dir).first()
    rows = errors.collect()
    assert errors.columns == ["listing_id", "ingested_at", "car_name", "selling_price", "prediction", "error"]
    assert len(rows) == run["test_rows"]
    assert all(r["error"] == abs(r["selling_price"] - r["prediction"]) for r in rows)
    assert all(r["prediction"] == round(r["prediction"]) for r in rows)
