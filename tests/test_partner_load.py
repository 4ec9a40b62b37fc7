"""Loading partner records: what is loaded, what is quarantined, and running it again."""

import pytest

from comparing import duck, multiset, same_rows
from tabreg import jobs
from tabreg.plans.partner_load import load_partner_listings
from tabreg.sources.tables import read_feed


@pytest.mark.parametrize("tables", ["odd", "sf0.001"])
def test_loaded_rows_equal_reference_sql(spark, data_root, tables):
    folder = f"{data_root}/{tables}"
    for _ in range(2):
        loaded = jobs.load_partner_listings(spark, folder, "load_test").collect()
        assert same_rows(loaded, duck(folder).execute(jobs.PARTNER_LISTINGS_SQL).fetchall())
    reasons = dict(spark.table("load_test.quarantine").groupBy("reason").count().collect())
    assert set(reasons) == {"incomplete", "superseded"}
    assert len(loaded) + sum(reasons.values()) == jobs.scan_feed(spark, folder).count()


def test_reasons(spark, small_dir):
    rest = "Petrol,Dealer,Manual,First Owner,20 kmpl,998 CC,60 bhp,"
    lines = [(1, "drop/ann/x.csv", 1, "listing_id,car_name,year"), (2, "drop/ann/x.csv", 2, f"7,Old,2015,100,5,{rest}"),
             (3, "drop/ann/x.csv", 3, f"7, New ,2016.0,200,5,{rest}5"), (4, "x.csv", 1, f"7,Priceless,2016,N/A,5,{rest}5"),
             (5, "x.csv", 2, f",No number,2016,300,5,{rest}5"), (6, "x.csv", 3, "8,Short,2016"), (7, "drop/bo", 9, f"9,Alone,2016,1,5,{rest}")]
    loaded, quarantined = load_partner_listings(
        spark.createDataFrame(lines, read_feed(spark, small_dir).schema), "reasons_test")
    assert multiset(loaded.select("listing_id", "partner", "car_name", "year", "seats").collect()) == multiset(
        [(7, "ann", " New ", 2016, 5), (9, None, "Alone", 2016, None)])
    assert multiset(quarantined.select("line_id", "reason", "missing").collect()) == multiset([
        (2, "superseded", ""), (4, "incomplete", "selling_price"), (5, "incomplete", "listing_id"),
        (6, "incomplete", "selling_price,km_driven,mileage,engine,max_power")])
