import pytest

from stratum.plans import bookings as B
from stratum.plans import reference_sql
from stratum.plans import sales as S

from .compare import assert_same_rows
from .conftest import duck


@pytest.mark.parametrize("name,job", [
    ("sales_global", S.sales_global_job),
    ("sales_by_brand", S.sales_by_brand_job),
    ("sales_by_country_quarter", S.sales_by_country_quarter_job),
    ("masked_order_contacts", S.masked_order_contacts_job),
    ("bookings_enriched", B.bookings_enriched_job),
    ("bookings_per_hotel_day", B.bookings_per_hotel_day_job),
    ("booking_cost_trend", B.booking_cost_trend_job),
    ("costliest_hotel", B.costliest_hotel_job),
])
def test_matches_sql(spark, odd_dir, name, job):
    assert_same_rows(job(spark, odd_dir), duck(odd_dir).execute(reference_sql(name)).fetchall())


def test_moving_average_blocks_equal_plain_window(spark, odd_dir):
    enriched = B.bookings_enriched_job(spark, odd_dir)
    small_blocks = B.booking_cost_trend(enriched, block_rows=37)
    assert_same_rows(small_blocks, duck(odd_dir).execute(reference_sql("booking_cost_trend")).fetchall())


def test_global_sales_job_is_rerunnable(spark, odd_dir):
    from stratum.session import work_dir
    from stratum.sources.tables import read_stored
    out = work_dir(spark, "sales_test")
    orders = S._orders(spark, odd_dir)
    S.global_sales_load(spark, orders, out)
    first = read_stored(spark, f"{out}/global_sales").count()
    S.global_sales_load(spark, orders, out)
    assert read_stored(spark, f"{out}/global_sales").count() == first
    landed = S.sales_landing(spark, orders, f"{out}/landing")
    assert landed.count() == orders.count()
    rows = read_stored(spark, f"{out}/global_sales")
    assert rows.count() == rows.distinct().count()


def test_masks(spark, odd_dir):
    admin = S.masked_order_contacts_job(spark, odd_dir, role="SALES_ADMIN")
    assert admin.exceptAll(S._orders(spark, odd_dir)).count() == 0
    masked = S.masked_customers_job(spark, odd_dir)
    assert masked.where("c_acctbal != 0 or c_acctbal is null").count() == 0
    clear = S.masked_customers_job(spark, odd_dir, role="MARKET_ADMIN")
    assert clear.exceptAll(spark.read.parquet(f"{odd_dir}/customer.parquet")).count() == 0
