"""The SQL statements give the same rows as the DataFrame jobs."""

import os

import pytest

from clickweave.plans import product_reports, session_reports, sql_forms
from clickweave.plans.common import shop_events

from compare import rows_of

DATAFRAME_JOBS = {
    "enrich_events_by_session": session_reports.enrich_events_by_session,
    "median_session_length_per_category": session_reports.median_session_length_per_category,
    "user_time_band_per_category": session_reports.user_time_band_per_category,
    "top_ten_products_per_category": product_reports.top_ten_products_per_category,
}


@pytest.mark.parametrize("job", sorted(sql_forms.STATEMENTS))
def test_sql_form_equals_dataframe_form(spark, data_root, job):
    table_dir = os.path.join(data_root, "odd")
    by_sql = sql_forms.register_and_run(spark, job, shop_events(spark, table_dir), "events_under_test")
    by_df = DATAFRAME_JOBS[job](spark, table_dir)
    assert by_sql.columns == by_df.columns
    assert rows_of(by_sql.toPandas()) == rows_of(by_df.toPandas())


def test_registering_again_replaces_the_view(spark, data_root):
    small = shop_events(spark, os.path.join(data_root, "sf0.001"))
    sql_forms.register_and_run(spark, "median_session_length_per_category", small.limit(0), "events_again")
    n = sql_forms.register_and_run(spark, "median_session_length_per_category", small, "events_again").count()
    assert n > 0
