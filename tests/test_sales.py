import datetime as dt

import pytest


def _orders(spark, rows):
    schema = (
        "row_id bigint, order_id string, order_date string, category string, sub_category string, "
        "segment string, sales double, profit double"
    )
    return spark.createDataFrame(rows, schema)


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_narrow_jobs_read_only_their_columns(spark, sf0001):
    from kestrel.plans import pricing

    plan = _plan(pricing.quarantined_price_requests(spark, sf0001))
    read = plan[plan.index("ReadSchema: "):].split("\n")[0]
    assert read == "ReadSchema: struct<request_id:bigint,year:string,present_price:string,kms_driven:string,owner:string>"
