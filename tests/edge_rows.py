"""A small made-up event export covering the edge cases of typing and features.

Rows cover both ends of the morning range and of the outcome window, a
weekend, a duplicate row, NULL keys, failed casts, an unknown event type,
category paths of depth 1, 2 and 5, a product that changes category, and a
price that a binary float cannot hold.
"""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from clickmart.schema import BRONZE_SCHEMA, RAW_COLUMNS

EDGE_CSV = """\
2019-10-05 06:00:00 UTC,view,10,100,electronics.phone,acme,100.00,1,s1
2019-10-05 11:59:59 UTC,cart,10,100,electronics.phone,acme,100.00,1,s1
2019-10-05 12:00:00 UTC,purchase,10,100,electronics.phone,acme,100.00,1,s1
2019-10-07 05:59:59 UTC,view,20,200,home.kitchen.oven.gas.xl,,50.50,1,s2
2019-10-07 09:00:00 UTC,view,30,300,,,10.00,2,
2019-10-07 09:00:00 UTC,view,30,300,,,10.00,2,
2019-10-07 10:00:00 UTC,remove_from_cart,10,101,gadgets.phone,acme,oops,,s4
2019-10-31 23:59:59 UTC,purchase,40,400,toys,zed,131072.01,3,s3
2019-11-01 00:00:00 UTC,purchase,10,101,gadgets.phone,acme,90.00,1,s5
2019-11-15 08:00:00 UTC,view,20,200,home.kitchen.oven.gas.xl,,50.50,4,s8
2019-11-30 23:59:59 UTC,view,40,400,toys,zed,5.00,3,s6
2019-12-01 00:00:00 UTC,purchase,30,300,,,10.00,2,s7
not-a-time,view,x,100,electronics.phone,acme,1.00,5,s9
"""

LOADED_AT = dt.datetime(2019, 12, 2, tzinfo=dt.timezone.utc)


def edge_bronze(spark: SparkSession) -> DataFrame:
    rows = []
    for line in EDGE_CSV.strip().splitlines():
        values = [v if v != "" else None for v in line.split(",")]
        rows.append(tuple(values) + (LOADED_AT,))
    assert all(len(r) == len(RAW_COLUMNS) + 1 for r in rows)
    return spark.createDataFrame(rows, BRONZE_SCHEMA)
