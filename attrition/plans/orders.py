"""Jobs over dated orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from attrition.operators import orders
from attrition.sources.tables import read_table


def labelled_snapshots_from_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training table of monthly customer behaviour with the label that 30 days later gave."""
    kept = read_table(spark, tables_dir, "orders").select("o_orderkey", "o_custkey", "o_orderdate", "o_totalprice")
    return orders.labelled_snapshots(kept, read_table(spark, tables_dir, "lineitem").select("l_orderkey", "l_returnflag", "l_shipdate"))


def behaviour_trends_from_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month-to-month behaviour for the rows of the training table."""
    return orders.behaviour_trends(read_table(spark, tables_dir, "orders").select("o_custkey", "o_orderdate", "o_totalprice"))


#: The labelled snapshots in DuckDB, from a join of every snapshot date with its orders.
LABELLED_SNAPSHOTS_FROM_ORDERS_SQL = """
WITH o AS (SELECT * FROM orders WHERE o_custkey IS NOT NULL AND o_orderdate IS NOT NULL),
s AS (SELECT unnest(generate_series(date_trunc('month',(SELECT min(o_orderdate) FROM o)), (SELECT max(o_orderdate) FROM o), INTERVAL 1 MONTH)) AS snap),
d AS (SELECT snap FROM s WHERE snap >= (SELECT min(o_orderdate) FROM o)+INTERVAL 90 DAY AND snap <= (SELECT max(o_orderdate) FROM o)-INTERVAL 30 DAY),
r AS (SELECT l_orderkey, min(l_shipdate) AS ret FROM lineitem WHERE l_returnflag='R' GROUP BY 1),
f AS (SELECT o_custkey, min(o_orderdate) AS first FROM o GROUP BY 1)
SELECT CAST(snap AS DATE) AS snapshot_date, o.o_custkey AS customer_id, count(*) AS purchases, sum(CASE WHEN isnan(o_totalprice) THEN 0 ELSE coalesce(o_totalprice,0) END) AS total_spend,
 sum(CASE WHEN isnan(o_totalprice) THEN 0 ELSE coalesce(o_totalprice,0) END)/count(*) AS average_amount, count(*) FILTER (ret < snap) AS returns,
 floor(epoch(snap-max(o_orderdate))/86400)::BIGINT AS days_since_last_purchase, floor(epoch(snap-any_value(first))/86400/365)::BIGINT AS years_as_customer,
 NOT EXISTS (SELECT 1 FROM o p WHERE p.o_custkey=o.o_custkey AND p.o_orderdate>=snap AND p.o_orderdate<snap+INTERVAL 30 DAY) AS lost
FROM d JOIN o ON o_orderdate >= snap-INTERVAL 90 DAY AND o_orderdate < snap LEFT JOIN r ON l_orderkey=o_orderkey JOIN f ON f.o_custkey=o.o_custkey
GROUP BY snap, o.o_custkey
"""

#: The behaviour trends in DuckDB, from a join of every snapshot date with all earlier orders.
BEHAVIOUR_TRENDS_FROM_ORDERS_SQL = """
WITH o AS (SELECT o_custkey, o_orderdate, CASE WHEN NOT isnan(o_totalprice) THEN o_totalprice END AS price
           FROM orders WHERE o_custkey IS NOT NULL AND o_orderdate IS NOT NULL),
s AS (SELECT unnest(generate_series(date_trunc('month',(SELECT min(o_orderdate) FROM o)), (SELECT max(o_orderdate) FROM o), INTERVAL 1 MONTH)) AS snap),
d AS (SELECT snap FROM s WHERE snap >= (SELECT min(o_orderdate) FROM o)+INTERVAL 90 DAY AND snap <= (SELECT max(o_orderdate) FROM o)-INTERVAL 30 DAY),
e AS (SELECT snap, o.*, avg(price) OVER (PARTITION BY snap, o_custkey) + 0.001 AS bar FROM d JOIN o ON o_orderdate < snap)
SELECT CAST(snap AS DATE) AS snapshot_date, o_custkey AS customer_id,
 count(*) FILTER (o_orderdate >= snap-INTERVAL 30 DAY) AS orders_1,
 count(*) FILTER (o_orderdate >= snap-INTERVAL 60 DAY AND o_orderdate < snap-INTERVAL 30 DAY) AS orders_2,
 count(*) FILTER (o_orderdate >= snap-INTERVAL 90 DAY AND o_orderdate < snap-INTERVAL 60 DAY) AS orders_3,
 coalesce(sum(price) FILTER (o_orderdate >= snap-INTERVAL 30 DAY), 0) AS spend_1,
 coalesce(sum(price) FILTER (o_orderdate >= snap-INTERVAL 60 DAY AND o_orderdate < snap-INTERVAL 30 DAY), 0) AS spend_2,
 coalesce(sum(price) FILTER (o_orderdate >= snap-INTERVAL 90 DAY AND o_orderdate < snap-INTERVAL 60 DAY), 0) AS spend_3,
 round(spend_1 - spend_2, 2) AS spend_change,
 floor(epoch(snap-max(o_orderdate) FILTER (price > bar))/86400)::BIGINT AS days_since_high_value
FROM e GROUP BY snap, o_custkey HAVING max(o_orderdate) >= snap-INTERVAL 90 DAY
"""
