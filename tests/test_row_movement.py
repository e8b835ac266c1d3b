"""How often, and how much of, event rows are moved between tasks."""

import datetime as dt

import pytest

from clickmart.operators import audits, facts, related
from clickmart.operators.refine import dedup_events, to_silver
from clickmart.plans import incremental
from tests.edge_rows import edge_bronze


@pytest.fixture
def plan(capsys):
    def lines(df):
        capsys.readouterr()
        df.explain()
        return [line for line in capsys.readouterr().out.splitlines() if line.strip()]

    return lines


def _moves(lines):
    return [k for k, line in enumerate(lines) if "Exchange hashpartitioning" in line]


def test_copies_of_rows_are_brought_together_once(spark, plan):
    lines = plan(audits.duplicate_load_report(edge_bronze(spark)))
    assert len(_moves(lines)) == 1


def test_events_are_dealt_out_before_they_are_grouped(spark, plan):
    lines = plan(dedup_events(to_silver(edge_bronze(spark))))
    # Later steps stand further up.
    assert len(_moves(lines)) == 1 and _moves(lines)[0] > max(k for k, line in enumerate(lines) if "Aggregate" in line)


def test_ids_of_a_product_day_are_counted_where_its_events_lie(spark, plan):
    lines = plan(facts.fact_product_daily(to_silver(edge_bronze(spark)), extended=True))
    assert len(_moves(lines)) == 1 and _moves(lines)[0] > max(k for k, line in enumerate(lines) if "Aggregate" in line)


def test_touched_dates_go_to_the_events(spark, plan):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        lines = plan(incremental.incremental_silver(to_silver(edge_bronze(spark)), dt.datetime(2019, 10, 1, tzinfo=dt.timezone.utc)))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert any("BroadcastHashJoin" in line for line in lines) and not any("SortMergeJoin" in line for line in lines)


def test_viewed_products_are_not_sent_to_find_long_sessions(spark, plan):
    lines = plan(related.related_products(to_silver(edge_bronze(spark))))
    assert not any("LeftAnti" in line for line in lines)
    # A pair of products is counted once, not once for each of the two.
    assert any("low#" in lines[k] and "high#" in lines[k] for k in _moves(lines))
