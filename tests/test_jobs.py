"""Load and report jobs write exact tables, and a rerun replaces rather than appends."""

from __future__ import annotations

import os
import subprocess
import sys

from ledgerlens.operators.versions import publish
from ledgerlens.plans import commerce, folder_reports, jobs
from ledgerlens.sources.loader import read_named
from tests.compare import normalized


def _location(scratch, name):
    return os.path.join(scratch, f"{name}.db")


def test_load_keeps_every_row(spark, data_dir, scratch):
    root = os.path.join(data_dir, "odd")
    jobs.ensure_database(spark, "load_test", _location(scratch, "load_test"))
    got = {r.table_name: r.row_count for r in jobs.load_commerce_tables(spark, root, "load_test").collect()}
    for name, count in got.items():
        source = read_named(spark, root, name)
        assert count == source.count()
        assert normalized(spark.table(f"load_test.{name}").collect()) == normalized(source.collect())


def test_report_job_writes_each_report_and_rerun_replaces(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.001")
    jobs.ensure_database(spark, "report_test", _location(scratch, "report_test"))
    first = {r.report: r.row_count for r in jobs.commerce_report_job(spark, root, "report_test").collect()}
    second = {r.report: r.row_count for r in jobs.commerce_report_job(spark, root, "report_test").collect()}
    assert len(first) == 18 and first == second
    for name, count in second.items():
        assert spark.table(f"report_test.{name}").count() == count
    orders = read_named(spark, root, "shop_orders")
    lines = read_named(spark, root, "shop_order_lines")
    want = commerce.revenue_growth_mom(lines, orders).collect()
    assert normalized(spark.table("report_test.revenue_growth_mom").collect()) == normalized(want)


def test_scheme_and_card_jobs_cover_all_reports(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.001")
    jobs.ensure_database(spark, "scheme_job", _location(scratch, "scheme_job"))
    jobs.ensure_database(spark, "card_job", _location(scratch, "card_job"))
    assert jobs.scheme_reliability_report_job(spark, root, "scheme_job").count() == 10
    assert jobs.card_activity_report_job(spark, root, "card_job").count() == 21


def _in_new_process(folder, *args):
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = os.environ | {"PYTHONPATH": repo, "PYSPARK_SUBMIT_ARGS": "--conf spark.ui.enabled=false pyspark-shell"}
    subprocess.run([sys.executable, "-m", "ledgerlens", *args], cwd=folder, env=env, check=True, timeout=300)


def test_links_audit_counts_and_keeps_lost_rows(spark, data_dir, scratch):
    root = os.path.join(data_dir, "odd")
    jobs.ensure_database(spark, "links_test", _location(scratch, "links_test"))
    found = {(row.child_table, row.link_column): row for row in jobs.table_links_audit_job(spark, root, "links_test").collect()}
    assert len(found) == 9
    for (child, column), row in found.items():
        rows = read_named(spark, root, child).collect()
        known = {parent[column] for parent in read_named(spark, root, row.parent_table).select(column).collect()}
        lost = [line for line in rows if line[column] is not None and line[column] not in known]
        assert (row.row_count, row.null_count, row.unmatched_count) == (len(rows), sum(line[column] is None for line in rows), len(lost))
        assert normalized(spark.table(f"links_test.unmatched_{child}_{column}").collect()) == normalized(lost)


def test_card_reports_share_passes_over_the_payments(spark, data_dir, scratch, monkeypatch):
    root = os.path.join(data_dir, "odd")
    jobs.ensure_database(spark, "card_passes", _location(scratch, "card_passes"))
    reads = []

    def noted(df, table):
        if not table.endswith(".card_payments"):
            reads.append(df._jdf.queryExecution().optimizedPlan().toString().count("card_passes.card_payments"))
        return publish(df, table)

    monkeypatch.setattr(jobs, "publish", noted)
    counts = {row.report: row.row_count for row in jobs.card_activity_report_job(spark, root, "card_passes").collect()}
    monkeypatch.undo()
    assert sum(reads) == 2
    for name in counts:
        assert normalized(spark.table(f"card_passes.{name}").collect()) == normalized(getattr(folder_reports, name)(spark, root).collect()), name
