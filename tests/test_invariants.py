"""Relations that must hold between reports, and stability under repartitioning."""

from __future__ import annotations

import os
from decimal import Decimal

from ledgerlens.plans import cards, commerce, folder_reports
from ledgerlens.sources.loader import read_named
from tests.compare import normalized


def test_retention_forms_agree(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    a = {(r.year, r.month): r.retained_users for r in folder_reports.monthly_retention(spark, root).collect()}
    b = {r.month: r.retained_users for r in folder_reports.monthly_retention_by_start(spark, root).collect()}
    assert {f"{y:04d}-{m:02d}-01": n for (y, m), n in a.items()} == b


def test_shares_add_to_about_100(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    for df, column in ((folder_reports.category_chargeback_rate(spark, root), "chargeback_rate"),
                       (folder_reports.category_revenue_share(spark, root), "category_contribution")):
        rows = df.collect()
        assert abs(sum(r[column] for r in rows) - 100) <= 0.005 * len(rows) + 1e-9


def test_growth_forms_are_negations_without_orphans(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    orders = read_named(spark, root, "shop_orders").filter("order_date IS NOT NULL")
    lines = read_named(spark, root, "shop_order_lines").join(orders.select("order_id").distinct(), "order_id", "left_semi")
    up = {(r.year, r.month): r.growth for r in commerce.revenue_growth_mom(lines, orders).collect()}
    down = {(r.year, r.month): r.sales_growth for r in commerce.sales_growth(lines, orders).collect()}
    assert up.keys() == down.keys()
    assert all((up[k] is None and down[k] is None) or up[k] == -down[k] for k in up)


def test_revenue_totals_agree(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    by_month = sum(r.revenue or 0 for r in folder_reports.monthly_revenue(spark, root).collect())
    by_year = sum(r.revenue or 0 for r in folder_reports.yearly_revenue(spark, root).collect())
    assert abs(by_month - by_year) <= Decimal("0.01") * 20
    lines = read_named(spark, root, "shop_order_lines")
    line_total = lines.selectExpr("sum(quantity * unit_price) AS v").collect()[0].v
    by_product = sum(r.revenue or 0 for r in folder_reports.product_revenue(spark, root).collect())
    assert abs(by_product - line_total) <= Decimal("0.01") * 3000


def test_results_do_not_depend_on_partitioning(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    pay = read_named(spark, root, "card_payments")
    merch = read_named(spark, root, "card_merchants")
    flags = read_named(spark, root, "card_fraud_flags")
    for build in (lambda p: cards.user_spend_spikes(p),
                  lambda p: cards.merchant_fraud_counts(merch, p, flags),
                  lambda p: cards.monthly_retention(p)):
        assert normalized(build(pay).collect()) == normalized(build(pay.repartition(13, "user_id")).collect())


def test_approximate_users_within_five_percent(spark, data_dir):
    for table_set in ("sf0.01", "odd"):
        root = os.path.join(data_dir, table_set)
        exact = {(r.year, r.month): r.active_users for r in folder_reports.monthly_active_users(spark, root).collect()}
        approx = {(r.year, r.month): r.active_users_estimate
                  for r in folder_reports.monthly_active_users_approx(spark, root).collect()}
        assert exact.keys() == approx.keys()
        for k, n in exact.items():
            assert abs(approx[k] - n) <= 0.05 * n
