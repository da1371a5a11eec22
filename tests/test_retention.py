"""Monthly retention against sets of users in plain Python."""

from __future__ import annotations

import os

from ledgerlens.plans import folder_reports
from ledgerlens.sources import read_named


def test_retained_users_are_those_seen_in_both_months(spark, data_dir):
    for name in ("sf0.01", "odd"):
        root = os.path.join(data_dir, name)
        seen = {}
        for row in read_named(spark, root, "card_payments").where("user_id is not null").select("user_id", "transaction_time").distinct().collect():
            seen.setdefault((row.transaction_time.year, row.transaction_time.month), set()).add(row.user_id)
        kept = {(year, month): len(users & seen.get((year + month // 12, month % 12 + 1), set())) for (year, month), users in seen.items()}
        kept = {month: users for month, users in kept.items() if users}
        assert {(row.year, row.month): row.retained_users for row in folder_reports.monthly_retention(spark, root).collect()} == kept
        by_start = {row.month: row.retained_users for row in folder_reports.monthly_retention_by_start(spark, root).collect()}
        assert by_start == {f"{year}-{month:02}-01": users for (year, month), users in kept.items()}
