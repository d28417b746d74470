"""Verify that the first README example runs as written."""

import re
from decimal import Decimal
from pathlib import Path

from tests.support.compare import assert_rows


def test_readme_example_builds_warehouse(catalog, deliver):
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    orders_csv, example_code = (
        re.search(rf"```{lang}\n(.*?)```", readme, re.DOTALL)[1]
        for lang in ("csv", "python")
    )
    deliver("landing/orders/monday.csv", orders_csv)
    exec(example_code.replace("/data/shop", catalog.root), {})
    assert_rows(
        catalog["revenue_by_buyer"].read().select("buyer", "revenue"),
        ("Ann", Decimal("20.00")),
    )
