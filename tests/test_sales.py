"""Sales reports against reference SQL, on plain and on odd tables."""

from __future__ import annotations

import pytest

from loomwork.plans import sales
from oracle import assert_same

CASES = [
    (sales.customer_sales_ranking, sales.CUSTOMER_SALES_RANKING_SQL),
    (sales.sales_calendar, sales.SALES_CALENDAR_SQL),
    (sales.brand_price_returns, sales.BRAND_PRICE_RETURNS_SQL),
    (sales.orders_export_pages, sales.ORDERS_EXPORT_PAGES_SQL),
    (sales.customer_segment_encoding, sales.CUSTOMER_SEGMENT_ENCODING_SQL),
]


@pytest.mark.parametrize("folder", ["sf_mid", "odd_dir"])
@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_matches_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same(job(spark, data_dir), sql, data_dir)
