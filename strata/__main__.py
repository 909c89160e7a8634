"""Command line: ``python -m strata refresh|quality|report ...``.

``refresh`` loads one delivered batch of CSV files through bronze, silver and gold
into a durable table store; ``quality`` prints the data-quality report of a store;
``report`` prints one sales report over a store's published star schema.
"""

from __future__ import annotations

import argparse
from datetime import UTC, datetime

from strata.plans import checks, loads, reports
from strata.session import build_session
from strata.sources.store import TableStore

REPORTS = {
    "revenue_by_category_country": lambda w: reports.revenue_by_category_country(w.sales_star),
    "revenue_by_month": lambda w: reports.revenue_by_month(w.fact_sales),
    "revenue_by_country_gender": lambda w: reports.revenue_by_country_gender(w.sales_star),
    "top_customers_by_revenue": lambda w: reports.top_customers_by_revenue(w.fact_sales, w.dim_customers),
    "top_products_by_revenue": lambda w: reports.top_products_by_revenue(w.fact_sales, w.dim_products),
}


def main(argv: list[str] | None = None) -> None:
    now = datetime.now(UTC).strftime("%Y-%m-%d %H:%M:%S")
    parser = argparse.ArgumentParser(prog="strata", description=__doc__.splitlines()[0])
    parser.add_argument("--master", help="Spark master (default: from the environment)")
    sub = parser.add_subparsers(dest="command", required=True)
    refresh = sub.add_parser("refresh", help="load a delivered batch through all layers")
    refresh.add_argument("--delivery", required=True, help="folder holding <batch>/source_crm and source_erp")
    refresh.add_argument("--batch", required=True)
    refresh.add_argument("--root", required=True, help="table store folder")
    refresh.add_argument("--as-of", default=now)
    quality = sub.add_parser("quality", help="print the data-quality report of a store")
    quality.add_argument("--root", required=True)
    quality.add_argument("--as-of", default=now)
    report = sub.add_parser("report", help="print a sales report of a store")
    report.add_argument("name", choices=sorted(REPORTS))
    report.add_argument("--root", required=True)
    args = parser.parse_args(argv)

    spark = build_session(args.master)
    if args.command == "refresh":
        store = TableStore.open(spark, args.root)
        loads.full_refresh(store, None, args.batch, args.as_of, delivery_root=args.delivery).show(20, False)
    elif args.command == "quality":
        w = loads.gold_warehouse(TableStore.open(spark, args.root), args.as_of)
        checks.quality_report(w).show(20, False)
    else:
        w = loads.gold_warehouse(TableStore.open(spark, args.root))
        REPORTS[args.name](w).show(50, False)


if __name__ == "__main__":
    main()
