"""One consistent view of the warehouse layers.

A ``Warehouse`` builds each silver and gold frame once from its inputs, so every
report, check and job asking for the customer dimension gets the same DataFrame,
with the same surrogate-key plan, and the fact's keys always agree with it.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from strata.operators.joins import DEFAULT_BROADCAST_ROWS
from strata.plans import gold, silver
from strata.session import work_dir
from strata.sources.bronze import BronzeFolder

TableReader = Callable[[str], DataFrame]

#: View name of each silver table.
SILVER_VIEW_NAMES = {
    "crm_cust_info": "customers",
    "crm_prd_info": "products",
    "crm_sales_details": "sales",
    "erp_cust_az12": "demographics",
    "erp_loc_a101": "locations",
    "erp_px_cat_g1v2": "categories",
}


class Warehouse:
    """Silver and gold frames derived from six bronze (or silver) tables.

    ``bronze`` maps a bronze table name to its DataFrame. When ``silver_tables`` is
    given instead, silver is read from it rather than derived, as when gold is
    published from stored silver tables.
    """

    def __init__(
        self,
        bronze: TableReader | None = None,
        as_of: str | datetime = silver.STANDARD_AS_OF,
        *,
        silver_tables: TableReader | None = None,
        join_options: dict | None = None,
    ):
        if bronze is None and silver_tables is None:
            raise ValueError("give bronze or silver tables")
        self._bronze = bronze
        self._silver_tables = silver_tables
        self.as_of = as_of
        self.join_options = join_options or {}
        self._silver: dict[str, DataFrame] = {}
        #: True when the fact is a stored table, so the star joins it back to the dimensions.
        self.fact_published = False
        #: Row counts of the dimensions, learned while numbering them.
        self.stats: dict[str, dict] = {"dim_customers": {}, "dim_products": {}}

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str, as_of=silver.STANDARD_AS_OF, **kw) -> "Warehouse":
        """A warehouse over the bronze Parquet tables in ``folder``."""
        return cls(BronzeFolder(spark, folder), as_of, **kw)

    def bronze(self, name: str) -> DataFrame:
        if self._bronze is None:
            raise ValueError("this warehouse was built from silver tables")
        return self._bronze(name)

    def silver(self, name: str) -> DataFrame:
        if name not in self._silver:
            if self._silver_tables is not None:
                self._silver[name] = self._silver_tables(name)
            else:
                self._silver[name] = silver.TRANSFORMS[name](self.bronze(name), self.as_of)
        return self._silver[name]

    @property
    def _customer_source(self) -> DataFrame | None:
        """The delivered customers when silver is derived from them here."""
        return None if self._silver_tables is not None else self.bronze("crm_cust_info")

    @cached_property
    def dim_customers(self) -> DataFrame:
        return gold.dim_customers(
            self.silver("crm_cust_info"),
            self.silver("erp_cust_az12"),
            self.silver("erp_loc_a101"),
            stats=self.stats["dim_customers"],
            key_source=self._customer_source,
            **self.join_options,
        )

    @cached_property
    def dim_products(self) -> DataFrame:
        return gold.dim_products(
            self.silver("crm_prd_info"),
            self.silver("erp_px_cat_g1v2"),
            stats=self.stats["dim_products"],
            **self.join_options,
        )

    def _dimension_rows(self) -> dict:
        # Numbering a dimension learns its row count; build both before reading them.
        self.dim_customers, self.dim_products
        return {
            "customer_rows": self.stats["dim_customers"].get("rows"),
            "product_rows": self.stats["dim_products"].get("rows"),
        }

    @cached_property
    def fact_sales(self) -> DataFrame:
        return gold.fact_sales(
            self.silver("crm_sales_details"), self.dim_customers, self.dim_products,
            **self._dimension_rows(), numbered=True, **self.join_options,
        )

    @cached_property
    def shared_fact(self) -> DataFrame:
        """The fact for readers that join it again (the star, integrity checks).

        When the dimensions are too large to broadcast, the fact was built with
        shuffles and each further lookup would count its hot keys by recomputing
        it, so it is written once to the shared checkpoint folder instead.
        """
        return self._shared(self.fact_sales)

    @cached_property
    def shared_fact_keys(self) -> DataFrame:
        """``shared_fact`` with its two keys alone, for readers that only count its rows."""
        return self._shared(self.fact_sales.select("customer_key", "product_key"))

    def _shared(self, fact: DataFrame) -> DataFrame:
        rows = self._dimension_rows()
        limit = self.join_options.get("broadcast_rows", DEFAULT_BROADCAST_ROWS)
        if max(rows["customer_rows"] or 0, rows["product_rows"] or 0) <= limit:
            return fact
        work_dir(fact.sparkSession)
        return fact.checkpoint(eager=True)

    @cached_property
    def sales_star(self) -> DataFrame:
        if self.fact_published:
            return gold.sales_star(
                self.shared_fact, self.dim_customers, self.dim_products,
                **self._dimension_rows(), **self.join_options,
            )
        return gold.sales_star_from_lines(
            self.silver("crm_sales_details"), self.dim_customers, self.dim_products,
            **self._dimension_rows(), **self.join_options,
        )

    def product_sales(self, *columns: str) -> DataFrame:
        """The fact with ``columns`` of the product dimension, for reports that name no customer."""
        return gold.product_sales(
            self.silver("crm_sales_details"), self.dim_customers, self.dim_products, list(columns),
            product_rows=self._dimension_rows()["product_rows"], **self.join_options,
        )

    def register_views(self, prefix: str = "") -> list[str]:
        """Name every silver and gold frame as a temporary view for SQL.

        Views are ``silver_customers``, ``silver_products``, ``silver_sales``,
        ``silver_demographics``, ``silver_locations``, ``silver_categories``,
        ``dim_customers``, ``dim_products``, ``fact_sales`` and ``sales_star``,
        each with ``prefix`` in front. Returns the names.
        """
        frames = {f"silver_{short}": self.silver(table) for table, short in SILVER_VIEW_NAMES.items()}
        frames.update({
            "dim_customers": self.dim_customers,
            "dim_products": self.dim_products,
            "fact_sales": self.fact_sales,
            "sales_star": self.sales_star,
        })
        for name, df in frames.items():
            df.createOrReplaceTempView(prefix + name)
        return [prefix + n for n in frames]

    @cached_property
    def enriched_customers(self) -> DataFrame:
        return gold.enriched_customers(
            self.silver("crm_cust_info"),
            self.silver("erp_cust_az12"),
            self.silver("erp_loc_a101"),
            key_source=self._customer_source,
            **self.join_options,
        )
