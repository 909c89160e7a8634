"""Versioned tables, staged loads, failures and reruns."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from conftest import data_folder
from strata.plans import jobs, loads
from strata.plans.jobs import landing_lines
from strata.sources.store import TableMismatch, TableStore


def test_failed_write_leaves_old_rows_readable(spark, scratch):
    store = TableStore(spark, scratch)
    store.replace("silver", "t", spark.createDataFrame([(1,), (2,)], "a int"))
    broken = spark.createDataFrame([(0,)], "a int").select(F.raise_error(F.lit("boom")).cast("int").alias("a"))
    with pytest.raises(Exception, match="boom"):
        store.replace("silver", "t", broken)
    assert sorted(r.a for r in store.table("silver", "t").collect()) == [1, 2]
    assert sorted(r.a for r in spark.table(store.view_name("silver", "t")).collect()) == [1, 2]


def test_append_keeps_existing_rows_and_matches_by_name(spark, scratch):
    store = TableStore(spark, scratch)
    store.replace("bronze", "t", spark.createDataFrame([(1, "x")], "a int, b string"))
    store.append("bronze", "t", spark.createDataFrame([("y", 2)], "b string, a int"))
    assert sorted(map(tuple, store.table("bronze", "t").collect())) == [(1, "x"), (2, "y")]


def test_silver_failure_keeps_later_tables_and_reports(spark, scratch):
    folder = data_folder("sf0.001")
    store = TableStore(spark, scratch)
    loads.attach_bronze(store, folder)
    loads.load_silver(store, "2026-01-01 00:00:00")
    before = {t: store.version("silver", t) for t in ("crm_sales_details", "erp_cust_az12")}
    # An impossible sales date, made up for the test, makes the strict reload fail at the third table.
    bad_sales = store.table("bronze", "crm_sales_details").limit(1).withColumn("sls_order_dt", F.lit(20230230))
    store.append("bronze", "crm_sales_details", bad_sales)
    with pytest.raises(loads.LoadError) as err:
        loads.load_silver(store, "2026-01-02 00:00:00", strict=True)
    statuses = {r["table_name"]: r["status"] for r in err.value.log if r["table_name"]}
    assert statuses == {
        "crm_cust_info": "loaded", "crm_prd_info": "loaded", "crm_sales_details": "failed",
        "erp_cust_az12": "skipped", "erp_loc_a101": "skipped", "erp_px_cat_g1v2": "skipped",
    }
    assert {t: store.version("silver", t) for t in before} == before
    stamps = {r[0] for r in store.table("silver", "erp_cust_az12").select("dwh_load_date").distinct().collect()}
    assert stamps == {dt.datetime(2026, 1, 1)}
    assert store.table("audit", "load_log").where("status = 'failed'").count() == 2
    loads.load_silver(store, "2026-01-02 00:00:00")


def test_full_refresh_twice_gives_identical_tables(spark, scratch):
    folder = data_folder("sf0.001")
    store = TableStore(spark, scratch)
    lines = landing_lines(spark, folder)
    first = {tuple(r) for r in loads.full_refresh(store, lines, "batch_0001").collect()}
    gold1 = sorted(map(tuple, store.table("gold", "fact_sales").collect()), key=repr)
    second = {tuple(r) for r in loads.full_refresh(store, lines, "batch_0001").collect()}
    gold2 = sorted(map(tuple, store.table("gold", "fact_sales").collect()), key=repr)
    assert first == second and len(first) == 15
    assert gold1 == gold2
    quarantined = store.table("audit", "quarantine")
    assert quarantined.count() == quarantined.select("file_name", "line_no").distinct().count()


def test_published_fact_keys_resolve_in_published_dimensions(spark, scratch):
    folder = data_folder("sf0.001")
    store = TableStore(spark, scratch)
    loads.attach_bronze(store, folder)
    loads.load_silver(store)
    counts = {r.object_name: r.row_count for r in loads.publish_gold(store).collect()}
    fact = store.table("gold", "fact_sales")
    dc, dp = store.table("gold", "dim_customers"), store.table("gold", "dim_products")
    assert counts["fact_sales"] == fact.count()
    assert dc.select("customer_key").distinct().count() == dc.count() == counts["dim_customers"]
    assert fact.where("customer_key IS NOT NULL").join(dc, "customer_key", "left_anti").count() == 0
    assert fact.where("product_key IS NOT NULL").join(dp, "product_key", "left_anti").count() == 0
    assert fact.count() >= store.table("silver", "crm_sales_details").count()


def test_missing_source_keeps_its_table(spark, scratch):
    store = TableStore(spark, scratch)
    made_up = spark.createDataFrame(
        [("b9/source_erp/LOC_A101.csv", 1, "cid,cntry"), ("b9/source_erp/LOC_A101.csv", 2, "AW-1,DE")],
        "file_name string, line_no bigint, line string",
    )
    log = {r.table_name: r for r in loads.load_bronze(store, made_up, "b9").collect()}
    assert log["erp_loc_a101"].status == "loaded" and log["erp_loc_a101"].rows_loaded == 1
    assert log["crm_cust_info"].status == "missing" and log["crm_cust_info"].file_name is None
    assert store.table("bronze", "crm_cust_info").count() == 0


def test_files_and_lines_load_the_same_rows(spark, scratch):
    import os

    # A made-up delivery: one customer file with a header, good lines, bad lines and an empty last line.
    lines = [
        "cst_id,cst_key,cst_firstname,cst_lastname,cst_marital_status,cst_gndr,cst_create_date",
        "11000,AW00011000, Ann ,Lee,S,F,2024-01-02",
        "11001,AW00011001,Bo,\"Q\",M,,2024-02-30",
        "x11002,AW00011002,Cy,Ng,M,M,2024-03-01",
        "11003,AW00011003,Di,Ox,M,M",
        "11004,,,,,,",
        "",
    ]
    path = os.path.join(scratch, "delivery", "b7", "source_crm")
    os.makedirs(path)
    with open(os.path.join(path, "cust_info.csv"), "w") as f:
        f.write("\n".join(lines) + "\n")
    as_lines = spark.createDataFrame(
        [("b7/source_crm/cust_info.csv", i + 1, line) for i, line in enumerate(lines)],
        "file_name string, line_no bigint, line string",
    )
    by_lines = TableStore(spark, os.path.join(scratch, "a"))
    by_files = TableStore(spark, os.path.join(scratch, "b"))
    log_lines = {r.table_name: r for r in loads.load_bronze(by_lines, as_lines, "b7").collect()}
    log_files = {r.table_name: r for r in loads.load_bronze_files(by_files, os.path.join(scratch, "delivery"), "b7").collect()}
    assert (log_lines["crm_cust_info"].rows_loaded, log_lines["crm_cust_info"].rows_rejected) == (2, 3)
    assert (log_files["crm_cust_info"].rows_loaded, log_files["crm_cust_info"].rows_rejected) == (2, 3)
    assert log_files["crm_prd_info"].status == "missing"
    assert _bronze_customers(by_lines) == _bronze_customers(by_files)
    assert _reasons(by_lines) == _reasons(by_files) == ["bad_date", "bad_integer", "field_count"]
    with pytest.raises(loads.LoadError):
        loads.load_bronze(TableStore(spark, os.path.join(scratch, "c")), as_lines, "b7", max_rejected=2)


def _bronze_customers(store):
    return sorted(map(tuple, store.table("bronze", "crm_cust_info").collect()), key=repr)


def _reasons(store):
    return sorted(r.reason for r in store.table("audit", "quarantine").collect())


def test_star_over_published_tables_equals_the_lazy_star(spark, scratch):
    from collections import Counter

    from strata.plans.warehouse import Warehouse

    folder = data_folder("sf0.001")
    store = TableStore(spark, scratch)
    loads.attach_bronze(store, folder)
    loads.load_silver(store)
    loads.publish_gold(store)
    published = loads.gold_warehouse(store).sales_star
    lazy = Warehouse.from_folder(spark, folder).sales_star
    assert Counter(map(tuple, published.collect())) == Counter(map(tuple, lazy.collect()))


def test_durable_store_reopens_in_a_later_run(spark, scratch):
    store = TableStore(spark, scratch, durable=True)
    store.replace("silver", "t", spark.createDataFrame([(1,)], "a int"))
    store.append("silver", "t", spark.createDataFrame([(2,)], "a int"))
    staged = store.stage("gold", "g", spark.createDataFrame([(9,)], "b int"))
    never = store.stage("gold", "h", spark.createDataFrame([(7,)], "b int"))
    store.commit(staged)
    assert never.rows == 1
    reopened = TableStore.open(spark, scratch)
    assert sorted(r.a for r in reopened.table("silver", "t").collect()) == [1, 2]
    assert [r.b for r in reopened.table("gold", "g").collect()] == [9]
    assert not reopened.exists("gold", "h")


def test_command_line_refresh_then_quality(spark, scratch, capsys):
    import os

    from strata.__main__ import main

    folder = data_folder("sf0.001")
    lines = landing_lines(spark, folder).where("file_name LIKE 'batch_0001/%'")
    delivery = os.path.join(scratch, "delivery")
    for (name,) in lines.select("file_name").distinct().collect():
        rows = [r.line for r in lines.where(F.col("file_name") == name).orderBy("line_no").collect()]
        os.makedirs(os.path.dirname(os.path.join(delivery, name)), exist_ok=True)
        with open(os.path.join(delivery, name), "w") as f:
            f.write("\n".join(rows) + "\n")
    root = os.path.join(scratch, "store")
    main(["refresh", "--delivery", delivery, "--batch", "batch_0001", "--root", root])
    by_files = {(r.layer, r.table_name): r.row_count for r in loads.full_refresh(
        TableStore(spark, os.path.join(scratch, "lines")), landing_lines(spark, folder), "batch_0001").collect()}
    reopened = TableStore.open(spark, root)
    assert reopened.table("gold", "fact_sales").count() == by_files[("gold", "fact_sales")]
    assert reopened.table("bronze", "crm_cust_info").count() == by_files[("bronze", "crm_cust_info")]
    main(["quality", "--root", root])
    assert "check_surrogate_keys" in capsys.readouterr().out


def test_text_limit_is_enforced_on_write(spark, scratch):
    store = TableStore(spark, scratch)
    store.create_empty("bronze", "t", spark.createDataFrame([], "a string").schema, max_text_length=50)
    store.replace("bronze", "t", spark.createDataFrame([("x" * 50,)], "a string"))
    with pytest.raises(Exception, match="longer than 50"):
        store.replace("bronze", "t", spark.createDataFrame([("y" * 51,)], "a string"))
    assert [r.a for r in store.table("bronze", "t").collect()] == ["x" * 50]


def test_reopened_store_keeps_the_text_limit(spark, scratch):
    store = TableStore(spark, scratch, durable=True)
    store.create_empty("bronze", "t", spark.createDataFrame([], "a string").schema, max_text_length=5)
    store.replace("bronze", "t", spark.createDataFrame([("abc",)], "a string"))
    reopened = TableStore.open(spark, scratch)
    with pytest.raises(Exception, match="longer than 5"):
        reopened.replace("bronze", "t", spark.createDataFrame([("abcdef",)], "a string"))


def test_failed_bronze_write_stops_the_load_and_skips_the_rest(spark, scratch):
    store = TableStore(spark, scratch)
    loads.warehouse_setup(store)
    made_up = spark.createDataFrame(
        [
            ("b8/source_crm/cust_info.csv", 1, "header"),
            ("b8/source_crm/cust_info.csv", 2, "1,AW1,A,B,S,F,2024-01-01"),
            ("b8/source_crm/prd_info.csv", 1, "header"),
            ("b8/source_crm/prd_info.csv", 2, "1,AB-CD-X,n,5,M,2020-01-01,"),
        ],
        "file_name string, line_no bigint, line string",
    )
    before = store.version("bronze", "crm_prd_info")
    original = store.replace

    def failing(layer, table, df, **options):
        if table == "crm_prd_info":
            raise RuntimeError("storage unavailable")
        return original(layer, table, df, **options)

    store.replace = failing
    with pytest.raises(loads.LoadError) as err:
        loads.load_bronze(store, made_up, "b8")
    statuses = {r["table_name"]: r["status"] for r in err.value.log}
    assert statuses["crm_cust_info"] == "loaded" and statuses["crm_prd_info"] == "failed"
    assert all(statuses[t] == "skipped" for t in ("crm_sales_details", "erp_cust_az12", "erp_loc_a101"))
    assert store.version("bronze", "crm_prd_info") == before
    assert store.table("bronze", "crm_cust_info").count() == 1


def test_a_later_batch_keeps_tables_it_does_not_deliver(spark, scratch):
    folder = data_folder("sf0.001")
    jobs.load_bronze(spark, folder, "batch_0001", scratch)
    before = TableStore.open(spark, scratch).table("bronze", "erp_px_cat_g1v2").count()
    jobs.load_bronze(spark, folder, "batch_0002", scratch)
    assert TableStore.open(spark, scratch).table("bronze", "erp_px_cat_g1v2").count() == before > 0


def test_appending_a_delivery_twice_adds_its_rows_twice(spark, scratch):
    folder = data_folder("sf0.001")
    base = spark.read.parquet(f"{folder}/crm_sales_details.parquet").count()
    once = jobs.append_sales_delivery(spark, folder, root=scratch).count()
    assert jobs.append_sales_delivery(spark, folder, root=scratch).count() == base + 2 * (once - base) > once


def test_an_unreadable_commit_record_raises(spark, scratch):
    store = TableStore.open(spark, scratch)
    store.replace("silver", "numbers", spark.range(3))
    # Deliberately damaged commit record, made up for the test.
    os.makedirs(f"{scratch}/_commits/v9")
    with open(f"{scratch}/_commits/v9/part-0.json", "w") as f:
        f.write('{"layer": "silver", "ta')
    with pytest.raises(Exception, match="(?i)malformed"):
        TableStore.open(spark, scratch)


@pytest.mark.parametrize(
    "columns",
    ["cast(id AS string) AS id, 'x' AS name", "id", "id, 'x' AS name, 1 AS more", f"id, '{'y' * 6}' AS name"],
    ids=["other type", "missing column", "extra column", "long text"],
)
def test_rows_that_do_not_fit_are_refused_before_anything_is_written(spark, scratch, columns):
    store = TableStore(spark, scratch)
    store.create_empty("silver", "t", spark.range(0).selectExpr("id", "'x' AS name").schema, max_text_length=5)
    store.replace("silver", "t", spark.range(3).selectExpr("'abcde' AS name", "id"))
    before = sorted(os.listdir(f"{scratch}/silver/t"))
    with pytest.raises(TableMismatch):
        store.replace("silver", "t", spark.range(9).selectExpr(*columns.split(", ")))
    assert sorted(os.listdir(f"{scratch}/silver/t")) == before
    assert store.table("silver", "t").columns == ["id", "name"]
    assert sorted(map(tuple, store.table("silver", "t").collect())) == [(i, "abcde") for i in range(3)]


def test_stores_keep_their_names_apart(spark, scratch):
    one, other = TableStore(spark, f"{scratch}/a/store"), TableStore(spark, f"{scratch}/b/store")
    one.replace("silver", "t", spark.range(1))
    other.replace("silver", "t", spark.range(2))
    other.reset_layers()
    assert spark.table(one.view_name("silver", "t")).count() == 1
    assert not other.exists("silver", "t") and not spark.catalog.tableExists(other.view_name("silver", "t"))


def test_reset_leaves_empty_typed_tables_and_the_next_refresh_equals_the_first(spark, scratch):
    folder = data_folder("sf0.001")
    store = TableStore.open(spark, scratch)
    lines = landing_lines(spark, folder)
    first = loads.full_refresh(store, lines, "batch_0001", "2026-01-01 00:00:00").collect()
    types = {(layer, t): store.table(layer, t).dtypes for layer in ("bronze", "silver") for t in store.tables(layer)}
    spark.sql(f"CREATE VIEW {store.view_name('gold', 'leftover')} AS SELECT 1 AS one")
    for _ in range(2):
        loads.reset_warehouse(store)
        reopened = TableStore.open(spark, scratch)
        for current in (store, reopened):
            assert not current.tables("gold")
            assert {key: current.table(*key).dtypes for key in types} == types
            assert all(current.table(*key).isEmpty() for key in types)
        assert not spark.catalog.tableExists(store.view_name("gold", "leftover"))
    assert loads.full_refresh(store, lines, "batch_0001", "2026-01-01 00:00:00").collect() == first


def made_up_file(spark, name, rows):
    """A delivered location file, made up for the test; 'bad' is a line without a comma."""
    lines = ["cid,cntry", *rows]
    return spark.createDataFrame([(name, i, line) for i, line in enumerate(lines, 1)], "file_name string, line_no bigint, line string")


def test_a_file_delivered_again_replaces_its_rows_and_its_bad_lines_only(spark, scratch):
    store = TableStore.open(spark, scratch)
    first, second = "b1/source_erp/LOC_A101.csv", "b2/source_erp/LOC_A101.csv"
    loads.quarantine_all(store, made_up_file(spark, first, ["bad one"]).union(made_up_file(spark, second, ["bad two"])))

    def state():
        quarantined = sorted((r.file_name, r.line) for r in store.table("audit", "quarantine").collect())
        return quarantined, sorted(r.cid for r in store.table("bronze", "erp_loc_a101").collect())

    loads.load_bronze(store, made_up_file(spark, first, ["AW-1,DE", "bad three", "bad four"]), "b1")
    assert state() == ([(first, "bad four"), (first, "bad three"), (second, "bad two")], ["AW-1"])
    again = made_up_file(spark, first, ["AW-2,DE", "AW-3,US", "bad five"])
    for _ in range(2):
        loads.load_bronze(store, again, "b1")
        assert state() == ([(first, "bad five"), (second, "bad two")], ["AW-2", "AW-3"])
        store = TableStore.open(spark, scratch)
    log = store.table("audit", "load_log").where("layer = 'bronze' AND table_name IS NULL").collect()
    assert len(log) == 3 and all(r.seconds > 0 and r.status == "loaded" for r in log)


def test_a_failed_quarantine_is_logged(spark, scratch):
    store = TableStore(spark, scratch)
    loads.warehouse_setup(store)

    def failing(*_):
        raise RuntimeError("storage unavailable")

    store.replace_parts = failing
    with pytest.raises(loads.LoadError, match="storage unavailable"):
        loads.load_bronze(store, made_up_file(spark, "b1/source_erp/LOC_A101.csv", ["AW-1,DE"]), "b1")
    log = {r.table_name: r.status for r in store.table("audit", "load_log").collect()}
    assert log["erp_loc_a101"] == "loaded" and log["quarantine"] == log[None] == "failed"


def test_loads_without_a_time_take_the_current_one(spark, scratch):
    store = TableStore(spark, scratch)
    loads.warehouse_setup(store)
    today = dt.datetime.now(dt.UTC).date()
    births = [("A", today - dt.timedelta(days=2), "M"), ("B", today + dt.timedelta(days=2), "F")]
    store.replace("bronze", "erp_cust_az12", spark.createDataFrame(births, "cid string, bdate date, gen string"))
    loads.load_silver(store)
    rows = {r.cid: r for r in store.table("silver", "erp_cust_az12").collect()}
    assert rows["A"].bdate == births[0][1] and rows["B"].bdate is None
    assert abs(rows["A"].dwh_load_date - dt.datetime.now(dt.UTC).replace(tzinfo=None)) < dt.timedelta(minutes=10)
