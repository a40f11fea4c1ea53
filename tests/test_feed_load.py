"""Tests for loading the customer CSV feed."""

import csv
from datetime import date, datetime

import pytest

from subtide.definitions import expand_definitions
from subtide.errors import DataQualityError, MalformedFileError, MissingColumnsError
from subtide.plans.bookmarks import (
    ACTIVITY_INGEST,
    BILLING_RUN,
    read_bookmark,
    set_bookmark,
)
from subtide.plans.feed_load import (
    load_customers,
    open_feed,
    refresh_attributes,
    validate_feed,
)
from subtide.sources import tables
from tests import small_shop
from tests.odd_tables import generate_edge_case_tables
from tests.support import (
    assert_matches_csv,
    assert_matches_sql,
    assert_rows_equal,
    settings,
)

HEADER = small_shop.FEED_CSV.splitlines()[0]
RUN_TIME = datetime(2024, 2, 4, 23, 59, 59)


@pytest.fixture
def feed_of(spark, tmp_path_factory):
    def create_feed(text, date_format=None):
        path = tmp_path_factory.mktemp("feed") / "customers.csv"
        path.write_bytes(text.encode())
        return open_feed(spark, str(path), date_format)

    return create_feed


def test_load_splits_feed_into_four_tables_and_is_idempotent(warehouse, feed_of):
    with feed_of(small_shop.FEED_CSV) as feed_df:
        assert load_customers(warehouse, feed_df) == {
            "raw_users": 5,
            "raw_plans": 2,
            "raw_subscriptions": 5,
            "raw_nps": 5,
        }
        snapshot = warehouse.current()
        assert set(load_customers(warehouse, feed_df).values()) == {0}
    assert warehouse.current() is snapshot
    for table in tables.CUSTOMER_TABLES:
        assert_matches_csv(snapshot.read(table), small_shop.RAW_ROWS[table])


def test_columns_resolve_by_name_and_rejected_rows_preserve_all_fields(
    warehouse, feed_of
):
    reversed_header = ",".join(reversed(HEADER.split(",")))
    lines = [
        '"line one\nline ""two""",1,2,r,,0,5,Pro,never,EU,,c1',
        ",1,2,r,,0,5,Pro,2024-01-01,NA,,c2",
    ]
    text = "\n".join([f"notes.`x`,{reversed_header}", *lines])
    with feed_of(text) as feed_df:
        load_customers(warehouse, feed_df)
    assert_matches_csv(warehouse.read(tables.USERS), "c2,2024-01-01,,NA,r")
    rejected_df = warehouse.read(tables.REJECTED_CUSTOMERS).select(
        "customer_id", "signup_date", "other_fields", "reason"
    )
    assert_rows_equal(
        rejected_df,
        [("c1", "never", {"notes.`x`": 'line one\nline "two"'}, "bad_signup_date")],
    )


def test_missing_columns_error_lists_column_names(feed_of):
    with pytest.raises(MissingColumnsError) as exc_info:
        feed_of(HEADER.replace("region", "Region").replace(",churned", "") + "\n")
    assert exc_info.value.missing == ["churned", "region"]


def make_customer_line(customer_id: str, *extra_fields: str) -> str:
    return ",".join([f"{customer_id},,EU,2024-01-01,Pro,5,0,,r,1,2", *extra_fields])


# Synthetic examples of malformed CSV files.
MALFORMED_FEEDS = {
    "open_quote": [
        f"{HEADER},notes",
        make_customer_line("a", '"oops'),
        make_customer_line("b", "x"),
        make_customer_line("c", "y"),
    ],
    "two_open_quotes": [
        f"{HEADER},notes",
        make_customer_line("a", '"oops'),
        make_customer_line("b", "x"),
        make_customer_line("c", '"again'),
    ],
    "text_after_a_quote": [
        f"{HEADER},notes",
        make_customer_line("a", '"x"y'),
        make_customer_line("b", "z"),
    ],
    "surplus_fields": [
        HEADER,
        make_customer_line("a"),
        make_customer_line("b", "x", "y"),
    ],
    "cut_row": [HEADER, "a,,EU,2024-01-01,Pro,5,1", make_customer_line("b")],
    "cut_row_beside_a_line_break": [
        f"{HEADER},notes",
        make_customer_line("a", '"x\ny"'),
        make_customer_line("b"),
    ],
}


@pytest.mark.parametrize("fault", MALFORMED_FEEDS)
def test_malformed_file_fails_before_any_write(shop, feed_of, fault):
    initial_snapshot = shop.current()
    with pytest.raises(MalformedFileError), feed_of(
        "\n".join(MALFORMED_FEEDS[fault])
    ) as feed_df:
        load_customers(shop, feed_df, force=True)
    assert shop.current() is initial_snapshot


def test_files_with_mismatched_headers_are_rejected(spark, tmp_path):
    (tmp_path / "one.csv").write_text(HEADER)
    (tmp_path / "two.csv").write_text(",".join(reversed(HEADER.split(","))))
    with pytest.raises(MalformedFileError, match="same header"):
        open_feed(spark, str(tmp_path))


def test_extra_columns_allow_duplicate_and_case_variant_names(feed_of):
    with feed_of(
        f"{HEADER},Region,note,note\n{make_customer_line('a', 'Mars', 'x', 'y')}"
    ) as feed_df:
        assert_rows_equal(
            feed_df.select("region", "other_fields"),
            [("EU", {"Region": "Mars", "note": "x", "note#14": "y"})],
        )


@pytest.mark.parametrize("note", ["two\r\nlines", "two\nlines", "one, line"])
def test_quoted_fields_are_preserved_with_crlf_line_endings(feed_of, note):
    lines = [
        f"\ufeff{HEADER},notes",
        make_customer_line("a", f'"{note}"'),
        "",
        make_customer_line("b", "plain"),
        make_customer_line("c", ""),
        "",
    ]
    with feed_of("\r\n".join(lines)) as feed_df:
        assert_rows_equal(
            feed_df.select("customer_id", "other_fields.notes"),
            [("a", note), ("b", "plain"), ("c", None)],
        )


def test_single_file_without_multiline_fields_is_parsed_in_parallel(spark, feed_of):
    text = "\n".join([HEADER, *(make_customer_line(f'"c{i}"') for i in range(500))])
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4k"}), feed_of(
        text
    ) as feed_df:
        assert (
            len(feed_df.inputFiles()) > 3
            and feed_df.select("customer_id").distinct().count() == 500
        )


def test_load_uses_custom_date_format(warehouse, feed_of):
    lines = [
        HEADER,
        "a,,,01/31/2024,Pro,5,1,02/29/2024,,,",
        "b,,,2024-01-31,Pro,5,0,,,,",
    ]
    with feed_of("\n".join(lines), date_format="MM/dd/yyyy") as feed_df:
        load_customers(warehouse, feed_df)
    assert_matches_csv(
        warehouse.read(tables.SUBSCRIPTIONS),
        "sub_a,a,pro_m,2024-01-31,2024-02-29,canceled",
    )
    rejected_df = warehouse.read(tables.REJECTED_CUSTOMERS).select(
        "signup_date", "reason"
    )
    assert_matches_csv(rejected_df, "2024-01-31,bad_signup_date")


@pytest.mark.usefixtures("no_broadcast")
def test_edge_case_rows_are_loaded_or_rejected_with_first_validation_error(
    spark, warehouse, odd_dir, tmp_path
):
    rows = generate_edge_case_tables()[tables.CUSTOMER_FEED]
    with open(tmp_path / "feed.csv", "w", newline="", encoding="utf-8") as file:
        csv.writer(file).writerows([tables.CUSTOMER_FEED.columns, *rows])
    with open_feed(spark, str(tmp_path / "feed.csv")) as feed_df:
        rejected_df = validate_feed(warehouse, feed_df).select("customer_id", "reason")
        assert not warehouse.current().exists(tables.USERS)
        assert load_customers(warehouse, feed_df)[
            "raw_users"
        ] + rejected_df.count() == len(rows)
    sql = expand_definitions(
        "SELECT customer_id, reason FROM {{screened_feed}} WHERE reason IS NOT NULL"
    )
    assert_matches_sql(rejected_df, sql, odd_dir)


def test_plan_price_uses_only_valid_rows(warehouse, feed_of):
    lines = [
        "a,,,2024-01-01,Pilot,,0",
        "b,,,never,pilot,5,0",
        "c,,,2024-01-01,Pro,,0",
        "d,,,2024-01-01, PRO\t,7,0",
    ]
    with feed_of("\n".join([HEADER, *(f"{line},,,," for line in lines)])) as feed_df:
        load_customers(warehouse, feed_df)
    assert_matches_csv(
        warehouse.read(tables.PLANS).select("plan_id", "price_usd"), "pro_m,7.00"
    )
    rejected_df = warehouse.read(tables.REJECTED_CUSTOMERS).select(
        "customer_id", "reason"
    )
    assert_matches_csv(rejected_df, "a,unpriced_plan\nb,bad_signup_date")


def test_forced_load_clears_dependent_tables_and_bookmarks(shop, feed_of):
    jobs = (ACTIVITY_INGEST, BILLING_RUN, "other")
    with shop.change() as txn:
        for job in jobs:
            set_bookmark(txn, job, date(2024, 2, 4))
    with feed_of(f"{HEADER}\nnew,,,2024-03-01,Solo,9,0,,,,\n") as feed_df:
        load_customers(shop, feed_df, force=True)
    assert_matches_csv(shop.read(tables.USERS), "new,2024-03-01")
    assert not any(shop.current().has_rows(table) for table in tables.ACTIVITY_TABLES)
    assert shop.read(tables.USER_ATTRIBUTES).count() == 5
    assert [read_bookmark(shop.current(), job) for job in jobs] == [
        None,
        None,
        date(2024, 2, 4),
    ]


def test_strict_mode_fails_before_any_write(shop, feed_of):
    initial_snapshot = shop.current()
    with feed_of(small_shop.FEED_CSV + "c1,,,2024-01-01,Pro,5,0,,,,\n") as feed_df:
        with pytest.raises(DataQualityError, match="2 repeated_id"):
            load_customers(shop, feed_df, force=True, strict=True)
        with pytest.raises(DataQualityError, match="2 repeated_id"):
            refresh_attributes(shop, feed_df, RUN_TIME, strict=True)
    assert shop.current() is initial_snapshot


def test_attribute_refresh_overwrites_table_and_validates_only_attribute_fields(
    shop, feed_of
):
    lines = [
        "new,,,never,,12.5,maybe,,,250,",
        "c1,,,2024-01-01,Pro,$5,0,,,1,1",
        "c2,,,2024-01-01,Pro,5,0,,,71%,1",
    ]
    with feed_of("\n".join([HEADER, *lines])) as feed_df:
        assert refresh_attributes(shop, feed_df, RUN_TIME) == 1
    assert_matches_csv(
        shop.read(tables.USER_ATTRIBUTES), "new,250,12.50,,2024-02-04 23:59:59"
    )
    assert_matches_csv(
        shop.read(tables.REJECTED_ATTRIBUTES).select("customer_id", "reason"),
        "c1,bad_revenue\nc2,bad_score",
    )
