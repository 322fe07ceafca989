"""Tests for CRM exports and the orders table. All lines, including malformed ones, are synthetic."""

import pytest

from adledger.jobs.orders import IncompleteExportError, apply_corrections, import_orders
from adledger.schemas import EXPORT_LINES, ORDER_FIELDS, ORDERS
from adledger.session import session_options
from adledger.sources.crm_export import parse_export, read_export_files
from tests.building import list_data_files, export_lines, frame, june, order
from tests.comparing import assert_rows, row_multiset

HEADER = ",".join(ORDER_FIELDS)


def make_export_lines_df(spark, *lines):
    return frame(spark, EXPORT_LINES, export_lines(*lines))


def test_each_line_is_accepted_rejected_or_skipped(spark):
    export = parse_export(
        make_export_lines_df(
            spark,
            ' o1 ,"",2025-06-01,-5,"Pipe, 3/4""\\",,,',
            "o2,c,2025-06-01,5,x,google,cpc",
            "o3,c,2025-06-01,5,x,google,cpc,tag,",
            "o4,c,01.06.2025,5,x,,,",
            'o5,c,,"5,50",x,,,',
            "",
            HEADER,
            f"\ufeff{HEADER}",
        )
    )
    expected_accepted = [(" o1 ", None, june(1), -5, 'Pipe, 3/4"\\', None, None, None)]
    assert_rows(export.accepted.select(*ORDER_FIELDS), expected_accepted)
    expected_reasons = ["field_count", "field_count", "order_date", "order_amount_rub"]
    assert_rows(
        export.rejected.select("line_id", "reason"),
        enumerate(expected_reasons, start=1),
    )
    assert_rows(export.skipped.select("line_id"), [(5,), (6,), (7,)])


def test_line_ids_are_sequential_across_files_and_splits(spark, tmp_path):
    lines_by_file = {"a.csv": ["z", "y"], "b.csv": [f"line {n}" for n in range(300)]}
    for name, lines in lines_by_file.items():
        (tmp_path / name).write_bytes("\r\n".join(lines).encode())
    with session_options(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        export_df = read_export_files(spark, str(tmp_path))
    assert_rows(
        export_df.select("line_id", "line"),
        enumerate(lines_by_file["a.csv"] + lines_by_file["b.csv"]),
    )


def test_import_is_idempotent_and_quarantines_rejected_lines(spark, warehouse):
    export_df = make_export_lines_df(
        spark, "o1,,2025-06-01,5,,,,", "o1,,2025-06-01,5,,,,", "# export resumed"
    )
    for _ in range(2):
        import_orders(warehouse, export_df, june(2))
    assert warehouse.table(ORDERS).read().count() == 2
    assert_rows(
        warehouse.quarantined("order_import").select("line"), [("# export resumed",)]
    )


def test_partial_export_deletes_existing_orders_only_with_replace(spark, warehouse):
    table = warehouse.table(ORDERS)
    existing_orders = [order(id_, june(1)) for id_ in ("o1", "o2", None)] + [
        order("o9", june(9))
    ]
    table.replace_dates(frame(spark, ORDERS, existing_orders))
    export_df = make_export_lines_df(
        spark, "o1,,2025-06-01,5,,,,", ",,2025-06-01,5,,,,"
    )
    files_before = list_data_files(table.path)
    with pytest.raises(IncompleteExportError, match="lacks 2"):
        import_orders(warehouse, export_df, june(10))
    assert list_data_files(table.path) == files_before
    import_orders(warehouse, export_df, june(10), replace=True)
    assert_rows(table.read().select("order_id"), [("o1",), (None,), ("o9",)])


def test_correction_can_move_last_order_out_of_partition(spark, warehouse):
    table = warehouse.table(ORDERS)
    existing_orders = [
        order("moved", june(1)),
        order("moved", None),
        order("moved", june(2)),
    ]
    existing_orders += [order(None, june(2)), order("o9", june(9))]
    table.replace_dates(frame(spark, ORDERS, existing_orders))
    unaffected_files = {
        file for file in list_data_files(table.path) if "2025-06-09" in file
    }
    export_df = make_export_lines_df(
        spark,
        "moved,,2025-06-01,1,,,,",
        "moved,,2025-06-03,,,,,",
        "new,,2025-06-03,3,,,,",
        ",,2025-06-03,4,,,,",
    )

    actions_df = apply_corrections(warehouse, export_df, june(10))
    assert_rows(actions_df, [("moved", "replaced"), ("new", "inserted")])
    assert_rows(
        table.read().select("order_id", "order_date", "order_amount_rub"),
        [
            ("moved", june(3), None),
            ("new", june(3), 3),
            (None, june(2), 100),
            ("o9", june(9), 100),
        ],
    )
    assert unaffected_files <= list_data_files(table.path)
    assert_rows(
        warehouse.quarantined("order_corrections").select("reason"), [("order_id",)]
    )

    merged_rows = row_multiset(table.read(), *ORDER_FIELDS)
    apply_corrections(warehouse, export_df, june(10))
    assert row_multiset(table.read(), *ORDER_FIELDS) == merged_rows
