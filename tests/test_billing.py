from collections import defaultdict
from datetime import date

from formtally.plans import billing, daily, returns
from formtally.plans.billing_sql import INVOICE_LINES
from tests.support import model
from tests.support.files import make_pdf, make_workbook
from tests.support.scenes import SMALL_LEDGER, stopped_at, stored, snapshot_outputs
from tests.support.tables import (
    append_rows,
    assert_same_rows,
    to_multiset,
    make_inbox_file,
    read_input_rows,
    make_record,
    request,
    run_sql,
    write_tables,
)


def test_same_day_orders_are_aggregated_into_one_line(spark, tmp_path):
    order_date = date(2024, 5, 6)
    data_dir = write_tables(
        tmp_path,
        **SMALL_LEDGER
        | {
            "legacy_orders": [
                {"idorders": n, "projects_idprojects": 1, "order_date": order_date}
                for n in (9, 4)
            ],
            "legacy_parts": [
                {"idpieces": n, "orders_idorders": n, "types_idtypes": 1}
                for n in (9, 4)
            ],
            "legacy_batches": [
                {"idbatches": n, "parts_idparts": part_id, "final_item_count": count}
                for n, (part_id, count) in enumerate([(4, 10), (4, None), (9, 5)])
            ],
        },
    )
    assert_same_rows(
        billing.billing_report(spark, data_dir),
        [("Seven", None, 4, order_date, 15, 0.25, 3.75, 0.125, 1.875)],
    )


def test_credits_only_duplicates_within_billed_delivery(spark, tmp_path):
    # Synthetic personal data.
    person = {
        "firstname": "Ana",
        "lastname": "Li",
        "dobmm": "1",
        "dobdd": "2",
        "dobyy": "1990",
    }
    records = [
        *(make_record(n, batch_id="70000001", **person) for n in (1, 2, 3, 3)),
        *(make_record(n, batch_id="70000001") for n in (4, 5)),
        *(make_record(n, batch_id="70000004", **person) for n in (6, 7)),
        make_record(8, batch_id="70000004", source_file="b.csv"),
    ]
    data_dir = write_tables(tmp_path, keyed_records=records, **SMALL_LEDGER)
    assert_same_rows(billing.repeat_credits(spark, data_dir), [(7, 1, 2, 0.5)])


def test_report_is_sorted_by_date_and_persisted(
    spark, sample_dir, tmp_path, as_if_large
):
    report = billing.billing_report(spark, sample_dir, str(tmp_path))
    order_dates = [row.order_date or date.min for row in report.collect()]
    assert order_dates == sorted(order_dates)
    assert_same_rows(
        stored(spark, sample_dir, tmp_path, billing.BILLING_REPORT), report
    )


def test_daily_close_matches_reference_model(spark, data_dir, tmp_path):
    rates = {
        row["idtypes"]: row["cost_rate"]
        for row in read_input_rows(data_dir, "legacy_types")
    }
    new_batches = [
        {
            "batch_id": item.batch_id,
            "client_id": item.request["client_id"],
            "rate": rates[item.request["type_id"]],
        }
        for item in model.simulate_intake(data_dir, "D")[0]
        if not item.held
    ]
    known_batch_ids = {
        *model.read_batches_by_id(data_dir),
        *(row["batch_id"] for row in new_batches),
    }
    bookings = model.simulate_bookings(model.check_workbooks(data_dir, known_batch_ids))
    lines_by_client = defaultdict(list)
    for batch in run_sql(data_dir, INVOICE_LINES).to_pylist() + new_batches:
        _, count = bookings.get(batch["batch_id"], (None, batch.get("records")))
        lines_by_client[batch["client_id"]].append(
            (
                1,
                "records" not in batch,
                batch["batch_id"] in bookings,
                count is None,
                count or 0,
                (count or 0) * (batch["rate"] or 0),
            )
        )
    expected = [
        (client_id, *map(sum, zip(*rows)))
        for client_id, rows in lines_by_client.items()
    ]
    assert_same_rows(daily.daily_close(spark, data_dir, str(tmp_path)), expected)
    report = stored(spark, data_dir, tmp_path, billing.BILLING_REPORT).collect()
    assert sum(line.total or 0 for line in report) == sum(
        summary[-1] for summary in expected
    )


def test_daily_close_handles_same_day_return_and_is_idempotent_on_restart(
    spark, tmp_path
):
    files = [
        make_inbox_file("in/r1/a.pdf", "scan", make_pdf(2), 1),
        make_inbox_file(
            "back.xlsx",
            "workbook",
            make_workbook([["Batch_ID"], [70_000_005], [70_000_005]]),
        ),
    ]
    data_dir = write_tables(
        tmp_path / "data",
        intake_requests=[request(1)],
        inbox_files=files,
        **SMALL_LEDGER,
    )
    baseline_root = str(tmp_path / "unbroken")
    restart_root = str(tmp_path / "broken")
    expected = to_multiset([(7, 3, 1, 1, 1, 12, 3)])
    assert to_multiset(daily.daily_close(spark, data_dir, baseline_root)) == expected
    for stage in ("run_intake", "book_workbooks"):
        with stopped_at(daily, stage, afterwards=True):
            daily.daily_close(spark, data_dir, restart_root)
    assert to_multiset(daily.daily_close(spark, data_dir, restart_root)) == expected
    assert snapshot_outputs(spark, data_dir, restart_root) == snapshot_outputs(
        spark, data_dir, baseline_root
    )


def test_order_is_invoiced_exactly_once_after_all_batches_return(spark, tmp_path):
    ledger = SMALL_LEDGER | {
        "legacy_billables": [{"idtable1": 3}],
        "legacy_projects": [{"idprojects": 2, "billable_idtable1": 3}],
    }
    data_dir = write_tables(tmp_path / "data", **ledger)
    root = str(tmp_path / "out")
    run_date = date(2024, 11, 2)
    assert billing.invoice_orders(spark, data_dir, root).isEmpty()
    append_rows(
        data_dir, "keyed_records", [make_record(n, batch_id="70000004") for n in (1, 2)]
    )
    returns.record_returns(spark, data_dir, root, run_date)
    for _ in range(2):
        assert_same_rows(
            billing.invoice_orders(spark, data_dir, root, run_date),
            [(4, 3, 2, 12, 3, "billed", run_date, 3)],
        )
    assert billing.invoice_orders(spark, data_dir, root, date(2024, 11, 3)).isEmpty()
    assert_same_rows(
        stored(spark, data_dir, root, billing.INVOICES), [(3, run_date, 1, 3)]
    )
    assert_same_rows(
        stored(spark, data_dir, root, "orders").select("idorders", "bill_date"),
        [(4, run_date)],
    )
