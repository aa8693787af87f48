"""Tests for the billing reports, with hand-computed expected results."""

from datetime import date
from decimal import Decimal

from tests.building import rows
from tests.comparing import collect_rows
from wardlens.plans import accounts, billing_audit, revenue


def test_monthly_revenue_aggregates_across_years_but_trailing_revenue_does_not(
    spark, extracts
):
    invoices = [("2019-05-01", "10.00"), ("2025-05-31", "5.00"), (None, "1.00")]
    source = extracts(invoice=rows("invoice_date total_amount", *invoices))
    assert collect_rows(revenue.monthly_revenue(spark, source)) == [
        (5, "may      ", 15)
    ]
    assert collect_rows(revenue.trailing_revenue(spark, source)) == [
        (date(2025, 5, 1), 5)
    ]


def test_invoice_lines_do_not_fan_out_invoice_totals(spark, extracts):
    source = extracts(
        patient=rows("patient_id", 1, 2),
        invoice=rows("patient_id total_amount paid_amount", (1, "100.00", "120.00")),
        invoice_line=rows(
            "invoice_id quantity unit_price",
            (1, 2, "1.25"),
            (1, -1, "3.00"),
            (1, None, "1.00"),
        ),
    )
    assert collect_rows(accounts.largest_bills(spark, source)) == [
        (1, "", 100, 3),
        (2, "", 0, 0),
    ]
    assert [
        row[7]
        for row in collect_rows(revenue.invoice_summary(spark, source, invoice_id=1))
    ] == [-20]
    lines = sorted(
        collect_rows(revenue.invoice_line_breakdown(spark, source, invoice_id=1))
    )
    assert [row[5] for row in lines] == [Decimal("2.50"), -3, None]


def test_invoice_with_null_payment_is_outstanding_but_excluded_from_patient_balance(
    spark, extracts
):
    source = extracts(
        patient=rows("patient_id", 1),
        invoice=rows(
            "patient_id total_amount paid_amount",
            (1, "100.00", "40.00"),
            (1, "50.00", None),
        ),
    )
    assert collect_rows(accounts.patient_balances(spark, source)) == [(1, "", 60)]
    assert collect_rows(accounts.outstanding_balances(spark, source)) == [(1, "", 110)]


def test_averages_round_half_away_from_zero_without_double_rounding(spark, extracts):
    lines = [
        ("up", "1.00"),
        ("up", "1.01"),
        ("down", "-1.00"),
        ("down", "-1.01"),
        ("none", None),
    ]
    lines += [
        ("just under a half", "100.00"),
        *[("just under a half", "0.00")] * 20_000,
    ]
    prices = revenue.average_line_price(
        spark, extracts(invoice_line=rows("item_desc unit_price", *lines))
    )
    expected = [
        ("none", None),
        ("up", Decimal("1.01")),
        ("just under a half", 0),
        ("down", Decimal("-1.01")),
    ]
    assert collect_rows(prices) == expected


def test_invoice_with_null_total_is_counted_and_can_be_latest(spark, extracts):
    invoices = [(1, "2025-01-01", "10.00"), (1, "2025-01-01", None), (1, None, "20.00")]
    source = extracts(
        patient=rows("patient_id", 1),
        invoice=rows("patient_id invoice_date total_amount", *invoices),
    )
    assert collect_rows(accounts.top_average_invoice(spark, source)) == [
        (1, None, 15, 3)
    ]
    assert collect_rows(accounts.latest_invoice(spark, source)) == [
        (1, None, date(2025, 1, 1), None)
    ]


def test_invoice_matches_stay_from_admission_to_30_days_after_discharge(
    spark, extracts
):
    invoice_dates = {1: "2024-12-31", 2: "2025-01-01", 3: "2025-02-09", 4: "2025-02-10"}
    stays = [
        (patient_id, "2025-01-01 12:00", "2025-01-10 12:00")
        for patient_id in invoice_dates
    ]
    stays += [(5, "2025-05-01", "2025-05-16 23:59"), (6, "2025-05-01", "2025-05-17")]
    source = extracts(
        admission=rows("patient_id admit_date discharge_date", *stays),
        invoice=rows("patient_id invoice_date", *invoice_dates.items()),
    )
    assert sorted(
        row[1] for row in collect_rows(billing_audit.unbilled_discharges(spark, source))
    ) == [1, 4, 5]


def test_reconciliation_reports_each_finding_type(spark, extracts):
    lines = [
        (1, 2, "5.00"),
        (3, 2, "5.00"),
        (3, None, "1.00"),
        (4, 1, "9.99"),
        (5, 1, "1.00"),
        (None, 1, "1.00"),
    ]
    source = extracts(
        invoice=rows("total_amount", *["10.00"] * 4),
        invoice_line=rows("invoice_id quantity unit_price", *lines),
    )
    findings = billing_audit.invoice_reconciliation(spark, source).select(
        "invoice_id", "difference", "finding"
    )
    assert sorted(collect_rows(findings)) == [
        (2, 10, "no_lines"),
        (3, 0, "incomplete"),
        (4, Decimal("0.01"), "mismatch"),
        (5, None, "no_invoice"),
    ]
