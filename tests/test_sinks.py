"""Writers: partition-scoped replacement and quarantine reports.  Rows are made up for the test."""

from decimal import Decimal

from pyspark.sql import functions as F

from fareway.schemas import PAYMENTS_SPEC
from fareway.sources.sinks import export_without_personal_data, quarantine_payments
from fareway.sources.tables import Landed

from .tables import at, write_tables


def boarding(bid, day, name="Made Up Person"):
    return {"id": bid, "status": "onboarded", "onboarded_at": at(day, "08:00"), "created_at": at(day, "08:00"),
            "passenger_name": name, "_load_id": 1, "_loaded_at": at(day, "09:00")}


def test_export_replaces_only_its_days(spark, tmp_path):
    out = str(tmp_path / "export")
    first = write_tables(spark, str(tmp_path / "a"), {"boarding_records": [
        boarding("b1", "2026-03-20"), boarding("b2", "2026-03-21")]})
    export_without_personal_data(Landed(spark, first).boardings, out)
    second = write_tables(spark, str(tmp_path / "b"), {"boarding_records": [boarding("b3", "2026-03-21")]})
    export_without_personal_data(Landed(spark, second).boardings, out)
    published = spark.read.parquet(out)
    assert sorted(r["id"] for r in published.collect()) == ["b1", "b3"]
    assert "passenger_name" not in published.columns
    assert not any("Made Up" in str(v) for r in published.collect() for v in r)


def test_quarantine_reports_each_rule(spark, tmp_path):
    t = at("2026-03-23", "10:00")
    rows = [
        {"id": "ok", "amount": Decimal("5.00"), "status": "SUCCESSFUL", "created_at": t},
        {"id": "times", "amount": Decimal("5.00"), "status": "SUCCESSFUL"},
        {"id": "amount", "status": "SUCCESSFUL", "created_at": t},
        {"id": "negative", "amount": Decimal("-1.00"), "status": "SUCCESSFUL", "created_at": t},
        {"id": "blank", "amount": Decimal("5.00"), "status": "   ", "created_at": t},
        {"id": "blank", "amount": Decimal("5.00"), "status": "   ", "created_at": t},
    ]
    source = write_tables(spark, str(tmp_path / "src"), {"payment_transactions": [
        {**r, "_load_id": 1, "_loaded_at": t} for r in rows]})
    raw = Landed(spark, source).raw(PAYMENTS_SPEC.name)
    report = quarantine_payments(raw, str(tmp_path / "clean"), str(tmp_path / "quarantine"))
    assert report.clean_rows == 1
    assert report.rejected == {"no_audit_time": 1, "no_amount": 1, "negative_amount": 1, "no_status": 2}
    held = spark.read.parquet(str(tmp_path / "quarantine"))
    assert held.where(F.col("id") == "blank").count() == 2
