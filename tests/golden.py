"""Golden dataset: four small synthetic change logs and the hand-computed dashboard summary.

2026-07-01 is a Wednesday, and local midnight is 18:30 UTC. Later rows are newer versions.
"""

from datetime import date

from tests.support import Data, make_change, chart, make_comment, order, status

FIRST, LAST = date(2026, 5, 30), date(2026, 7, 3)
JULY_1 = date(2026, 7, 1)
JULY_2 = date(2026, 7, 2)

LOGS: Data = {
    "order_log": [
        # The first and last second of July 1 in local time.
        order("o01", "2026-06-30 18:30", regimen_name="PET CT", assigned_to_name=None),
        order("o01", "2026-06-30 18:30", regimen_name="PET CT"),
        order(
            "o02",
            "2026-07-01 18:29:59",
            patient_id="p2",
            assigned_to_name=" Unassigned ",
        ),
        order("o03", patient_id="p3", regimen_name="CT Chest"),
        order(
            "o04",
            patient_id=None,
            regimen_name="X-Ray",
            assigned_to_name="",
            change_type=None,
        ),
        order("o05", regimen_name="Nuclear stress", assigned_to_name=None),
        # Same-day orders for the same patient and regimen both count as unique.
        order("o06", patient_id="p6", regimen_name="Mammogram"),
        order("o07", "2026-07-01 06:00", patient_id="p6", regimen_name="Mammogram"),
        order("o08"),
        order("o08", change_type="DELETE"),
        # Case history is scoped per tenant, and a delete with a null org_id is a no-op.
        order("o09", patient_id="p2", org_id="B"),
        make_change(order_id="o09", org_id=None, change_type="DELETE"),
        order("o10", "2026-07-01 18:30", patient_id="p10", regimen_name="CTA Neck"),
        # 30 days before o02, 31 days before o03, and an earlier order without an MRN.
        order("o11", "2026-06-01 05:00", patient_id="p2"),
        order("o12", "2026-05-31 05:00", patient_id="p3", regimen_name="CT Chest"),
        order("o13", "2026-06-30 18:29:59", patient_id=None, regimen_name="X-Ray"),
        # A Saturday order produces no summary row, but still makes o10 a repeat case.
        order("o14", "2026-06-27 05:00", patient_id="p10", regimen_name="CTA Neck"),
    ],
    "status_log": [
        status("o01", " Authorized ", at="2026-07-01 07:00"),
        status("o01", "pending"),
        status("o02", "pending"),
        status("o02", "denied"),
        status("o03", "no_auth_required", change_sequence_number=0, uuid="b"),
        status("o03", "pending", change_sequence_number=0, uuid="a"),
        status("o04", "pending"),
        status("o04", "authorized", source_timestamp=None),
        status("o05", "authorized"),
        status("o06", "denied"),
        status("o06", "denied", change_type="DELETE"),
        status("o07", "pending", change_type="DELETE"),
        status("o07", "authorized"),
        status("o08", "authorized"),
        status("o09", "rejected", org_id="B"),
        status("o10", "no_auth_required"),
    ],
    "demographics_log": [
        chart("d1", "o01", "m1"),
        # o05 joins to two charts, so it counts as two cases but is priced once.
        chart("d2", "o05", "m5a"),
        chart("d3", "o05", "m5b"),
        chart("d4", "o02", None),
        chart("d5", "o02", "m2"),
        chart("d5", "o02", "m2", change_type="DELETE"),
    ],
    "comment_log": [
        # o01 counts as both authorized and denied; its dollar value counts as authorized.
        make_comment("c1", "o01", "denial"),
        make_comment("c2", "o02", "denial"),
        make_comment("c3", "o02", "denial"),
        make_comment("c4", "o04", " DENIAL "),
        make_comment("c5", "o06", "denial"),
        make_comment("c5", "o06", "denial", change_type="DELETE"),
        make_comment("c6", "o07", "note"),
    ],
}

# Summary table columns from org_id through total_scans_value_usd.
EXPECTED_SUMMARY = [
    ("A", date(2026, 6, 1), 1, 1, 100.0, "", 0, 0, 0, 0, 0.0, 0, 0),
    ("A", date(2026, 6, 30), 1, 1, 100.0, "", 0, 0, 0, 0, 0.0, 0, 0),
    ("A", JULY_1, 8, 7, 50.0, "m5a, m5b, p2", 4, 1, 1, 3, 57.1, 3300, 12100),
    ("A", JULY_2, 1, 0, 100.0, "", 0, 1, 0, 0, 0.0, 0, 0),
    ("B", JULY_1, 1, 1, 100.0, "", 0, 0, 0, 1, 0.0, 3000, 3000),
]
