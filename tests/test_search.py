"""The search box of the mapping screen."""

import pytest

from riskspark.operators import compliance

# Made-up controls.
CONTROLS = [
    (1, "AC-1", "Zugriff prüfen", "ISO 27001", True),
    (2, "AC-2", "Encrypt 100% of disks", "PCI_DSS", True),
    (3, "AC-3", "Encrypt 100 disks", "PCI DSS", True),
    (4, None, "Review", None, True),
    (5, "AC-1", "Zugriff prüfen", "ISO 27001", False),
    (6, "AC-1", "Zugriff prüfen", "ISO 27001", None),
]


@pytest.mark.parametrize("text, ids", [
    ("", {1, 2, 3, 4}),
    ("ac-1 zug", {1}),
    ("PRÜFEN ISO", {1}),
    ("prufen", set()),
    ("100%", {2}),
    ("i_d", {2}),
    (" review ", {4}),
])
def test_search_finds_literal_text_across_fields(spark, text, ids):
    controls = spark.createDataFrame(
        CONTROLS, "control_id long, control_code string, control_name string, regulation string, is_active boolean")
    assert {r.control_id for r in compliance.search_controls(controls, text).collect()} == ids
