"""Check digits and number generation."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from boxline.operators import containers as ct

PRESETS = [
    ("maersk", "MSKU", 0, "https://maersk.example/track/"),
    ("cosco", "CCLU", 0, "https://cosco.example/track/"),
    ("cosco", "CSLU", 1, "https://cosco.example/track/"),
    ("cmacgm", "CMAU", 0, "https://cmacgm.example/track/"),
    ("cmacgm", "CMCU", 1, "https://cmacgm.example/track/"),
]


@pytest.fixture(scope="module")
def carriers(spark):
    return spark.createDataFrame(PRESETS, "carrier string, prefix string, prefix_pos int, endpoint string")


# Container numbers made up for the test, including deliberately malformed ones.
CHECKS = [
    ("CSQU3054383", True),
    ("CSQU3054384", False),
    ("MSKU0000080", True),  # remainder 10 needs digit 0
    ("MSKU000000A", False),  # a letter as check character
    ("MSKU0000006XYZ", True),  # characters after the eleventh are ignored
    ("msku0000006", False),  # lower case counts as -1
    ("abcdefghij0", True),  # junk can pass: sum -1023, remainder 0
    ("?0000000000", True),  # '?' counts as 11
    ("MSKU000000", False),  # too short
    ("", False),
    (None, False),
    ("ＭＳＫＵ0000006", False),  # full-width letters count as -1
]


@pytest.mark.parametrize("boundary,count", [(1, 0), (6, 3), (7, 5), (200, 100), (12345, 6172)])
def test_valid_counts(spark, carriers, boundary, count):
    assert ct.generate_containers(carriers, boundary).count() == count


def test_first_and_last_per_prefix(spark, carriers):
    rows = ct.generate_containers(carriers, 200).collect()
    by = {}
    for r in rows:
        by.setdefault(r.prefix, []).append(r.container_number)
    want = {"MSKU": ("MSKU0000006", "MSKU0000198"), "CCLU": ("CCLU0000002", "CCLU0000194"),
            "CSLU": ("CSLU0000003", "CSLU0000195"), "CMAU": ("CMAU0000005", "CMAU0000197"),
            "CMCU": ("CMCU0000006", "CMCU0000198")}
    for p, (first, last) in want.items():
        assert len(by[p]) == 20 and min(by[p]) == first and max(by[p]) == last


def test_candidates_shape(spark, carriers):
    df = ct.container_candidates(carriers, 200, ["cosco"])
    assert df.count() == 2 * 199
    assert df.where(F.col("n") == 7).select("container_number").orderBy("container_number").collect()[0][0] == "CCLU0000007"


def test_boundary_refused(spark, carriers):
    with pytest.raises(ValueError):
        ct.generate_containers(carriers, 10_000_001)
    with pytest.raises(ValueError):
        ct.container_candidates(carriers, 10_000_001)
