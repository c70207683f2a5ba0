"""Which words unrecognized drawings look like."""

import pytest

from sketchrank.config import scratch_path
from sketchrank.operators import lookalikes

LINE, COLUMN, FAR = [[[0, 60], [4, 4]]], [[[4, 4], [0, 60]]], [[[200], [200]]]


@pytest.mark.parametrize("block", [1, 500])
def test_closest_words(spark, monkeypatch, block):
    monkeypatch.setattr(lookalikes, "BLOCK", block)
    rows = [("river", True, LINE), ("road", True, LINE), ("tree", True, COLUMN), ("tree", False, LINE), ("road", False, COLUMN),
            ("cloud", False, FAR), ("cloud", False, []), ("cloud", False, None), ("road", False, [LINE[0], LINE[0]])]
    drawings = spark.createDataFrame(rows, "word string, recognized boolean, drawing array<array<array<int>>>")
    found = sorted(map(tuple, lookalikes.closest_words(drawings, scratch_path(spark, "images")).collect()))
    assert found == [("cloud", None, 0.0), ("road", "river", 1.0), ("road", "tree", 1.0), ("tree", "river", 1.0)]
