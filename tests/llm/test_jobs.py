"""Jobs over folders of small tables made up for the test."""

import math

import pytest

from martlake.llm.jobs import nearest_vectors


def test_vectors_with_large_components(make, tmp_path):
    rows = [(0, [2.0**5, 0.5]), (50, [1.0, -1.0]), (1, [2.0**41, 3.0]), (2, [-(2.0**41), 7.0]), (3, [0.25, 9.0]),
            (4, [math.inf, 0.0]), (5, [math.nan, 0.0]), (6, [None, 0.0]), (7, None), (8, [0.001, 1.999])]
    make(rows, "vec_id long, embedding array<double>").write.parquet(f"{tmp_path}/small/embeddings.parquet")
    scaled = {i: [math.floor(256 * x) for x in v] for i, v in rows if v and all(x is not None and math.isfinite(x) for x in v)}
    expected = set()
    for q in (0, 50):
        best = sorted((-sum(a * b for a, b in zip(scaled[q], v)), i) for i, v in scaled.items() if i != q)
        expected |= {(q, rank, i, -s) for rank, (s, i) in enumerate(best[:5], 1)}
    assert max(s for *_, s in expected) > 2**62
    spark = make([], "a int").sparkSession
    assert {tuple(r) for r in nearest_vectors(spark, f"{tmp_path}/small").collect()} == expected
    for name, value in (("product", 2.0**41), ("component", 2.0**60)):
        make([(0, [value]), (1, [value])], "vec_id long, embedding array<double>").write.parquet(f"{tmp_path}/{name}/embeddings.parquet")
        with pytest.raises(Exception, match="does not fit|too large"):
            nearest_vectors(spark, f"{tmp_path}/{name}").collect()
