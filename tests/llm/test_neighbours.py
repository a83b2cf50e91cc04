import numpy as np

from ledgerlens.llm.neighbours import nearest_neighbours


def test_equals_brute_force(spark):
    random = np.random.default_rng(2)
    rows = [(i, random.normal(size=12).tolist()) for i in range(300)]
    rows += [(i, rows[3][1]) for i in range(300, 330)]
    rows += [(400, None), (401, [0.0] * 12), (402, [float("nan")] * 12), (403, [None] * 12), (404, [1.0, 2.0]), (405, [1e200] * 12), (None, [1.0] * 12)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = {}
    for r in nearest_neighbours(table.where("vec_id % 50 = 0 or vec_id = 404"), table).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append(r["vec_id"])
    usable = [(i, np.array(v) / np.linalg.norm(np.array(v) / max(v)) / max(v)) for i, v in rows[:330] + [rows[335]]]
    for q, v in usable:
        if q % 50 == 0:
            assert found.pop(q) == [i for _, i in sorted((-round(float(v @ w), 12), i) for i, w in usable if i != q)[:5]]
    assert not found


def test_repeated_rows_take_one_place(spark):
    rows = [(0, [1.0, 0.0])] + [(1, [1.0, 0.1])] * 9 + [(i, [1.0, i / 5]) for i in range(2, 8)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest_neighbours(table.where("vec_id = 0"), table, k=5).orderBy("rank").collect()
    assert [r["vec_id"] for r in found] == [1, 2, 3, 4, 5]
