from pyspark.sql import functions as F

from quantfit.operators.sampling import positions, row_numbers, smallest_by


def test_positions_per_group_with_a_hot_group(spark):
    rows = [("hot", i, float((i * 7919) % 1000)) for i in range(3000)] + [("cold", i, float(i)) for i in range(50)]
    df = spark.createDataFrame(rows, "g string, id long, v double").repartition(6)
    got = positions(df, ["v", "id"], by=["g"], partitions=5).collect()
    for g in ("hot", "cold"):
        mine = sorted((r["v"], r["id"], r["pos"]) for r in got if r["g"] == g)
        assert [p for _, _, p in mine] == list(range(1, len(mine) + 1))


def test_row_numbers_dense(spark):
    df = spark.range(0, 1000).repartition(7)
    nums = sorted(r["row_no"] for r in row_numbers(df).collect())
    assert nums == list(range(1000))


def test_smallest_by_exact_count_per_group(spark):
    df = spark.range(0, 5000).select(
        (F.col("id") % 3).alias("g"), "id", (F.pmod(F.xxhash64("id"), F.lit(1 << 30)) / float(1 << 30)).alias("u"))
    out = smallest_by(df, "u", 40, tie=("id",), by=["g"]).collect()
    for g in range(3):
        mine = sorted((r["u"], r["id"]) for r in out if r["g"] == g)
        every = sorted((r["u"], r["id"]) for r in df.filter(F.col("g") == g).collect())
        assert mine == every[:40]


def test_positions_after_a_shuffle_are_a_permutation(spark):
    rows = [(i % 5, i, float((i * 2654435761) % 10007)) for i in range(6000)]
    df = spark.createDataFrame(rows, "g long, id long, v double").repartition(9, "id")
    first = positions(df, ["v", "id"], by=["g"], name="p1")
    both = positions(first, ["v", "id"], name="p2", partitions=6).collect()
    assert sorted(r["p2"] for r in both) == list(range(1, 6001))
    expect = {r[1]: k + 1 for k, r in enumerate(sorted(rows, key=lambda r: (r[2], r[1])))}
    assert all(r["p2"] == expect[r["id"]] for r in both)
