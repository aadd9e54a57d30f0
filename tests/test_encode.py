from quantfit.operators import encode as enc


def _counts(spark):
    rows = [("c", lv) for lv, n in [("a", 40), ("b", 25), ("c", 10), ("d", 9), ("e", 8), ("f", 8)] for _ in range(n)]
    return spark.createDataFrame(rows, "column_name string, v string").withColumnRenamed("v", "c")


def _order(spark, keep_top):
    df = spark.createDataFrame(
        [(lv,) for lv, n in [("a", 40), ("b", 25), ("c", 10), ("d", 9), ("e", 8), ("f", 8)] for _ in range(n)], "c string")
    decided = enc.top_levels(enc.level_counts(df, ["c"]), {"c": keep_top}, columns=["c"])
    kept = sorted(r["level"] for r in decided.filter("kept").collect())
    order = [r["level"] for r in enc.level_index(decided).orderBy("position").collect()]
    return kept, order


def test_lumping_examples(spark):
    assert _order(spark, 0.5) == (["a", "b", "c"], ["a", "000_OTHERS", "b", "c"])
    assert _order(spark, 0.92) == (["a", "b", "c", "d", "e"], ["a", "b", "c", "d", "000_OTHERS", "e"])
    assert _order(spark, 1.0) == (["a", "b", "c", "d", "e", "f"], ["a", "b", "c", "d", "e", "f"])


def test_dictionary_round_trip_encodes_new_rows(spark, scratch):
    from quantfit.sources import stores

    df = spark.createDataFrame([(v,) for v in ["x"] * 6 + ["y"] * 3 + ["z"]], "c string")
    dictionary, encoding = enc.learn_encoding(df, ["c"], {"c": 0.5})
    path = stores.save_levels(dictionary, scratch + "/levels")
    loaded = stores.load_levels(spark, path)
    assert sorted(map(tuple, loaded.collect()), key=repr) == sorted(map(tuple, dictionary.collect()), key=repr)
    again = enc.encoding_from_dictionary(loaded, ["c"])
    new = spark.createDataFrame([("x",), ("y",), ("never seen",), (None,)], "c string")
    a = [r[0] for r in enc.one_hot(new, encoding).collect()]
    b = [r[0] for r in enc.one_hot(new, again).collect()]
    assert a == b
    assert encoding.names() == again.names()
    lumped = [r[0] for r in enc.lump_levels(new, encoding).collect()]
    assert lumped[2] == "000_OTHERS" and lumped[3] == "000_OTHERS"


def test_levels_without_number_are_lumped_by_join(spark):
    df = spark.range(250_000).selectExpr("id", "lpad(id, 6, '0') as many", "if(id % 10 = 0, 'rare' || id, 'common') as few")
    dictionary = enc.learn_dictionary(df, ["many", "few"], {"many": 0.5, "few": 0.95})
    assert dictionary.where("column_name = 'many'").count() == 250_001  # and the lumped total
    got = enc.lump_by_dictionary(df, dictionary, ["many", "few"])
    assert got.columns == df.columns
    assert got.where("many = if(id < 125000, lpad(id, 6, '0'), '000_OTHERS')").count() == 250_000
    small = df.where("id < 2000")
    learned = enc.learn_dictionary(small, ["many", "few"], 0.7)
    joined, compared = (enc.lump_by_dictionary(small, learned, ["many", "few"], inline=n) for n in (0, 5000))
    assert joined.exceptAll(compared).isEmpty() and compared.exceptAll(joined).isEmpty()


def test_expand_array_and_vectors(spark):
    from pyspark.ml.linalg import Vectors

    from quantfit.operators.design import expand_array

    df = spark.createDataFrame([([1.0, 2.0],), ([3.0, 4.0],)], "a array<double>")
    assert [tuple(r) for r in expand_array(df, "a", names=["p", "q"]).collect()] == [(1.0, 2.0), (3.0, 4.0)]
    v = spark.createDataFrame([(Vectors.sparse(3, [1], [5.0]),), (Vectors.dense([1.0, 0.0, 2.0]),)], ["v"])
    assert [tuple(r) for r in expand_array(v, "v", size=3).collect()] == [(0.0, 5.0, 0.0), (1.0, 0.0, 2.0)]


def test_design_publishes_term_names(spark, sf001):
    from quantfit.operators.design import term_names
    from quantfit.plans import listings

    d = listings.design_matrix(spark, sf001)
    names = term_names(d)
    assert names[0] == "intercept" and names[1:16] == list(listings.NUMERIC_PREDICTORS)
    assert len(names) == len(d.first()["x"])
    oh = listings.one_hot_encode(spark, sf001)
    assert term_names(oh, "indicators") == names[16:]
