import math
import os
import zipfile

from pyspark.sql import functions as F

from quantfit.plans.tables import spread
from quantfit.schema import LISTINGS_SCHEMA
from quantfit.session import settings
from quantfit.sources.archives import read_zip_lines
from quantfit.sources.csv import read_typed_csv, write_csv


def test_zip_lines_round_trip(spark, scratch):
    # made-up archive contents: CRLF endings, accents, a long line and a blank line
    archives = {
        "a.csv": ["h1,h2", "x,é\r", "", "y" * 34000],
        "b.csv": ["only one line"],
    }
    for name, lines in archives.items():
        with zipfile.ZipFile(os.path.join(scratch, name + ".zip"), "w") as zf:
            zf.writestr(name, "".join(s + "\n" for s in lines).encode("utf-8"))
    got = sorted(tuple(r) for r in read_zip_lines(spark, scratch).collect())
    want = sorted((a, i + 1, s) for a, lines in archives.items() for i, s in enumerate(lines))
    assert got == want


def test_listings_csv_round_trip_keeps_odd_values(spark, scratch):
    names = [f.name for f in LISTINGS_SCHEMA.fields]
    base = {f.name: (None if f.dataType.simpleString() == "string" else None) for f in LISTINGS_SCHEMA.fields}
    # made-up odd rows: quotes, commas, a line break, unicode, apostrophes, NaN, nulls, blanks kept
    odd = [
        dict(base, vin="a", sp_name='o\'brien, "best" cars', city="velmoré", mileage=float("nan"), price=1.5),
        dict(base, vin="b", sp_name="two\nlines", city="  padded  ", price=None),
        dict(base, vin="c", major_options="['x', 'y']", price=-0.0, year=2020.0),
    ]
    rows = [tuple(r[n] for n in names) for r in odd] * 2
    df = spark.createDataFrame(rows, LISTINGS_SCHEMA)
    back = read_typed_csv(spark, write_csv(df, scratch + "/csv"), LISTINGS_SCHEMA)

    def key(r):
        return tuple("nan" if isinstance(v, float) and math.isnan(v) else v for v in r)

    assert sorted(map(key, back.collect()), key=repr) == sorted(map(key, df.collect()), key=repr)


def test_a_table_of_one_row_group_is_spread_over_tasks(spark, scratch):
    path = f"{scratch}/one"
    spark.range(0, 40_000, 1, 1).selectExpr("id", "sha2(cast(id as string), 256) as line").write.parquet(path)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "100000", "spark.sql.files.openCostInBytes": "1"}):
        df = spark.read.parquet(path)
        assert df.rdd.getNumPartitions() > 8
        sizes = [r["count"] for r in spread(df, task_rows=2000).groupBy(F.spark_partition_id()).count().collect()]
        assert sum(sizes) == 40_000 and max(sizes) < 3000
        even = df.repartition(20)
        assert spread(even, task_rows=2000) is even


def test_cached_export_lines_are_dealt_in_small_parts(spark, scratch, monkeypatch):
    from quantfit.plans import exports
    from quantfit.schema import RAW_FIELDS

    monkeypatch.setattr(exports, "CACHED_LINES", 100)
    record = ",".join("1" for _ in RAW_FIELDS)
    lines = spark.range(1, 4001, numPartitions=1).select(
        F.col("id").alias("line_id"), F.lit("a").alias("archive"), F.col("id").alias("line_no"), F.current_timestamp().alias("received_at"),
        F.when(F.col("id") % 10 == 0, "1,2").otherwise(record).alias("line"))
    done = exports.write_clean_exports(lines, f"{scratch}/out")
    assert (done["records"], done["reasons"]) == (3599, {"records": 3599, "field_count": 400})
    parts = spark.read.parquet(done["listings"]).groupBy(F.input_file_name()).count()
    assert parts.agg(F.max("count")).first()[0] <= 200
    assert {r["n_fields"] for r in spark.read.parquet(done["rejects"]).collect()} == {2}
