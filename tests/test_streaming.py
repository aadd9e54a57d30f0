
from quantfit.plans.exports import clean_lines
from quantfit.schema import EXPORT_LINES_SCHEMA, RAW_FIELDS
from quantfit.streaming.clean_stream import read_clean_output, start_clean_stream


def _lines(spark):
    header = ",".join(RAW_FIELDS)
    record = ["V1", "35.1 in"] + [""] * 64
    good = ",".join(record)
    rows = [(1, "arc", 1, header), (2, "arc", 2, good), (3, "arc", 3, good), (4, "arc", 4, ""),
            (5, "arc", 5, 'bad "quote'), (6, "arc", 6, "a,b"), (7, "arc", 7, good.replace("V1", "V2") + "\r")]
    import datetime as dt

    t0 = dt.datetime(2020, 1, 1)
    return spark.createDataFrame([(i, a, n, t0 + dt.timedelta(minutes=i), s) for i, a, n, s in rows],
                                 EXPORT_LINES_SCHEMA)


def test_stream_restart_handles_every_line_once(spark, scratch):
    lines = _lines(spark)
    src, out, ckpt = scratch + "/src", scratch + "/out", scratch + "/ckpt"
    lines.filter("line_id <= 3").coalesce(1).write.parquet(src + "/f1")
    lines.filter("line_id > 3 and line_id <= 5").coalesce(1).write.parquet(src + "/f2")
    start_clean_stream(spark, src, out, ckpt).awaitTermination()
    # stopped; more lines arrive; restarted from the same checkpoint
    lines.filter("line_id > 5").coalesce(1).write.parquet(src + "/f3")
    start_clean_stream(spark, src, out, ckpt).awaitTermination()
    clean, rejects = clean_lines(lines)
    got = sorted(map(tuple, read_clean_output(spark, out).collect()), key=repr)
    assert got == sorted(map(tuple, clean.collect()), key=repr)
    q = sorted(map(tuple, read_clean_output(spark, out, "quarantine").collect()))
    assert q == sorted(map(tuple, rejects.collect()))
    assert [r[0] for r in read_clean_output(spark, out).orderBy("vin").select("vin").collect()] == ["v1", "v1", "v2"]
    assert sorted(r["reason"] for r in rejects.collect()) == ["blank", "field_count", "odd_quotes"]
