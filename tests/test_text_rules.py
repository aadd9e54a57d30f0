import random

from pyspark.sql import functions as F

from quantfit.functions import text as tx
from quantfit.sources.exports import line_reason, split_fields


def _one(spark, expr, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_strip_unit_and_number(spark):
    got = _one(spark, lambda c: tx.to_double(tx.strip_unit(c)), ["35.1 in", "5 seats", "--", "", "  ", "abc", " 7 in"])
    assert got == [35.1, 5.0, None, None, None, None, 7.0]


def test_first_token(spark):
    assert _one(spark, tx.first_token, ["V6 Flex Fuel Vehicle", "I4", "", "  "]) == ["V6", "I4", None, None]


def test_lead_word(spark):
    got = _one(spark, tx.lead_word, ['"Black, Leather"', "Red;Tan", "Magnetic Metallic", "Black (Charcoal)", "", ",x", ";y"])
    assert got == ["Black", "Red", "Magnetic", "Black", "", "", ""]


def test_fill_unknown(spark):
    assert _one(spark, tx.fill_unknown, ["SUV / Crossover", "", "a\tb"]) == ["SUV/Crossover", "unknown", "a\tb"]
    assert _one(spark, lambda c: tx.fill_unknown(c, squash=False), ["", "1 0"]) == ["unknown", "1 0"]


def test_month_part(spark):
    assert _one(spark, tx.month_part, ["2020-09-08", "", "20200908"]) == ["09", None, None]


def test_blank_patterns(spark):
    assert _one(spark, lambda c: tx.blank_pattern(c, tx.QUOTED_TEXT), ['"Clean, one owner"', 'a"b"c"d']) == ["", "ac\"d"]
    assert _one(spark, lambda c: tx.blank_pattern(c, tx.QUOTED_OPTION_LIST),
                ["\"['Sunroof', 'Alloy']\"", "['Sunroof']"]) == ["", "['Sunroof']"]
    assert _one(spark, lambda c: tx.blank_pattern(c, tx.QUOTED_POWER), ['"177 hp @ 5,750 RPM"']) == [""]
    assert _one(spark, lambda c: tx.blank_pattern(c, tx.QUOTED_TORQUE), ['"200 lb-ft @ 1,750 RPM"']) == [""]


def test_csv_unquote(spark):
    assert _one(spark, tx.csv_unquote, ['"a, b"', 'say ""hi""', '"x ""y"""', '"']) == ["a, b", 'say ""hi""', 'x "y"', '"']


def _split_by_rule(line):
    """Brute force: a comma separates exactly when an even number of quotes follows it."""
    fields, cur = [], []
    for i, ch in enumerate(line):
        if ch == "," and line[i + 1:].count('"') % 2 == 0:
            fields.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
    fields.append("".join(cur))
    return fields


def test_split_matches_quote_parity_rule(spark):
    rng = random.Random(7)
    lines = ["", ",", "a,b", '"a,b",c', 'a"b,c"d,e', '"unbalanced,x', 'x,"y', '"",""', "é,ø,\"ü,ß\"", "trail,,"]
    for _ in range(300):
        lines.append("".join(rng.choice('ab,," ') for _ in range(rng.randint(0, 25))))
    lines.append('"' + "x, " * 12000 + '",tail')  # a quoted field of about 36,000 characters
    df = spark.createDataFrame([(s,) for s in lines], "line string")
    got = [r[0] for r in df.select(split_fields(F.col("line"))).collect()]
    for line, fields in zip(lines, got):
        assert fields == _split_by_rule(line), line[:80]


def test_reject_reasons(spark):
    df = spark.createDataFrame([("",), ('a"b',), ("a,b",), (",".join(["x"] * 66),)], "text string")
    out = df.select(line_reason(F.col("text"), F.size(split_fields(F.col("text"))))).collect()
    assert [r[0] for r in out] == ["blank", "odd_quotes", "field_count", None]
