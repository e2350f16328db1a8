from pyspark.sql import functions as F

from carewise.functions.columns import age_group, parse_ymd, percent_label, race_group, safe_ratio, sex_label


def test_birth_dates_parse_in_three_layouts(spark):
    texts = ["2005-06-15", "20050615", "2005/6/5", "", "2005-02-30", " ", "2005-6-5"]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(parse_ymd("s")).collect()]
    assert [None if d is None else d.isoformat() for d in got] == [
        "2005-06-15", "2005-06-15", "2005-06-05", None, None, None, "2005-06-05"
    ]


def test_recodes_keep_missing_where_required(spark):
    df = spark.createDataFrame([(1, 1, 2), (2, 2, -1), (None, None, None), (5, 99, 14)], "sex int, race int, age int")
    rows = df.select(sex_label("sex"), race_group("race"), age_group("age")).collect()
    assert [tuple(r) for r in rows] == [
        ("male", "1white", "0-2"), ("female", "black", "0-2"), (None, "other", None), ("female", "other", "14+")
    ]


def test_safe_ratio_and_labels(spark):
    df = spark.createDataFrame([(1, 0), (1, 4), (None, 2)], "a int, b int")
    assert [r[0] for r in df.select(safe_ratio("a", "b", 100.0)).collect()] == [None, 25.0, None]
    assert spark.range(1).select(percent_label(F.lit(0.1234))).first()[0] == "12.3%"
