"""Keys stored more than once, counted by hand.  All rows are made up for the test."""

from paymart.operators.audit import repeated_keys


def test_counts_rows_and_distinct_values_of_repeated_keys(spark):
    rows = [("a", 1, "x"), ("a", 1, "x"), ("a", 1, "y"), ("a", 2, "x"), ("b", 1, "x"), ("c", None, None), ("c", None, None)]
    table = spark.createDataFrame(rows, "key string, at int, value string")
    found = repeated_keys(table, ["key"], {"distinct_rows": table.columns, "distinct_times": ["at"]})
    assert sorted(map(tuple, found.collect())) == [("a", 4, 3, 2), ("c", 2, 1, 0)]


def test_no_repeated_key_gives_no_rows(spark):
    table = spark.createDataFrame([("a", 1), ("b", 1)], "key string, at int")
    assert repeated_keys(table, ["key"], {"distinct_times": ["at"]}).collect() == []
