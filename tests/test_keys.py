"""Surrogate numbering: dense, in order and the same for any partitioning."""

from feedstar.operators.keys import max_key, number_rows


def test_numbers_follow_the_order_whatever_the_partitioning(spark):
    rows = [(f"label {i % 37:02d}", i) for i in range(500)]
    df = spark.createDataFrame(rows, "name STRING, n INT")
    for parts in (1, 7):
        numbered = number_rows(df.repartition(parts), ["name", "n"], 10).collect()
        assert {(r["name"], r["n"]): r["id"] for r in numbered} == {row: 11 + i for i, row in enumerate(sorted(rows))}
    assert number_rows(df.limit(0), ["name"], 10).count() == 0


def test_max_key_of_empty_table_is_zero(spark):
    assert max_key(spark.createDataFrame([], "id BIGINT")) == 0
