"""User functions as operators, lateral joins and SQL functions."""

from __future__ import annotations

from pyspark.sql import functions as F

from plumage.operators import extensions as X
from tests.compare import assert_same_rows


def words(text: str):
    return list(enumerate(text.split()))


def test_a_user_function_gives_the_same_rows_as_operator_lateral_join_and_sql(spark):
    texts = spark.createDataFrame([(1, "a b  c"), (2, ""), (3, None), (4, "d")], "id int, text string").repartition(3)
    ddl = "pos int, word string"
    want = [(1, 0, "a"), (1, 1, "b"), (1, 2, "c"), (4, 0, "d")]
    assert_same_rows(X.apply_function(texts, words, "text", ddl, ["id"]), want)
    split = X.table_function(words, ddl)
    assert_same_rows(texts.lateralJoin(split(F.col("text").outer())).select("id", "pos", "word"), want)
    texts.createOrReplaceTempView("user_texts")
    spark.udtf.register("user_words", split)
    assert_same_rows(spark.sql("SELECT id, pos, word FROM user_texts t, LATERAL user_words(t.text)"), want)
