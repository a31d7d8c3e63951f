"""Column expressions for raw text."""

from pyspark.sql import functions as F

from plumage.functions import text as X


def _eval(spark, col, values, typ="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {typ}")
    return [r[0] for r in df.select(col).collect()]


def test_split_drops_trailing_empty_fields(spark):
    got = _eval(spark, X.split_fields("v"), ["a,b,,", "", ",,,", "a,,b", ",a"])
    assert got == [["a", "b"], [], [], ["a", "", "b"], ["", "a"]]


def test_split_with_limit_keeps_rest_in_last_element(spark):
    got = _eval(spark, X.split_fields("v", 3), ["a,b,c,d,,"])
    assert got == [["a", "b", "c,d"]]


def test_field_count_matches_split(spark):
    values = ["a,b,,", "", ",,,", "a,,b", "x"]
    assert _eval(spark, X.field_count("v"), values) == [2, 0, 0, 3, 1]


def test_trim_removes_spaces_and_control_characters(spark):
    got = _eval(spark, X.trim_control(F.col("v")), ["\t ?\x01 ", " 3", "3 ", "a b"])
    assert got == ["?", "3", "3", "a b"]


def test_decimal_and_integer_tokens(spark):
    values = ["05", "1.", ".5", "-2.5e3", "+3", "abc", "n/a", "1..5", "", "2.0"]
    dec = _eval(spark, X.is_decimal(F.col("v")), values)
    assert dec == [True, True, True, True, True, False, False, False, False, True]
    ints = _eval(spark, X.is_integer(F.col("v")), values)
    assert ints == [True, False, False, False, True, False, False, False, False, False]
    pos = _eval(spark, X.is_positive_integer(F.col("v")), ["3", "05", "+7", "0", "-1", "00", "-0"])
    assert pos == [True, True, True, False, False, False, False]


def test_remove_whitespace(spark):
    assert _eval(spark, X.remove_whitespace(F.col("v")), ["S 1 , 1\r", "\tS2,0 "]) == ["S1,1", "S2,0"]


def test_id_hash_is_first_eight_md5_hex_digits(spark):
    import hashlib

    got = _eval(spark, X.id_hash("split:42:", F.col("v")), ["S1", "S2"])
    want = [int(hashlib.md5(f"split:42:{s}".encode()).hexdigest()[:8], 16) for s in ["S1", "S2"]]
    assert got == want


def test_command_line_finds_jobs():
    from plumage.__main__ import find_job
    from plumage.plans import training

    assert find_job("train_ensemble") is training.train_ensemble
    import pytest

    with pytest.raises(SystemExit):
        find_job("write_examples")
