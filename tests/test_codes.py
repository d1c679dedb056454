"""Column expressions on hand-made values, including odd ones."""

from pyspark.sql import functions as F

from enrolkit.functions.codes import (
    location_path,
    member_source,
    member_year,
    normalize_code,
    title_case,
    uai_valid,
    whole_number,
)


def check_letter(code7: str) -> str:
    return "abcdefghjklmnprstuvwxyz"[int(code7) % 23]


def test_normalize_code(spark):
    rows = [("1.05",), ("2.0",), (" 12 ",), ("NANTES",), ("None",), ("nan",), ("a\tb",), ("",), (None,), ("Nanvière x",)]
    df = spark.createDataFrame(rows, "raw string").select("raw", normalize_code(F.col("raw")).alias("clean"))
    got = {r["raw"]: r["clean"] for r in df.collect()}
    assert got["1.05"] == "1"
    assert got["2.0"] == "2"
    assert got[" 12 "] == "12"
    assert got["NANTES"] is None and got["None"] is None and got["nan"] is None and got["Nanvière x"] is None
    assert got["a\tb"] == "a\tb"
    assert got[""] == ""
    assert got[None] is None


def test_whole_number_from_text(spark):
    rows = [("21.0",), ("21",), ("21.5",), ("x",), (None,), (" 7 ",), ("-1",)]
    df = spark.createDataFrame(rows, "v string")
    got = {r["v"]: r["n"] for r in df.select("v", whole_number(F.col("v"), df.schema["v"].dataType).alias("n")).collect()}
    assert got == {"21.0": 21, "21": 21, "21.5": None, "x": None, None: None, " 7 ": 7, "-1": -1}


def test_member_name(spark):
    df = spark.createDataFrame([("inscri04",), ("iufm99",), ("culture24",), ("xx",)], "member string")
    out = df.select("member", member_source(F.col("member")).alias("s"), member_year(F.col("member")).alias("y")).collect()
    got = {r["member"]: (r["s"], r["y"]) for r in out}
    assert got["inscri04"] == ("inscri", 2004)
    assert got["iufm99"] == ("iufm", None)
    assert got["culture24"] == ("culture", 2024)
    assert got["xx"] == ("", None)


def test_uai_valid(spark):
    good = "0751234" + check_letter("0751234")
    bad_letter = "0751234" + ("a" if check_letter("0751234") != "a" else "b")
    rows = [(good.upper(),), (f"  {good}  ",), (good + "zz",), (bad_letter,), ("038XXXXX",), (None,), ("0751234",)]
    df = spark.createDataFrame(rows, "c string").select("c", uai_valid(F.col("c")).alias("ok"))
    got = [(r["c"], r["ok"]) for r in df.collect()]
    assert [ok for _, ok in got] == [True, True, True, False, False, False, False]


def test_title_case(spark):
    rows = [("  LICENCE DROIT ",), (None,), ("élan vital",), ("x",)]
    df = spark.createDataFrame(rows, "t string").select(title_case(F.col("t")).alias("t"))
    assert [r["t"] for r in df.collect()] == ["Licence droit", "", "Élan vital", "X"]


def test_location_path(spark):
    rows = [("R", "P", "P", "P", "P 5"), ("A", "B", "A", "A", "C"), (None, None, None, None, None), ("r", "R", None, "", "x")]
    df = spark.createDataFrame(rows, "a string, b string, c string, d string, e string")
    out = df.select(location_path([F.col(c) for c in "abcde"]).alias("p")).collect()
    assert [r["p"] for r in out] == ["R>P>P 5", "A>B>A>C", "", "r>R>>x"]
