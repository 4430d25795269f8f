"""Wide-frame shaping: empty rows and columns, header names, unpivot of mixed and dotted columns."""

from __future__ import annotations

from rentwise.operators import wide


def test_drop_empty_rows_and_columns(spark):
    df = spark.createDataFrame([(None, "2001", None, 1.0), (None, None, None, None), (None, "2002", None, 2.0)],
                               "blank string, period string, notes string, value double")
    out = wide.drop_empty_columns(wide.drop_empty_rows(df))
    assert out.columns == ["period", "value"]
    assert [tuple(r) for r in out.collect()] == [("2001", 1.0), ("2002", 2.0)]


def test_header_cleaning_and_key(spark):
    df = spark.createDataFrame([(1, 2, 3)], ["Period ", "Townhouses,\nflats, and units", "Floor area(2)(3)"])
    snake = wide.clean_headers(df)
    assert snake.columns == ["period", "townhouses,_flats,_and_units", "floor_area(2)(3)"]
    assert wide.rename_key_column(snake, "year").columns[0] == "year"
    assert wide.clean_headers(df, "strip").columns[0] == "Period"
    assert wide.clean_headers(df, "upper").columns[0] == "PERIOD "


def test_unpivot_mixed_types_and_dotted_names(spark):
    df = spark.createDataFrame([("2024-01-31", 7.1, "n/a", None), ("2024-02-29", None, "6", 5.5)],
                               ["date", "MRC.T7", "Floating", "1 year"])
    out = wide.unpivot_columns(df, ["date"], "term", "rate_pct")
    got = sorted(tuple(r) for r in out.collect())
    assert got == [("2024-01-31", "Floating", "n/a"), ("2024-01-31", "MRC.T7", "7.1"),
                   ("2024-02-29", "1 year", "5.5"), ("2024-02-29", "Floating", "6")]
