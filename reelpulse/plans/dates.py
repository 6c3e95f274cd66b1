"""Date texts as users type them into grids and imports."""

from __future__ import annotations

from pyspark.sql import DataFrame

from reelpulse.functions.columns import dmy_format, dmy_parse, parse_date_text


def normalise_date_texts(df: DataFrame, text: str = "s", out: str = "parsed") -> DataFrame:
    """Add ``out``: the ISO day of a date text in one of three forms, '' for none, 'NaNa' if unreadable."""
    return df.withColumn(out, parse_date_text(text))


def grid_dates(df: DataFrame, text: str = "s") -> DataFrame:
    """Add ``d`` (the day/month/year date in the text, or null) and ``back`` (d as 'dd/MM/yyyy', or '')."""
    return df.withColumn("d", dmy_parse(text)).withColumn("back", dmy_format("d"))
