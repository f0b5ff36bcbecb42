"""The committee report's tables as printed: lines in order, figures rounded."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from cohortlens.config import SAFETY_FLAGS


def rounded(c: Column, digits: int) -> Column:
    """``c`` to so many decimals as a reader of its printed form rounds it; halves go to the even digit."""
    return F.bround(c.cast("string").cast("decimal(38,18)"), digits).cast("double")


def printed_lines(table: DataFrame, name: str, label: Column, order: list[Column], digits: int = 2) -> DataFrame:
    """A report table as one row per line and numeric column, lines numbered in ``order``."""
    measures = [f.name for f in table.schema.fields if isinstance(f.dataType, NumericType) and f.name != "position"]
    position = F.row_number().over(Window.orderBy(*order))  # a report has few lines
    cells = F.array(*[F.struct(F.lit(i).alias("_column"), F.lit(m).alias("measure"), rounded(F.col(m), digits).alias("value")) for i, m in enumerate(measures)])
    lines = table.select("*", label.alias("label"), position.alias("_position"))
    return lines.select(F.lit(name).alias("table_name"), F.col("_position").alias("position"), "label", F.inline(cells))


def committee_tables(tables: dict[str, DataFrame], display_names: dict[str, str] | None = None) -> DataFrame:
    """All tables of the committee report in one, sorted as printed.

    ``tables`` holds the reports by name, in the report's order.  ``display_names`` replaces
    labels by the text to print.
    """
    listed = lambda c, values: F.array_position(F.array(*map(F.lit, values)), F.col(c))
    largest = lambda c, label: [F.col(c).desc_nulls_last(), F.col(label).asc_nulls_last()]
    variable = F.col("variable")
    layout = {
        "demographics_baseline": (F.concat_ws(": ", variable, "level"), [listed("variable", ["n", "age", "length_stay", "gender", "race", "disposition"]), F.col("level")]),
        "demographics_continuous": (variable, [listed("variable", ["age", "length_stay"])]),
        "deficiency_rates": (F.col("flag"), largest("percent", "flag")),
        "transfusion_rate_by_indication": (F.col("indication"), largest("percent", "indication")),
        "product_share": (F.col("med"), largest("percent", "med")),
        "dosing_statistics": (variable, [listed("variable", ["total_iv_dose", "num_doses", "iv_mg_dose"])]),
        "oral_supplement_rates": (F.col("flag"), largest("n", "flag")),
        "safety_rates": (F.col("flag"), [listed("flag", SAFETY_FLAGS)]),
    }
    parts = [printed_lines(df, name, *layout[name], digits=1 if name == "demographics_baseline" else 2).withColumn("_table", F.lit(i))
             for i, (name, df) in enumerate(tables.items())]
    shown = F.coalesce(*[F.when(F.col("label") == k, v) for k, v in (display_names or {}).items()], F.col("label"))
    ordered = reduce(DataFrame.union, parts).orderBy("_table", "position", "_column")
    return ordered.select("table_name", "position", shown.alias("label"), "measure", "value")
