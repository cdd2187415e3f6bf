"""Test that the wide pivot's query plan does not grow with the number of columns."""

from tallyward.reports.pivots import CategoryInsurerPivot
from tests.helpers import get_query_plan


def test_wide_pivot_avoids_per_column_expressions(spark):
    detail_df = spark.range(50).selectExpr(
        "make_date(2024, int(2 - id % 2), 1) AS data_atend",
        "'A' AS categoria",
        "format_string('Op.`%02d', id) AS operadora",
        "CAST(id AS decimal(18,4)) AS receita",
    )
    wide_df = CategoryInsurerPivot(detail_df).wide_form()
    assert get_query_plan(wide_df).count("cells#") < 50
    assert wide_df.dtypes[1:] == [
        (f"{n + 1}: A | Op.`{n:02d}", "decimal(28,4)") for n in range(50)
    ]
    assert wide_df.collect() == [
        ("2024-01", *(n if n % 2 else 0 for n in range(50))),
        ("2024-02", *(0 if n % 2 else n for n in range(50))),
    ]
