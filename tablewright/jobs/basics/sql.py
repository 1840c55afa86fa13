"""Run SQL queries against tables registered as views."""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tablewright.jobs.catalog import job
from tablewright.operators.views import query
from tablewright.sources.tables import load_table, load_tables

_AMOUNTS_BY_TABLE = """
    SELECT source, COUNT(amount) AS n_amounts, AVG(amount) AS avg_amount, MAX(amount) AS max_amount
    FROM (
        SELECT 'persons' AS source, salary AS amount FROM persons
        UNION ALL SELECT 'staff', salary FROM staff
        UNION ALL SELECT 'products', price FROM products
    )
    GROUP BY source
"""


@job
def adhoc_sql(
    spark: SparkSession,
    data_dir: str,
    statement: str = _AMOUNTS_BY_TABLE,
    parameters: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Register every table in the data directory as a view and run ``statement``.

    The default statement summarises the monetary amounts in persons, staff and products.
    """
    return query(spark, statement, load_tables(spark, data_dir), parameters)


@job
def products_over_100(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the products priced over 100 with SQL."""
    views = {"products": load_table(spark, data_dir, "products")}
    return query(spark, "SELECT * FROM products WHERE price > 100", views)


@job
def product_price_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the products priced over 100 and compute the overall mean price with SQL.

    The mean covers all non-null prices, not just those over 100, and is null if there are none.
    """
    views = {"products": load_table(spark, data_dir, "products")}
    statement = "SELECT COUNT_IF(price > 100) AS n_over_100, AVG(price) AS avg_price FROM products"
    return query(spark, statement, views)


@job
def view_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the same query on the ``employees`` view, backed first by persons and then by staff.

    Demonstrates that replacing a view is safe: the earlier query's result does not change.
    """

    def summarize_view(label: str, table_name: str) -> DataFrame:
        result = query(
            spark,
            "SELECT COUNT(*) AS n_rows, AVG(salary) AS avg_salary FROM employees",
            {"employees": load_table(spark, data_dir, table_name)},
        )
        names = ",".join(spark.table("employees").columns)
        return result.select(
            lit(label).alias("moment"), lit(names).alias("column_names"), "*"
        )

    return summarize_view("before", "persons").unionByName(
        summarize_view("after", "staff")
    )
