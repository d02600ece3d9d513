"""Jobs for product catalog, sales and pricing analysis."""

from pyspark.sql import DataFrame, SparkSession

from tillworks.analytics import products
from tillworks.operators.sampling import fit_split
from tillworks.runtime import in_parallel, materialize
from tillworks.sources.catalog import read_table, read_tables
from tillworks.sources.sinks import OutputSink


def top_products_report(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the top ten products by sales. Writes them, their totals per department and the top product types."""
    lines, catalog = read_tables(spark, input_dir, "transaction_lines", "products")
    sink = OutputSink(spark, output_dir)

    def write_top_products() -> DataFrame:
        top_products = sink.write("top_products", products.top_products(lines, catalog))
        sink.write(
            "top_product_departments", products.top_product_departments(top_products)
        )
        return top_products

    return in_parallel(
        spark,
        write_top_products,
        lambda: sink.write(
            "product_type_sales", products.product_type_sales(lines, catalog)
        ),
    )[0]


def product_type_sales(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rank the top 15 product types by sales, with their distinct product and household counts."""
    return products.product_type_sales(
        *read_tables(spark, input_dir, "transaction_lines", "products")
    )


def department_brand_spend(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aggregate training households' spend by department (top 15) and by brand type (national or private label)."""
    lines, catalog = read_tables(spark, input_dir, "transaction_lines", "products")
    split_rule = fit_split(materialize(lines.select("household_id").distinct()))
    return products.compute_department_brand_spend(
        split_rule.assign(lines).filter("split = 'train'"), catalog
    )


def catalog_mix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count catalog products by department, brand and category, and flag rare levels."""
    return products.catalog_mix(read_table(spark, input_dir, "products"))


def product_missingness(spark: SparkSession, input_dir: str) -> DataFrame:
    """Summarise missing package sizes, categories and types in the catalog by department."""
    return products.summarise_missing_values(read_table(spark, input_dir, "products"))


def price_elasticity(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate each product's price elasticity of demand from its weekly volume and price."""
    return products.estimate_price_elasticity(
        read_table(spark, input_dir, "transaction_lines")
    )


def seasonal_top_products(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each month's top ten products by sales, with their previous month's rank to help identify seasonality."""
    return products.get_monthly_best_sellers(
        read_table(spark, input_dir, "transaction_lines")
    )


def brand_switching(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute per-category switching rates between national and private-label brands across consecutive purchases."""
    return products.compute_brand_switching(
        *read_tables(spark, input_dir, "transaction_lines", "products")
    )
