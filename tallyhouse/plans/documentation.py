"""A data dictionary that describes each warehouse model and its columns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.frames import union_all
from tallyhouse.plans.warehouse import read_or_build_models
from tallyhouse.quality.checks import Models

# The grain and upstream sources of each model.
MODEL_DESCRIPTIONS = {
    "stage_invoice_lines": ("a raw line, cleaned and classified", "invoice_lines"),
    "dim_date": ("a day of the reporting period", ""),
    "dim_product": ("a stock code as written", "stage_invoice_lines"),
    "dim_customer": (
        "a customer, or the unknown member for all guests",
        "stage_invoice_lines",
    ),
    "fct_sales": ("a staged line with its three keys", "stage_invoice_lines"),
    "mart_sales": (
        "a fact row that finds all its dimensions",
        "fct_sales, dim_date, dim_product, dim_customer",
    ),
    "mart_monthly_revenue": ("a month with sales", "fct_sales"),
    "mart_rfm": ("a customer with sales", "fct_sales"),
    "mart_cohort_retention": (
        "a first-purchase cohort at an age in months",
        "fct_sales",
    ),
}

# Descriptions by column name. A column name has the same meaning in every model that uses it.
COLUMN_DESCRIPTIONS = {
    "invoice_no": "The invoice as written; prefix C marks a cancellation and A an adjustment",
    "stock_code": "The code of an article or a service, as written",
    "description": "The product's text: the line's own in staging, elsewhere the code's most frequent one",
    "quantity": "Units; negative for returns and write-offs",
    "unit_price": "The price of one unit, not rounded",
    "revenue": "Quantity times price in cents, null if either is missing; per month, the sum over sales",
    "transaction_type": "SALE, SHIPPING or CANCELLATION, which make up net revenue, or ADJUSTMENT or WRITE_OFF",
    "invoice_ts": "The time of the invoice, without a zone",
    "invoice_date": "The day of the invoice",
    "source_sheet": "The sheet from which the line was landed",
    "customer_id": "The customer's number in the source; null for a guest",
    "country": "The buyer's country: the line's own in staging, elsewhere the customer's most frequent one",
    "customer_key": "The MD5 of the customer's number, the same in every build; UNKNOWN for all guests",
    "product_key": "The MD5 of the stock code, the same in every build",
    "date_key": "The day as the number yyyymmdd",
    "full_date": "The day",
    "year": "The calendar year",
    "quarter": "The quarter of the year, 1 to 4",
    "month": "The month of the year, 1 to 12",
    "month_name": "The month's English name",
    "day_of_month": "The day of the month, 1 to 31",
    "day_of_week": "The weekday, 1 for Monday to 7 for Sunday",
    "day_name": "The weekday's English name",
    "is_weekend": "Whether the day is a Saturday or a Sunday",
    "week_of_year": "The ISO week, which around New Year may belong to the other year",
    "year_month": "The month as text like 2010-03",
    "prev_month_revenue": "The revenue of the nearest earlier month with sales",
    "mom_growth_pct": "Growth over that month in percent; null if there is none or its revenue is 0",
    "recency_days": "Days from the customer's last sale to the reporting day",
    "frequency": "The customer's distinct sale invoices",
    "monetary": "The customer's sale revenue",
    "r_score": "The customer's fifth by recency, 5 being the most recent",
    "f_score": "The customer's fifth by frequency, 5 being the most frequent",
    "m_score": "The customer's fifth by revenue, 5 being the highest",
    "segment": "The campaign group that the three scores give",
    "cohort_month": "The first day of the month in which the cohort's customers first bought",
    "month_number": "Calendar months since the cohort's first month, which is 0",
    "active_customers": "The cohort's customers with a sale in that month",
    "cohort_size": "All customers of the cohort",
    "retention_pct": "Active customers as a percentage of the cohort",
}


def column_statistics(df: DataFrame) -> DataFrame:
    """Return one row per column with its type, null count and min/max, in a single pass without shuffling the rows."""
    stats_exprs = [
        f"named_struct('position', {position}, 'column_name', '{name}', 'data_type', '{data_type}',"
        f" 'row_count', count(*), 'null_count', count_if({name} IS NULL),"
        f" 'smallest', string(min({name})), 'largest', string(max({name})))"
        for position, (name, data_type) in enumerate(df.dtypes, 1)
    ]
    return df.selectExpr(f"array({', '.join(stats_exprs)}) AS columns").select(
        F.inline("columns")
    )


def data_dictionary(models: Models) -> DataFrame:
    """Return `column_statistics` for every model, with its grain, sources and column descriptions (`meaning`)."""
    descriptions = F.map_from_arrays(
        F.lit(list(COLUMN_DESCRIPTIONS)), F.lit(list(COLUMN_DESCRIPTIONS.values()))
    )
    column_stats = union_all(
        column_statistics(models[name]).select(
            F.lit(name).alias("model"),
            F.lit(grain).alias("one_row_is"),
            F.lit(sources).alias("built_from"),
            "*",
        )
        for name, (grain, sources) in MODEL_DESCRIPTIONS.items()
    )
    return column_stats.withColumn("meaning", descriptions[F.col("column_name")])


def warehouse_dictionary(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return every warehouse column with its description, type, null count, min/max and model grain."""
    return data_dictionary(read_or_build_models(spark, data_dir, target))
