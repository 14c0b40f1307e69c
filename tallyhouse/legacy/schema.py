"""The star schema's four tables, and the constraints that a clean line must satisfy to be loaded."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.columns import built_once
from tallyhouse.legacy.dimensions import CUSTOMER_NATURAL_KEY
from tallyhouse.legacy.lines import clean
from tallyhouse.sources.scratch import scratch_path
from tallyhouse.sources.sinks import overwrite
from tallyhouse.sources.tables import read_raw
from tallyhouse.sources.targets import Table

# Maximum lengths of the varchar columns, in code points.
MAX_LENGTHS = {"invoice_no": 20, "stock_code": 20, "description": 255, "country": 50}


def _text(name: str) -> dict[str, str]:
    return {name: f"varchar({MAX_LENGTHS[name]})"}


DIM_DATE = Table(
    "dim_date",
    {
        "date_key": "int",
        "full_date": "date",
        "year": "int",
        "quarter": "int",
        "month": "int",
        "month_name": "varchar(10)",
        "day_of_month": "int",
        "day_of_week": "int",
        "day_name": "varchar(10)",
        "is_weekend": "boolean",
        "week_of_year": "int",
    },
)
DIM_PRODUCT = Table(
    "dim_product",
    {
        "product_key": "bigint",
        **_text("stock_code"),
        **_text("description"),
        "category": "varchar(50)",
        "is_product": "boolean",
    },
    nullable=("description", "category"),
    natural_key=("stock_code",),
)
DIM_CUSTOMER = Table(
    "dim_customer",
    {"customer_key": "bigint", "customer_id": "varchar(20)", **_text("country")},
    natural_key=CUSTOMER_NATURAL_KEY,
)
FACT_SALES = Table(
    "fact_sales",
    {
        "sales_key": "bigint",
        "date_key": "int",
        "product_key": "bigint",
        "customer_key": "bigint",
        **_text("invoice_no"),
        "quantity": "int",
        "unit_price": "decimal(10,2)",
        "revenue": "decimal(12,2)",
        "transaction_type": "varchar(15)",
    },
    parents={table.key: table.name for table in (DIM_DATE, DIM_PRODUCT, DIM_CUSTOMER)},
)
STAR = (DIM_DATE, DIM_PRODUCT, DIM_CUSTOMER, FACT_SALES)


@built_once
def _violation_conditions() -> dict[str, Column]:
    """Map each constraint, named 'rule:column', to its violation condition. Nulls violate only not_null."""
    conditions = {
        **{
            f"not_null:{name}": F.col(name).isNull()
            for name in ("stock_code", "quantity", "unit_price", "country")
        },
        **{
            f"max_length:{name}": F.length(name) > max_length
            for name, max_length in MAX_LENGTHS.items()
        },
        "range:quantity": ~F.col("quantity").between(-(2**31), 2**31 - 1),
        "range:unit_price": F.abs(F.round("unit_price", 2)) >= 10**8,
        "range:revenue": F.abs("revenue") >= 10**10,
    }
    # A guest's country is not stored, so the country constraints don't apply to guests.
    has_customer = F.col("customer_id").isNotNull()
    return {
        rule: cond & has_customer if rule.endswith(":country") else cond
        for rule, cond in conditions.items()
    }


def _has_violation() -> Column:
    return F.coalesce(reduce(or_, _violation_conditions().values()), F.lit(False))


def filter_valid_lines(lines: DataFrame) -> DataFrame:
    """Return the clean lines that satisfy every schema constraint."""
    return lines.filter(~_has_violation())


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the clean lines that violate a schema constraint, with their violations listed in `broken_rules`."""
    violations = F.array_compact(
        F.array(*[F.when(cond, rule) for rule, cond in _violation_conditions().items()])
    )
    return lines.filter(_has_violation()).withColumn("broken_rules", violations)


def count_violations(rejected: DataFrame) -> DataFrame:
    """Count violations per constraint, including constraints with none."""
    rule_structs = [
        F.struct(
            *map(F.lit, rule.split(":")),
            F.count_if(F.array_contains("broken_rules", rule)),
        )
        for rule in _violation_conditions()
    ]
    counts = rejected.agg(F.array(*rule_structs).alias("limits")).select(
        F.inline("limits")
    )
    return counts.toDF("rule", "column_name", "violations").withColumn(
        "passed", F.col("violations") == 0
    )


def check_target_schema(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Count the clean lines violating each not-null, length and range constraint, and write them to `target`.

    A database would abort the whole load on the first violation. Each rejected line lists the rules it violates.
    """
    rejected = rejected_lines(clean(read_raw(spark, data_dir)))
    return count_violations(
        overwrite(rejected, target or scratch_path(spark, "rejected_lines"))
    )
