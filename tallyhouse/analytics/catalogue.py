"""Product catalogue maintenance: keyword-based categorization and entity resolution of stock codes."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.text import PLACEHOLDER_TEXTS, strip_whitespace
from tallyhouse.operators.graphs import connected_components
from tallyhouse.operators.joins import lookup
from tallyhouse.sources.scratch import materialize, scratch_path
from tallyhouse.sources.sinks import overwrite
from tallyhouse.sources.tables import read_table
from tallyhouse.warehouse.staging import filter_product_sales, stage_invoice_lines

_WORD_CHARACTERS = r"\p{L}\p{Nd}"

# Minimum count and percentage of a stock code's sale lines that a description needs to be used as a match key.
MIN_NAME_LINES = 2
MIN_NAME_PERCENT = 20


def _casefold(col_name: str) -> Column:
    """Lowercase a column and normalize sigma, the only letter whose lowercase form depends on its position."""
    return F.translate(
        F.lower(col_name),
        "\N{GREEK SMALL LETTER FINAL SIGMA}",
        "\N{GREEK SMALL LETTER SIGMA}",
    )


def _match_best_rules(products: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the best matching rule for each product, by lowest priority value and then lowest rule id.

    A keyword can only match a description that contains its first token, so an equi-join on that token selects the
    candidate pairs for the regex. Punctuation-only keywords join on an empty token added to every description.
    """
    word_pattern = f"[{_WORD_CHARACTERS}]+"
    escaped = F.regexp_replace(_casefold("keyword"), f"[^{_WORD_CHARACTERS}]", r"\\$0")
    rules_by_token = rules.select(
        F.regexp_extract(_casefold("keyword"), word_pattern, 0).alias("word"),
        F.concat(
            F.lit(f"(?<![{_WORD_CHARACTERS}])"),
            escaped,
            F.lit(f"(?![{_WORD_CHARACTERS}])"),
        ).alias("pattern"),
        F.struct("priority", "rule_id", "category").alias("rule"),
    )
    product_tokens = products.select(
        "product_key", _casefold("description").alias("text")
    ).withColumn(
        "word",
        F.explode(
            F.array_union(
                F.regexp_extract_all("text", F.lit(word_pattern), 0), F.array(F.lit(""))
            )
        ),
    )
    matches = lookup(product_tokens, rules_by_token, ["word"], "inner").filter(
        F.rlike("text", "pattern")
    )
    return matches.groupBy("product_key").agg(F.min("rule").alias("rule"))


def apply_category_rules(products: DataFrame, rules: DataFrame) -> DataFrame:
    """Fill missing categories from rules and add `rule_id` and `origin`. Manual categories are never overwritten."""
    manual_category = F.col("category")
    rule_category = F.col("rule.category")
    return products.join(
        _match_best_rules(products, rules), "product_key", "left"
    ).select(
        "product_key",
        "stock_code",
        "description",
        "rule.rule_id",
        F.coalesce(manual_category, rule_category).alias("category"),
        F.when(manual_category.isNotNull(), "register")
        .when(rule_category.isNotNull(), "rule")
        .otherwise("none")
        .alias("origin"),
    )


def _build_match_keys(
    description_counts: DataFrame, code_counts: DataFrame
) -> DataFrame:
    """Build the match keys for each stock code: its normalized code and its frequent descriptions."""
    placeholders = [text.upper() for text in PLACEHOLDER_TEXTS]
    candidates = description_counts.filter(
        (F.col("lines") >= MIN_NAME_LINES) & ~F.col("name").isin(placeholders)
    )
    frequent_descriptions = lookup(
        candidates, code_counts, ["stock_code"], "inner"
    ).filter(F.col("lines") * 100 >= F.col("all_lines") * MIN_NAME_PERCENT)
    return frequent_descriptions.select(
        "stock_code", F.concat(F.lit("name:"), "name").alias("trait")
    ).unionByName(
        code_counts.select(
            "stock_code",
            F.concat(F.lit("code:"), F.upper(strip_whitespace("stock_code"))).alias(
                "trait"
            ),
        )
    )


def build_code_families(lines: DataFrame) -> DataFrame:
    """Group codes into connected components. Codes sharing a match key link to the smallest code, not pairwise."""
    description_counts = materialize(
        filter_product_sales(lines)
        .groupBy("stock_code", F.upper("description").alias("name"))
        .agg(F.count("*").alias("lines"))
    )
    code_counts = description_counts.groupBy("stock_code").agg(
        F.sum("lines").alias("all_lines")
    )
    match_keys = materialize(_build_match_keys(description_counts, code_counts))
    min_codes = match_keys.groupBy("trait").agg(F.min("stock_code").alias("anchor"))
    edges = (
        lookup(match_keys, min_codes, ["trait"], "inner")
        .select("stock_code", "anchor")
        .toDF("a", "b")
    )

    components = connected_components(edges).toDF("stock_code", "family_code")
    family_sizes = components.groupBy("family_code").agg(
        (F.count("*") + 1).alias("family_size")
    )
    members = code_counts.join(components, "stock_code", "left").select(
        "stock_code", F.coalesce("family_code", "stock_code").alias("family_code")
    )
    with_sizes = lookup(members, family_sizes, ["family_code"], key_source=components)
    return with_sizes.select(
        "stock_code",
        "family_code",
        F.coalesce("family_size", F.lit(1)).alias("family_size"),
    )


def categorize_products(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the product dimension, filling missing categories by matching keyword rules against the description.

    Keywords match whole words or phrases, case-insensitively, so 'RUG' doesn't match 'RUGGED'. If several rules
    match, the lowest priority value wins, then the lowest id. `origin` records the source of each category.
    """
    products, rules = (
        read_table(spark, data_dir, name)
        for name in ("product_register", "category_rules")
    )
    return overwrite(
        apply_category_rules(products, rules),
        target or scratch_path(spark, "dim_product"),
    ).drop("description")


def product_code_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each sold stock code to its family: the codes connected to it by a shared normalized code or description.

    A re-coded or mistyped product has its sales split across several codes and ranks too low. Grouping by
    `family_code`, the smallest code in the family, recombines them, including codes that only match transitively.
    """
    return build_code_families(stage_invoice_lines(spark, data_dir))
