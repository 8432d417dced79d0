"""Quality rules over line items joined to their orders: the smallest
complete example of scoring a joined, key-counted table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rowcheck.functions.predicates import in_range, max_scale, not_null, ordered, unique
from rowcheck.operators.checks import score, unique_key_score
from rowcheck.operators.enrich import with_key_count
from rowcheck.rules import RuleSet
from rowcheck.sources.inputs import read_input

DATASET = "lineitem"


def lineitem_rules() -> RuleSet:
    """The five line-item rules; line_uniqueness reads the helper column line_entries."""
    return RuleSet([
        ("quantity_validity", in_range("l_quantity", gt=0, lt=50)),
        ("price_precision", max_scale("l_extendedprice", 2)),
        ("ship_after_order", ordered("o_orderdate", "l_shipdate")),
        ("line_uniqueness", unique("line_entries")),
        ("order_known", not_null("o_orderkey")),
    ])


def checked_lineitems(lineitem: DataFrame, orders: DataFrame) -> DataFrame:
    """Each line item with its order's key and date (NULL when the order is
    missing) and the number of line items sharing (l_orderkey, l_linenumber).
    ``orders`` is unique on o_orderkey, so the left join keeps the row count.
    Counts are taken on line items before the join, which cannot change them."""
    items = with_key_count(lineitem.select("l_orderkey", "l_linenumber", "l_quantity", "l_extendedprice",
                                           "l_shipdate"), ["l_orderkey", "l_linenumber"], "line_entries")
    return items.join(orders.select("o_orderkey", "o_orderdate"), items["l_orderkey"] == orders["o_orderkey"], "left")


KEY = ["l_orderkey", "l_linenumber"]


def lineitem_rule_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passing and failing line items per rule. The row rules are scored in
    one aggregate over line items joined to orders; the uniqueness rule is
    scored from per-key counts, so full rows are never shuffled by key."""
    lineitem, orders = read_input(spark, data_dir, "lineitem"), read_input(spark, data_dir, "orders")
    items = lineitem.select(*KEY, "l_quantity", "l_extendedprice", "l_shipdate")
    joined = items.join(orders.select("o_orderkey", "o_orderdate"), items["l_orderkey"] == orders["o_orderkey"], "left")
    row_rules = RuleSet([r for r in lineitem_rules() if r.name != "line_uniqueness"])
    return score(joined, row_rules, DATASET).unionByName(
        unique_key_score(lineitem, KEY, "line_uniqueness", DATASET))
