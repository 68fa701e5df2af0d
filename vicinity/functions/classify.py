"""Ordered keyword classification of business category tags.

A business carries a list of tags such as ``Sushi Bars, Mexican``.  Rules are
ordered (keyword, label) pairs in tiers.  Going through the tags in order and,
within each tag, the rules of a tier in order, the first rule whose keyword is
a case-insensitive substring of the tag gives the label.  Order decides the
result, so the rules are an ordered array, never a map.

The search is one native expression (``transform`` / ``filter`` / ``get``) with
the rules as a literal array; no Python runs per row.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_LABEL = "Other"

@dataclass(frozen=True)
class Rule:
    rule_id: int
    tier: int
    rank: int
    keyword: str
    label: str


def load_rules(rules: DataFrame) -> list[Rule]:
    """The whole rule table, in order; it is a short list kept by hand."""
    rows = rules.select("rule_id", "tier", "rank", "keyword", "label").collect()
    return sorted(
        (Rule(r.rule_id, r.tier, r.rank, r.keyword, r.label) for r in rows),
        key=lambda r: (r.tier, r.rank, r.rule_id),
    )


def split_tags(c: str | Column, sep: str = ", ") -> Column:
    """Split a category string on exactly ``sep``, with no trimming."""
    c = F.col(c) if isinstance(c, str) else c
    return F.split(c, _regex_quote(sep))


def join_tags(c: str | Column, sep: str = ", ") -> Column:
    """Join tags back into one string; a NULL list gives the empty string."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.array_join(c, sep), F.lit(""))


def _regex_quote(text: str) -> str:
    return "".join("\\" + ch if ch in r".^$*+?{}[]\|()" else ch for ch in text)


def _sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _rules_literal(rules: list[Rule]) -> Column:
    """The rules as one literal array of (keyword, label, rule_id) structs.

    Written as one SQL expression so building it is a single call, however
    many rules there are.
    """
    items = ", ".join(
        f"named_struct('keyword', {_sql_string(r.keyword.lower())}, 'label', {_sql_string(r.label)}, "
        f"'rule_id', CAST({int(r.rule_id)} AS INT))"
        for r in rules
    )
    return F.expr(f"array({items})")


def first_hit(tags: Column, rules: list[Rule]) -> Column:
    """Struct ``(keyword, label, rule_id)`` of the first matching rule, or NULL.

    ``tags`` must already be lower-cased.  Tags are visited in order; for each
    tag the rules are visited in order.
    """
    if not rules:
        return F.lit(None).cast("struct<keyword:string,label:string,rule_id:int>")
    lit_rules = _rules_literal(rules)
    per_tag = F.transform(tags, lambda t: F.filter(lit_rules, lambda r: t.contains(r["keyword"])))
    return F.get(F.flatten(per_tag), 0)


def tier_rules(rules: list[Rule], tier: int) -> list[Rule]:
    return [r for r in rules if r.tier == tier]


def rule_hits(categories: Column, rules: list[Rule], sep: str = ", ") -> dict[str, Column]:
    """The deciding tier-1 hit and, only when there is none, the tier-2 hit.

    Tags are lower-cased once; each search is one native expression.  Meant
    for a projection of its own (Catalyst keeps a non-trivial expression that
    is used several times in its own projection), so each search runs once
    per row; ``labels_from_hits`` derives the labels.
    """
    tags = F.transform(split_tags(categories, sep), lambda t: F.lower(t))
    hit1 = first_hit(tags, tier_rules(rules, 1))
    hit2 = first_hit(tags, tier_rules(rules, 2))
    return {"_hit1": hit1, "_hit2": F.when(hit1.isNull(), hit2)}


def labels_from_hits(default: str = DEFAULT_LABEL) -> dict[str, Column]:
    """Cuisine country, food type and final category from the rule hits.

    ``cuisine_country`` is the tier-1 label; ``food_type`` the tier-2 label,
    used only when the cuisine is the default; ``final_category`` the cuisine
    unless it is the default, else the food type.  The ``*_rule_id`` columns
    tell which rule decided each label (NULL for the default).
    """
    hit1, hit2 = F.col("_hit1"), F.col("_hit2")
    cuisine = F.coalesce(hit1["label"], F.lit(default))
    food = F.when(cuisine == default, F.coalesce(hit2["label"], F.lit(default))).otherwise(F.lit(default))
    return {
        "cuisine_country": cuisine,
        "food_type": food,
        "final_category": F.when(cuisine != default, cuisine).otherwise(food),
        "cuisine_rule_id": hit1["rule_id"],
        "food_rule_id": F.when(cuisine == default, hit2["rule_id"]),
    }


def contains_any(c: str | Column, needles=("Restaurants", "Food")) -> Column:
    """True when the text contains any needle (case-sensitive); NULL fails."""
    c = F.col(c) if isinstance(c, str) else c
    cond = F.lit(False)
    for n in needles:
        cond = cond | c.contains(n)
    return F.coalesce(cond, F.lit(False))
