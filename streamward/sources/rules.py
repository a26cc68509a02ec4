"""Fraud rule files: from a JSON document to one row per comparison.

A rule file maps a rule id to ``{feature, condition, note}``, in file order. A
condition is a chain of terms joined by comparison operators; a term is
``value`` (the field the rule names), a number with an optional sign, or a
quoted string. A chain means every adjacent pair holds, so ``1 < value <= 3``
is two comparisons. Any other form (``and``, ``or``, ``in``, arithmetic, a lone
term) rejects the whole rule.

The grammar is checked and tokenised with regular expressions inside Spark, so
the rules never go through a hand-written parser.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_NUMBER = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
_STRING = r"'[^']*'|\"[^\"]*\""
_TERM = rf"value|{_NUMBER}|{_STRING}"
_OP = r">=|<=|==|!=|>|<"
# A whole condition: a term, then one or more (operator, term) pairs.
CONDITION_GRAMMAR = rf"^\s*(?:{_TERM})\s*(?:(?:{_OP})\s*(?:{_TERM})\s*)+$"
# Tokens in order; terms are tried before operators so quoted text stays whole.
TOKEN = rf"(value|{_NUMBER}|{_STRING}|{_OP})"

RULE_SCHEMA = "map<string, struct<feature: string, condition: string, note: string>>"

COMPARISON_COLUMNS = ["position", "rule_id", "feature", "step", "left", "op", "right", "note"]


def rules_in_force(rule_sets: DataFrame, version: str | None = None) -> DataFrame:
    """The rule file to use: the named version, else the latest published one."""
    if version is not None:
        return rule_sets.where(F.col("version") == version).select("version", "body")
    newest = rule_sets.agg(F.max_by(F.struct("version", "body"), "published_at").alias("r"))
    return newest.select("r.version", "r.body")


def _term_kind(term):
    return (F.when(term == "value", F.lit("value"))
             .when(term.startswith("'") | term.startswith('"'), F.lit("string"))
             .otherwise(F.lit("number")))


def _strip(term):
    """A term as text: quotes removed from a quoted string, else unchanged."""
    quoted = term.startswith("'") | term.startswith('"')
    return F.when(quoted, F.regexp_extract(term, r"(?s)^.(.*).$", 1)).otherwise(term)


def rule_entries(rule_file: DataFrame) -> DataFrame:
    """One row per rule in file order: position, rule_id, feature, condition, note, ok."""
    parsed = rule_file.select(F.posexplode(F.map_entries(F.from_json("body", RULE_SCHEMA)))
                              .alias("position", "e"))
    return parsed.select(
        F.col("position").cast("int").alias("position"),
        F.col("e.key").alias("rule_id"),
        F.col("e.value.feature").alias("feature"),
        F.col("e.value.condition").alias("condition"),
        F.coalesce(F.col("e.value.note"), F.lit("")).alias("note"),
        (F.coalesce(F.col("e.value.condition").rlike(CONDITION_GRAMMAR), F.lit(False))
         & F.col("e.value.feature").isNotNull()).alias("ok"),
    )


def rule_comparisons(rule_file: DataFrame) -> DataFrame:
    """Accepted rules as one row per comparison, with term kinds.

    Columns: position, rule_id, feature, step, left, op, right, note,
    left_kind, right_kind (kinds: value, number, string).
    """
    entries = rule_entries(rule_file).where("ok")
    tokens = entries.withColumn("tokens", F.regexp_extract_all("condition", F.lit(TOKEN), 1))
    steps = tokens.select(
        "position", "rule_id", "feature", "note", "tokens",
        F.explode(F.sequence(F.lit(0), ((F.size("tokens") - 1) / 2).cast("int") - 1)).alias("step"))
    out = steps.select(
        "position", "rule_id", "feature", F.col("step").cast("int").alias("step"),
        F.element_at("tokens", F.col("step") * 2 + 1).alias("_l"),
        F.element_at("tokens", F.col("step") * 2 + 2).alias("op"),
        F.element_at("tokens", F.col("step") * 2 + 3).alias("_r"),
        "note")
    return out.select(
        "position", "rule_id", "feature", "step",
        _strip(F.col("_l")).alias("left"), "op", _strip(F.col("_r")).alias("right"), "note",
        _term_kind(F.col("_l")).alias("left_kind"), _term_kind(F.col("_r")).alias("right_kind"))


def rejected_rules(rule_file: DataFrame) -> DataFrame:
    """Rules whose condition the engine does not accept: position, rule_id, condition."""
    return rule_entries(rule_file).where(~F.col("ok")).select("position", "rule_id", "condition")


@dataclass(frozen=True)
class Comparison:
    step: int
    left: str
    op: str
    right: str
    left_kind: str
    right_kind: str


@dataclass(frozen=True)
class Rule:
    position: int
    rule_id: str
    feature: str
    note: str
    comparisons: tuple[Comparison, ...]


def collect_rules(comparisons: DataFrame) -> list[Rule]:
    """Bring the accepted rule set to the driver, in file order.

    A rule set is one row of the rule table (a configuration file), so its
    size is bounded by that row, not by the data it is applied to.
    """
    rows = comparisons.orderBy("position", "step").collect()
    rules: dict[str, list] = {}
    meta: dict[str, tuple[int, str, str]] = {}
    for r in rows:
        rules.setdefault(r["rule_id"], []).append(Comparison(
            r["step"], r["left"], r["op"], r["right"], r["left_kind"], r["right_kind"]))
        meta[r["rule_id"]] = (r["position"], r["feature"], r["note"])
    out = [Rule(meta[k][0], k, meta[k][1], meta[k][2], tuple(v)) for k, v in rules.items()]
    return sorted(out, key=lambda r: r.position)
