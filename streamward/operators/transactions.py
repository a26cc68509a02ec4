"""Transaction scoring: decode, identify, prepare features, score, test rules.

Every step is a column expression or a narrow transform over the decoded
messages, so one scan of the topic feeds all result tables. The only shuffles
are the replay removal (keyed by topic, partition and offset) and the bucketed
numbering of messages for their ids.
"""

from __future__ import annotations

import uuid

from pyspark.ml.functions import predict_batch_udf
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from streamward.functions import jsonfields
from streamward.functions.ordering import BUCKET, with_bucket, with_position
from streamward.functions.timecols import from_epoch_seconds
from streamward.schemas import TXN_FIELD_NAMES, TXN_FIELD_TYPES, TXN_FIELDS
from streamward.sources.rules import Comparison, Rule
from streamward.sources.scoremodel import ScoreModel

PREDICTION_COLUMNS = ["partition", "offset", "transaction_id", "prediction", "fraud_score",
                      "model_version", "violated_rules", "violated_rule_count", "top_features",
                      "processed_at"]


# --------------------------------------------------------------------------
# Decoding


def drop_replays(messages: DataFrame, width: int | None = None) -> DataFrame:
    """One row per delivered (topic, partition, offset).

    A replay repeats an earlier row exactly, so removing whole-row copies is
    removing repeated keys; it runs as a hash aggregation with no sort. With a
    bucket ``width`` the rows are hash partitioned on (partition, offset
    bucket), which the copy removal and the later numbering of messages both
    reuse, so the topic is shuffled once.
    """
    if width is None:
        unique = messages.distinct()
    else:
        keyed = with_bucket(messages, "offset", width)
        unique = keyed.repartition(F.col("partition"), F.col(BUCKET)).distinct()
    # The metric node reports delivered messages and keeps the JSON-based
    # acceptance filter above the shuffle, so each message is parsed once,
    # after replay removal, instead of once more before it.
    name = f"delivered_messages_{uuid.uuid4().hex[:8]}"
    return unique.observe(name, F.count(F.lit(1)).alias("messages"))


def parse_messages(messages: DataFrame, fields: list[tuple[str, str]]) -> DataFrame:
    """Messages with a ``_j`` struct of variant fields and an ``_ok`` flag."""
    parsed = messages.withColumn("_j", jsonfields.parse_object(F.col("value"), fields))
    return parsed.withColumn("_ok", jsonfields.is_object(F.col("_j")))


def decode_transactions(messages: DataFrame, dedupe: bool = True,
                        width: int | None = None) -> DataFrame:
    """Accepted transaction messages as typed columns.

    Columns: partition, offset, msg_ts, the 36 message fields, event_ts (event
    time, or broker time when the event time is null). With a bucket
    ``width`` the offset bucket column is kept for numbering.
    """
    m = drop_replays(messages, width) if dedupe else messages
    return typed_transactions(parse_messages(m, TXN_FIELDS).where("_ok"))


def typed_transactions(parsed: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed columns of already parsed messages (see :func:`parse_messages`), and those to ``keep``."""
    keep += (BUCKET,) if BUCKET in parsed.columns else ()
    typed = parsed.select("partition", "offset", "msg_ts",
                          *jsonfields.typed_columns(F.col("_j"), TXN_FIELDS), *keep)
    return typed.withColumn(
        "event_ts", F.coalesce(from_epoch_seconds(F.col("event_time")), F.col("msg_ts")))


def transaction_rejects(messages: DataFrame, dedupe: bool = True) -> DataFrame:
    """Messages that are null, empty, not JSON or not an object: partition, offset, value."""
    m = drop_replays(messages) if dedupe else messages
    return parse_messages(m, TXN_FIELDS).where(~F.col("_ok")).select("partition", "offset", "value")


# --------------------------------------------------------------------------
# Identity


def transaction_id(batch_id: Column | int, position: Column) -> Column:
    """``{whole event seconds}_{source}_{batch}_{position}``; a null source reads SRC."""
    batch = batch_id if isinstance(batch_id, Column) else F.lit(batch_id)
    return F.concat_ws(
        "_",
        F.unix_seconds(F.col("event_ts")).cast("string"),
        F.coalesce(F.col("source_id"), F.lit("SRC")),
        batch.cast("string"),
        position.cast("string"))


def with_transaction_ids(decoded: DataFrame, batch_id: Column | int = 0) -> DataFrame:
    """Number accepted messages by (partition, offset) and attach their ids."""
    numbered = with_position(decoded, ["partition", "offset"], "position")
    return numbered.withColumn("transaction_id", transaction_id(batch_id, F.col("position")))


# --------------------------------------------------------------------------
# Features and score


def _category_code(field: str, entries: list[tuple[str | None, int]]) -> Column:
    """Code of the exactly equal category; null matches the null entry; else -1."""
    value = F.col(field)
    if TXN_FIELD_TYPES.get(field) == "int":
        value = value.cast("string")
    expr = None
    null_code = None
    for category, code in entries:
        if category is None:
            null_code = code
            continue
        cond = value == F.lit(category)
        expr = F.when(cond, F.lit(code)) if expr is None else expr.when(cond, F.lit(code))
    null_branch = F.lit(null_code if null_code is not None else -1)
    if expr is None:
        return F.when(value.isNull(), null_branch).otherwise(F.lit(-1)).cast("double")
    return F.when(value.isNull(), null_branch).otherwise(expr.otherwise(F.lit(-1))).cast("double")


def scaled_features(model: ScoreModel) -> list[Column]:
    """The model's z-scores in model order: ``(x - center) / scale``, scale 0 read as 1."""
    zs = []
    for spec in model.features:
        if spec.kind == "categorical":
            x = _category_code(spec.name, model.categories.get(spec.name, []))
        elif spec.name in TXN_FIELD_TYPES:
            x = F.coalesce(F.col(spec.name).cast("double"), F.lit(spec.center))
        else:
            # A feature no message carries is null everywhere and so sits at its center.
            x = F.lit(spec.center)
        zs.append((x - F.lit(spec.center)) / F.lit(spec.divisor))
    return zs


def fraud_score(model: ScoreModel, scaled: list[Column] | None = None) -> Column:
    """Logistic score ``1 / (1 + exp(-(intercept + sum(weight * z))))``; z is ``scaled`` where given."""
    logit = F.lit(model.intercept)
    for spec, z in zip(model.features, scaled or scaled_features(model)):
        logit = logit + F.lit(spec.weight) * z
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-logit))


def top_features(model: ScoreModel, n: int = 3) -> Column:
    """JSON list of the features that raised a score most, largest contribution first.

    A contribution is ``weight * z``, rounded to 9 decimals; equal ones keep the model's order. Features that
    lowered the score, left it alone or have no valid number are not named.
    """
    parts = [F.struct((-F.round(F.lit(spec.weight) * z, 9)).alias("lowers"), F.lit(i).alias("position"), F.lit(spec.name).alias("name"))
             for i, (spec, z) in enumerate(zip(model.features, scaled_features(model)))]
    raising = F.array_sort(F.filter(F.array(*parts), lambda p: (p["lowers"] < 0) & ~F.isnan(p["lowers"])))
    return json_id_list(F.transform(F.slice(raising, 1, n), lambda p: p["name"]))


def feature_matrix(decoded: DataFrame, model: ScoreModel) -> DataFrame:
    """partition, offset, features: the 31 scaled features as array<double>."""
    return decoded.select("partition", "offset", F.array(*scaled_features(model)).alias("features"))


# --------------------------------------------------------------------------
# Rules


def _term(term: str, kind: str, num: Column | None, text: Column | None
          ) -> tuple[Column | None, Column | None]:
    """(numeric, text) forms of one comparison term; one of them is None."""
    if kind == "value":
        return num, text
    if kind == "number":
        return F.lit(float(term)), None
    return None, F.lit(term)


_OPS = {">": Column.__gt__, ">=": Column.__ge__, "<": Column.__lt__, "<=": Column.__le__,
        "==": Column.__eq__, "!=": Column.__ne__}


def _comparison(c: Comparison, num: Column | None, text: Column | None) -> Column:
    ln, lt = _term(c.left, c.left_kind, num, text)
    rn, rt = _term(c.right, c.right_kind, num, text)
    op = _OPS[c.op]
    if ln is not None and rn is not None:
        return op(ln, rn)
    if lt is not None and rt is not None:
        return op(lt, rt)
    return F.lit(False)  # a number compared with a string never holds


def rule_hit(rule: Rule) -> Column:
    """True when every comparison of the rule's chain holds on its field.

    The field is the decoded, un-imputed value: a null never hits, strings
    compare exactly, and a rule on a field no message carries never hits.
    """
    field_kind = TXN_FIELD_TYPES.get(rule.feature)
    if field_kind is None or not rule.comparisons:
        return F.lit(False)
    num = F.col(rule.feature).cast("double") if field_kind != "string" else None
    text = F.col(rule.feature) if field_kind == "string" else None
    cond = None
    for c in rule.comparisons:
        part = _comparison(c, num, text)
        cond = part if cond is None else cond & part
    return F.coalesce(cond & F.col(rule.feature).isNotNull(), F.lit(False))


def rule_value(rule: Rule) -> tuple[Column, Column]:
    """The triggering field as (double for numeric fields, text for string fields)."""
    field_kind = TXN_FIELD_TYPES.get(rule.feature)
    if field_kind is None:
        return F.lit(None).cast("double"), F.lit(None).cast("string")
    if field_kind == "string":
        return F.lit(None).cast("double"), F.col(rule.feature)
    return F.col(rule.feature).cast("double"), F.lit(None).cast("string")


# Rules per generated expression; larger rule sets are applied chunk by chunk.
RULES_PER_CHUNK = 500

_HIT_TYPE = ("array<struct<rule_id:string,feature:string,value:double,value_text:string,"
             "note:string,position:int>>")


def _hit_entries(rules: list[Rule]) -> Column:
    entries = []
    for r in rules:
        value, value_text = rule_value(r)
        entries.append(F.when(rule_hit(r), F.struct(
            F.lit(r.rule_id).alias("rule_id"), F.lit(r.feature).alias("feature"),
            value.alias("value"), value_text.alias("value_text"), F.lit(r.note).alias("note"),
            F.lit(r.position).alias("position"))))
    return F.filter(F.array(*entries), lambda e: e.isNotNull())


def rule_hits(rules: list[Rule]) -> Column:
    """Hit rules in rule order: array<struct<rule_id, feature, value, value_text, note, position>>.

    Each rule is one column expression over its own field, evaluated in the
    JVM. Rule sets larger than one chunk are split and the chunks' hit lists
    concatenated in order, so any number of rules applies exactly.
    """
    if not rules:
        return F.array().cast(_HIT_TYPE)
    chunks = [_hit_entries(rules[i:i + RULES_PER_CHUNK])
              for i in range(0, len(rules), RULES_PER_CHUNK)]
    return chunks[0] if len(chunks) == 1 else F.concat(*chunks)


def json_id_list(ids: Column) -> Column:
    """JSON text of a string array in the layout ``["R1", "R4"]`` (``[]`` when empty)."""
    quoted = F.transform(ids, lambda x: F.concat(
        F.lit('"'), F.regexp_replace(F.regexp_replace(x, r"\\", r"\\\\"), '"', r'\\"'),
        F.lit('"')))
    return F.concat(F.lit("["), F.array_join(quoted, ", "), F.lit("]"))


# --------------------------------------------------------------------------
# The scored stream of transactions and its result tables


def score_transactions(decoded: DataFrame, model: ScoreModel, rules: list[Rule],
                       batch_id: Column | int = 0, ids: bool = True) -> DataFrame:
    """Decoded messages with transaction_id, fraud_score, prediction and rule hits.

    All decoded fields are kept so every result table is a projection of this one.
    """
    df = with_transaction_ids(decoded, batch_id) if ids else decoded
    return (df.withColumn("fraud_score", fraud_score(model))
              .withColumn("prediction", (F.col("fraud_score") > F.lit(0.5)).cast("int"))
              .withColumn("model_version", F.lit(model.version))
              .withColumn("hits", rule_hits(rules)))


def prediction_records(scored: DataFrame, processed_at: Column | None = None) -> DataFrame:
    """The predictions table: one row per transaction."""
    ids = F.transform("hits", lambda h: h["rule_id"])
    return scored.select(
        "partition", "offset", "transaction_id", "prediction", "fraud_score", "model_version",
        json_id_list(ids).alias("violated_rules"),
        F.size("hits").cast("int").alias("violated_rule_count"),
        F.lit(None).cast("string").alias("top_features"),
        (processed_at if processed_at is not None else F.col("msg_ts")).alias("processed_at"))


RULE_LOG_COLUMNS = ["transaction_id", "rule_id", "feature", "value", "value_text", "note",
                    "triggered_at"]


def rule_log(scored: DataFrame, triggered_at: Column | None = None,
             keep_position: bool = False) -> DataFrame:
    """One row per (transaction, hit rule), in rule order."""
    when = triggered_at if triggered_at is not None else F.col("msg_ts")
    cols = RULE_LOG_COLUMNS + (["position"] if keep_position else [])
    # inline_outer keeps Spark from inferring a non-empty filter on the hit list
    # and pushing it (with the whole rule evaluation) below the decoding step.
    rows = scored.select("transaction_id", when.alias("triggered_at"), F.inline_outer("hits"))
    return rows.where(F.col("rule_id").isNotNull()).select(*cols)


def fraud_alerts(predictions: DataFrame, threshold: float = 0.8, keep: tuple[str, ...] = ()) -> DataFrame:
    """Alerts for scores strictly above the threshold, reason with three decimals; ``keep`` columns come first."""
    return predictions.where(F.col("fraud_score") > F.lit(threshold)).select(
        *keep, "transaction_id", "fraud_score", F.lit("HIGH").alias("alert_level"),
        F.format_string("Fraud score %.3f", F.col("fraud_score")).alias("reason"),
        F.col("processed_at").alias("created_at"))


def record_json(extra: list[Column] | None = None) -> Column:
    """The whole decoded record as a JSON object, null fields written as null."""
    cols = [F.col(n) for n in TXN_FIELD_NAMES] + (extra or [])
    return F.to_json(F.struct(*cols), {"ignoreNullFields": "false"})


def iso_text(ts: Column) -> Column:
    """ISO-8601 text of a timestamp in UTC with microseconds."""
    return F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")


def raw_archive(scored: DataFrame) -> DataFrame:
    """Archive rows: id, source, event time, receive time and the record as JSON."""
    payload = record_json([iso_text(F.col("msg_ts")).alias("ingest_ts"),
                           F.col("transaction_id").alias("_transaction_id")])
    return scored.select(
        "transaction_id", F.coalesce(F.col("source_id"), F.lit("SRC")).alias("source_id"),
        F.col("event_ts").alias("event_time"), payload.alias("raw_payload"),
        F.col("msg_ts").alias("received_at"))


def feature_snapshots(scored: DataFrame) -> DataFrame:
    """Feature store rows: the decoded record as JSON per transaction."""
    return scored.select("transaction_id", record_json().alias("features"),
                         F.col("msg_ts").alias("created_at"))


def snapshot_fields(snapshots: DataFrame) -> DataFrame:
    """Stored snapshots read back as one row per (transaction, field)."""
    schema = ", ".join(f"`{n}` {t}" for n, t in TXN_FIELDS)
    parsed = snapshots.select("transaction_id", "created_at",
                              F.from_json("features", schema).alias("r"))
    entries = []
    for name, kind in TXN_FIELDS:
        v = F.col(f"r.{name}")
        entries.append(F.struct(
            F.lit(name).alias("feature"),
            (v.cast("double") if kind != "string" else F.lit(None).cast("double")).alias("value"),
            (v if kind == "string" else F.lit(None).cast("string")).alias("value_text")))
    return parsed.select("transaction_id", "created_at", F.inline_outer(F.array(*entries))).select(
        "transaction_id", "feature", "value", "value_text", "created_at")


def score_with_predictor(prepared: DataFrame, model: ScoreModel, make_predictor,
                         batch_size: int = 4096, out_col: str = "fraud_score") -> DataFrame:
    """Score with a caller's model over the float32 feature matrix.

    ``make_predictor`` returns a function from an ``(n, 31)`` float32 array to
    n scores; it runs once per Python worker (a network is loaded once, not
    per row) and is applied to Arrow batches of ``batch_size`` rows. The
    built-in logistic scoring (:func:`fraud_score`) needs no Python at all.
    """
    predict = predict_batch_udf(make_predictor, return_type=DoubleType(),
                                batch_size=batch_size,
                                input_tensor_shapes=[[len(model.features)]])
    vector = F.array(*scaled_features(model)).cast("array<float>")
    return prepared.withColumn(out_col, predict(vector))
