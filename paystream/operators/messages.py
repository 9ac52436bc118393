"""Per-message transformations of the raw topic records.

All are narrow (no shuffle) except where a result must hold one row per
record: copies of a record share (partition_no, record_offset), and
``distinct_messages`` removes them with one aggregation on that key.

Parsing is staged: the JSON is parsed once into a variant column, each
needed field is taken out of it into its own column, and the readings are
derived from those columns.  Catalyst keeps such stages apart because every
intermediate column is used more than once, so no parse is repeated and the
generated code of each stage stays small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paystream.functions import amounts, times
from paystream.functions import json as js
from paystream.schemas import (
    BUCKET_LOW,
    MONEY,
    PARSE_ERROR,
    PAYMENT_COLUMNS,
    UNKNOWN,
)

MESSAGE_KEY = ["partition_no", "record_offset"]
_DOC = "_doc"
_SENT = "_sent"
_TEXT_FIELDS = [c for c in PAYMENT_COLUMNS if c not in ("amount", "event_time")]


def distinct_messages(messages: DataFrame) -> DataFrame:
    """One row per record (partition_no, record_offset); repeated rows are copies.

    Rows with the same record key are whole copies of one record, and every
    column derived from a record is a function of it, so removing duplicate
    rows leaves one row per key.  ``distinct`` groups on the columns
    themselves and runs as a hash aggregation; keeping the other columns of
    ``dropDuplicates(key)`` would take ``first`` buffers, which for text
    columns fall back to a sort-based aggregation.
    """
    return messages.distinct()


def _keep(keep: tuple[str, ...]) -> list[str]:
    return list(dict.fromkeys(keep))


def sealed(df: DataFrame, keep: list[str], columns: list) -> DataFrame:
    """``keep`` plus ``columns``, emitted through a one-row ``inline`` generator.

    Catalyst pushes a filter on a derived column down through projections by
    substituting the column's expression, which would repeat the JSON parse
    inside the filter for every column it mentions.  Columns produced by a
    generator cannot be substituted, so filters on them stay above it and
    each record is parsed once.

    Functions over arrays that take a lambda belong into a ``select`` after it: one of them among
    ``columns`` keeps the whole generator, parse included, out of generated code.
    """
    return df.select(*keep, F.inline(F.array(F.struct(*columns))))


# --- strict reading (the ledger) -------------------------------------------------


def strict_documents(messages: DataFrame, *keep: str) -> DataFrame:
    """``keep`` columns plus ``_doc``, the strict JSON object or NULL, and ``_sent``.

    ``_sent`` has the members' exact characters where a text field may hold a number or
    another value that is no string (see ``json.text_with_others``).
    """
    keep_ = _keep(keep)
    parts = messages.select(*keep_, js.strict_text(F.col("value")).alias("_text")).select(
        *keep_, "_text", *js.object_parts(F.col("_text"))
    )
    return _documents(parts, keep_, js.object_doc(F.col("_listed"), F.col("_closed")))


def _documents(parts: DataFrame, keep: list[str], doc: Column) -> DataFrame:
    """``keep``, ``_doc`` and ``_sent`` of the object ``doc``, which was parsed from column ``_text``."""
    others = js.text_with_others(F.col("_text"), _TEXT_FIELDS)
    parsed = sealed(parts, keep, [doc.alias(_DOC), others.alias("_others")])
    cut = parsed.select(*keep, _DOC, F.when(F.col(_DOC).isNotNull() & F.col("_others").isNotNull(), js.members(F.col("_others"))).alias(_SENT))
    return cut.select(*keep, _DOC, F.when(F.col(_SENT).isNotNull(), js.last_of_each(F.col(_SENT))).alias(_SENT))


# Fields every validation reads, whatever the caller keeps.
_CHECKED = ["transaction_id", "amount", "event_time"]


def validate(
    messages: DataFrame, *keep: str, raw_id: bool = False, fields: list[str] | None = None
) -> DataFrame:
    """Parse each record into ledger columns plus a rejection reason.

    The reason is the first of bad_json, missing_id, bad_amount and
    bad_event_time that applies, NULL for an accepted message; a rejected row
    has all ledger columns NULL.  Copies of a record are not removed here.
    Text fields keep their exact text, other JSON values become their JSON
    text with its characters as sent (``12.30`` stays ``12.30``); the amount is rounded half up to six places; zoneless event times
    are UTC.  With ``raw_id`` a column ``raw_transaction_id`` keeps the id's
    text for rejected rows too.

    ``fields`` (default: all nine) names the ledger columns to return.  The
    parsed columns leave through a generator, which Catalyst cannot prune, so
    a caller that needs only a few columns names them here: only those and
    the three fields that validation reads are taken out of the JSON, and
    later shuffles carry only them.
    """
    keep_ = _keep(keep)
    wanted = list(PAYMENT_COLUMNS) if fields is None else [c for c in PAYMENT_COLUMNS if c in fields]
    read = [c for c in PAYMENT_COLUMNS if c in wanted or c in _CHECKED]
    doc = F.col(_DOC)
    texts = [
        (js.exact_text(js.field_text(doc, name), F.col(_SENT), name) if name in _TEXT_FIELDS else js.field_text(doc, name)).alias(f"_t_{name}")
        for name in read
    ]
    parsed = strict_documents(messages, *keep_).select(
        *keep_,
        doc.isNull().alias("_bad_json"),
        F.schema_of_variant(js.field(doc, "amount")).alias("_amount_kind"),
        *texts,
    )
    readings = parsed.select(
        *keep_,
        "_bad_json",
        *[f"_t_{name}" for name in read],
        amounts.ledger_amount(
            F.col("_amount_kind"), F.col("_t_amount"), amounts.trimmed(F.col("_t_amount"))
        ).alias("_amount"),
        times.parse_event_time(F.col("_t_event_time")).alias("_event_time"),
    )
    reason = (
        F.when(F.col("_bad_json"), F.lit("bad_json"))
        .when(F.col("_t_transaction_id").isNull(), F.lit("missing_id"))
        .when(F.col("_t_amount").isNotNull() & F.col("_amount").isNull(), F.lit("bad_amount"))
        .when(F.col("_t_event_time").isNotNull() & F.col("_event_time").isNull(), F.lit("bad_event_time"))
    )
    with_reason = readings.withColumn("reason", reason)
    ok = F.col("reason").isNull()
    columns = []
    for name in wanted:
        if name == "amount":
            value = F.col("_amount").cast(MONEY)
        elif name == "event_time":
            value = F.col("_event_time")
        else:
            value = F.col(f"_t_{name}")
        columns.append(F.when(ok, value).alias(name))
    raw = [F.col("_t_transaction_id").alias("raw_transaction_id")] if raw_id else []
    return sealed(with_reason, keep_, [*columns, *raw, F.col("reason")])


def validate_payments(messages: DataFrame) -> DataFrame:
    """One row per distinct record: envelope key, the nine ledger columns, reason."""
    return distinct_messages(validate(messages, *MESSAGE_KEY))


def decode_messages(messages: DataFrame) -> DataFrame:
    """Classify each record's bytes: valid UTF-8, one strict JSON object, key count.

    The object test reads invalid bytes as U+FFFD, so a record can be an
    object without being valid UTF-8.
    """
    doc = F.col(_DOC)
    staged = sealed(
        messages.select(
            *MESSAGE_KEY,
            js.is_utf8(F.col("value")).alias("is_utf8"),
            js.lenient_text(F.col("value")).alias("_text"),
        ).select(*MESSAGE_KEY, "is_utf8", *js.object_parts(F.col("_text"))),
        [*MESSAGE_KEY, "is_utf8"],
        [js.object_doc(F.col("_listed"), F.col("_closed")).alias(_DOC)],
    )
    return distinct_messages(
        staged.select(
            *MESSAGE_KEY,
            "is_utf8",
            doc.isNotNull().alias("is_object"),
            F.when(doc.isNotNull(), js.field_count(doc)).alias("field_count"),
        )
    )


# --- lenient reading (the metrics job) ------------------------------------------


def lenient_documents(messages: DataFrame, *keep: str) -> DataFrame:
    """``keep`` columns plus ``_doc`` and ``_sent`` under the metrics job's reading.

    Invalid bytes read as U+FFFD.  Bare NaN and Infinity literals are quoted
    and the text parsed again only when the first parse fails, so clean
    messages are parsed once.
    """
    keep_ = _keep(keep)
    first = sealed(
        messages.select(*keep_, js.lenient_text(F.col("value")).alias("_text")).select(
            *keep_, "_text", *js.object_parts(F.col("_text"))
        ),
        [*keep_, "_text"],
        [js.object_doc(F.col("_listed"), F.col("_closed")).alias("_first")],
    )
    retry_text = F.when(F.col("_first").isNull() & F.col("_text").rlike("NaN|Infinity"), js.quote_bare_literals(F.col("_text")))
    second = first.select(*keep_, "_text", "_first", *js.object_parts(retry_text))
    doc = F.coalesce(F.col("_first"), js.object_doc(F.col("_listed"), F.col("_closed")))
    return _documents(second, keep_, doc)


def metric_amounts(messages: DataFrame, *keep: str) -> DataFrame:
    """``keep`` columns plus ``_doc``, ``_sent``, ``_amount`` (double or NULL) and ``_amount_absent``."""
    keep_ = _keep(keep)
    doc = F.col(_DOC)
    v = F.col("_v_amount")
    staged = lenient_documents(messages, *keep_).select(
        *keep_, _DOC, _SENT, js.field(doc, "amount").alias("_v_amount")
    ).select(
        *keep_,
        _DOC,
        _SENT,
        "_v_amount",
        F.schema_of_variant(v).alias("_kind"),
        amounts.trimmed(js.value_text(v)).alias("_trimmed"),
    )
    return sealed(
        staged,
        keep_,
        [
            doc.alias(_DOC),
            F.col(_SENT),
            (doc.isNotNull() & v.isNull()).alias("_amount_absent"),
            F.when(doc.isNotNull(), amounts.metric_amount(v, F.col("_kind"), F.col("_trimmed"))).alias("_amount"),
        ],
    )


def amount_values(messages: DataFrame) -> DataFrame:
    """The amount as the metrics job reads it: value and numeric/absent/invalid."""
    amount = F.col("_amount")
    status = (
        F.when(amount.isNull(), F.lit("invalid"))
        .when(F.col("_amount_absent"), F.lit("absent"))
        .otherwise(F.lit("numeric"))
    )
    return distinct_messages(
        metric_amounts(messages, *MESSAGE_KEY).select(
            *MESSAGE_KEY, amount.alias("amount_value"), status.alias("amount_status")
        )
    )


def with_dimensions(messages: DataFrame, *keep: str) -> DataFrame:
    """Metric dimensions country, auth_method, amount_bucket of every message.

    Unparseable messages and null or non-numeric amounts get the sentinel
    (PARSE_ERROR, UNKNOWN, 0-50); an absent country or method is UNKNOWN, a
    JSON null stays NULL, other values are their exact text (JSON text for
    non-strings, as sent); an absent amount counts as 0.
    """
    keep_ = _keep(keep)
    doc = F.col(_DOC)
    staged = metric_amounts(messages, *keep_).select(
        *keep_,
        F.col("_amount").isNull().alias("_bad"),
        "_amount",
        _SENT,
        js.field(doc, "country").alias("_v_country"),
        js.field(doc, "auth_method").alias("_v_auth_method"),
    )

    def dimension(name: str):
        v = F.col(f"_v_{name}")
        return F.when(v.isNull(), F.lit(UNKNOWN)).otherwise(js.exact_text(js.value_text(v), F.col(_SENT), name)).alias(f"_{name}")

    bad = F.col("_bad")
    named = staged.select(*keep_, "_bad", "_amount", dimension("country"), dimension("auth_method"))
    return sealed(
        named,
        keep_,
        [
            F.when(bad, F.lit(PARSE_ERROR)).otherwise(F.col("_country")).alias("country"),
            F.when(bad, F.lit(UNKNOWN)).otherwise(F.col("_auth_method")).alias("auth_method"),
            F.when(bad, F.lit(BUCKET_LOW)).otherwise(amounts.amount_bucket(F.col("_amount"))).alias("amount_bucket"),
        ],
    )


def message_dimensions(messages: DataFrame) -> DataFrame:
    """One row per distinct record with arrival_ts and its three dimensions."""
    return distinct_messages(with_dimensions(messages, *MESSAGE_KEY, "arrival_ts"))


_JSON_TYPES = {'"': "string", "{": "object", "[": "array", "t": "boolean", "f": "boolean", "n": "null"}


def message_field_profile(messages: DataFrame) -> DataFrame:
    """Per top-level field name and JSON type of the distinct messages: how many hold it, how many values, since when.

    Only valid UTF-8 holding exactly one JSON object counts.  Of a name repeated in a message the last
    member counts.  Strings are compared as text, all other values by their characters as sent.

    Copies of a record must count once as messages but do not change the set of values.  So
    the first half shuffles only each record's names and first characters of values, and the second only distinct values.

    ``inline`` would have Catalyst filter out empty arrays first, and that filter would cut up
    each message several times more.  ``inline_outer`` has none; its empty rows are dropped after it.
    """
    text, record = F.col("_text"), [*MESSAGE_KEY, "arrival_ts"]
    parts = messages.select(*record, js.strict_text(F.col("value")).alias("_text")).select(*record, "_text", *js.object_parts(text))
    whole = js.object_doc(F.col("_listed"), F.col("_closed")).isNotNull()
    objects = sealed(parts, record, [F.when(whole, text).alias("_text")]).where(text.isNotNull())
    found = objects.select(*record, js.members(text).alias("_members")).select(*record, js.last_of_each(F.col("_members")).alias("_members"))

    known = F.create_map(*[F.lit(x) for pair in _JSON_TYPES.items() for x in pair])
    kind = lambda first: F.coalesce(F.try_element_at(known, first), F.lit("number")).alias("json_type")
    shapes = F.transform("_members", lambda m: F.struct(m["name"].alias("field"), F.substring(m["value"], 1, 1).alias("first")))
    records = found.select(*record, shapes.alias("shapes")).distinct()
    fields = records.select("arrival_ts", F.inline_outer("shapes")).where(F.col("field").isNotNull())
    fields = fields.select("arrival_ts", "field", kind(F.col("first")))
    counts = fields.groupBy("field", "json_type").agg(
        F.count(F.lit(1)).alias("messages"), F.min("arrival_ts").alias("first_arrival"), F.max("arrival_ts").alias("last_arrival")
    )

    sent, first = F.col("value"), F.substring("value", 1, 1)
    plain = F.substring(sent, F.lit(2), F.length(sent) - 2)
    string = F.when(sent.contains("\\"), js.string_value(sent)).otherwise(plain)
    values = found.select(F.inline_outer("_members")).where(F.col("name").isNotNull()).select(
        F.col("name").alias("field"), kind(first), F.when(first == '"', string).otherwise(sent).alias("value")
    )
    distinct = values.distinct().groupBy("field", "json_type").agg(F.count(F.lit(1)).alias("distinct_values"))
    return counts.join(distinct, ["field", "json_type"]).select(
        "field", "json_type", "messages", "distinct_values", "first_arrival", "last_arrival"
    )


def encode_payments(payments: DataFrame) -> DataFrame:
    """``transaction_id`` and ``value``: each ledger row as UTF-8 JSON bytes.

    All nine keys are written, NULL as JSON null; the amount is a JSON
    number equal to the decimal and event_time ISO-8601 UTC text with
    microseconds, which the ledger's parser reads back to the same instant.
    """
    options = {
        "ignoreNullFields": "false",
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
        "timeZone": "UTC",
    }
    body = F.to_json(F.struct(*[F.col(c) for c in PAYMENT_COLUMNS]), options)
    return payments.select("transaction_id", F.encode(body, "UTF-8").alias("value"))
