"""Decoding of raw message bytes into a JSON document, as Column expressions.

Everything here is a built-in Spark expression (variant parsing), so decoding
runs inside whole-stage code generation on the executors.

Two readings of the same bytes are offered:

* strict: valid UTF-8 holding exactly one JSON object under RFC 8259, with
  nothing but white space around it (the ledger's reading);
* lenient: invalid bytes become U+FFFD and the non-standard literals ``NaN``,
  ``Infinity`` and ``-Infinity`` are accepted (the metrics job's reading).

Repeated keys keep the last value; ``configure_session`` enables that.

The functions expect plain column references as arguments (for example a
``_text`` column holding the decoded string) and are applied in staged
``select`` calls, so that each parse runs once per message.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# JSON white space before the opening brace of an object.
_OBJECT_START = r"^[ \t\r\n]*\{"
# Bare NaN / Infinity literals in value position, quoted so that the standard
# parser accepts them; amount and text readings treat the quoted forms alike.
# A literal is bare if only whole string literals and other text follow it.
_BARE_LITERAL = (
    r"([:\[,][ \t\r\n]*)(-?Infinity|NaN)(?=[ \t\r\n]*[,}\]])"
    r"""(?=[^"]*+(?:"[^"\\]*+(?:\\.[^"\\]*+)*+"[^"]*+)*+\z)"""
)

_SPACE = r"[ \t\r\n]*+"
_STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
# A string, a bracket, a comma, or anything between them.
_TOKEN = _STRING + r'|[{}\[\],]|[^"{}\[\],]++'
_MEMBER = rf"(?s)^{_SPACE}({_STRING}){_SPACE}:{_SPACE}(.*)$"


def _nested(levels: int) -> str:
    """Pattern of an array or object with at most this many levels of brackets."""
    inner = f"|{_nested(levels - 1)}" if levels > 1 else ""
    return rf'[\[{{](?:[^"\[\]{{}}]++|{_STRING}{inner})*+[\]}}]'


# Levels of brackets that one search can follow inside a member; a deeper value is cut by its tokens.
_LEVELS = 3
# A member of an object, with its name's characters and its value as groups.
_PAIR = rf'"([^"\\]*+(?:\\.[^"\\]*+)*+)"{_SPACE}:{_SPACE}({_STRING}|[^" \t\r\n,\[\]{{}}]++|{_nested(_LEVELS)})'
_ONLY_PAIRS = rf"^{_SPACE}\{{{_SPACE}(?:{_PAIR}{_SPACE},?{_SPACE})*+\}}"
# More brackets open than a member of so many levels needs, so one may go deeper.
_MANY_BRACKETS = rf"(?:[\[{{][^\[{{]*+){{{_LEVELS + 2}}}"


def text_of(value: Column) -> Column:
    """The message bytes as a string, bytes unchanged (may hold invalid UTF-8)."""
    return value.cast("string")


def is_utf8(value: Column) -> Column:
    """True when the bytes are present and valid UTF-8."""
    return F.coalesce(F.is_valid_utf8(text_of(value)), F.lit(False))


def object_parts(text: Column) -> list[Column]:
    """The parse behind ``object_doc`` and its checks, as columns ``_listed`` and ``_closed``.

    The variant parser stops after the first complete value and ignores what
    follows, so the text is parsed inside ``[`` and ``]``: trailing text then
    fails the parse or adds a second element, unless it starts with ``]``.
    Only a text holding a ``]`` can end that way, and only such a text is
    parsed a second time, inside ``{"k": ...}``, which fails on trailing text
    starting with ``]``.  A payment message normally holds no ``]``, so it is
    parsed once.  ``_closed`` also requires the text to start with ``{`` after
    white space.  Compute these in one ``select`` and pass the columns to
    ``object_doc``, so that the parse is not repeated.
    """
    listed = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    wrapped_ok = F.try_parse_json(F.concat(F.lit('{"k":'), text, F.lit("}"))).isNotNull()
    closed = text.rlike(_OBJECT_START) & F.when(text.contains("]"), wrapped_ok).otherwise(F.lit(True))
    return [listed.alias("_listed"), closed.alias("_closed")]


def object_doc(listed: Column, closed: Column) -> Column:
    """The object held by the text as the only element of a list, or NULL if it holds anything else.

    Taking it out of the list would build the whole variant anew, so the functions below read it there.
    """
    one = listed.isNotNull() & F.variant_get(listed, "$[1]", "variant").isNull()
    return F.when(closed & one, listed)


def strict_text(value: Column) -> Column:
    """Decoded text of a message for the strict reading: NULL unless valid UTF-8."""
    text = text_of(value)
    return F.when(F.is_valid_utf8(text), text)


def lenient_text(value: Column) -> Column:
    """Decoded text with invalid bytes replaced by U+FFFD."""
    return F.make_valid_utf8(text_of(value))


def quote_bare_literals(text: Column) -> Column:
    """Text with bare NaN / Infinity / -Infinity values turned into JSON strings."""
    return F.regexp_replace(text, _BARE_LITERAL, '$1"$2"')


def field(doc: Column, name: str) -> Column:
    """The variant value of a top-level field; SQL NULL when the key is absent."""
    return F.variant_get(doc, f"$[0].{name}", "variant")


def field_text(doc: Column, name: str) -> Column:
    """A field as text: strings exactly, other values as JSON that the parser may have normalised.

    Absent keys and JSON null give NULL.
    """
    return F.try_variant_get(doc, f"$[0].{name}", "string")


def value_text(v: Column) -> Column:
    """A variant value as text (strings exactly, others as normalised JSON); NULL for null."""
    return F.try_variant_get(v, "$", "string")


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once, however often ``use`` mentions it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _boundaries(tokens: Column) -> Column:
    """Places of the tokens around an object's members: its brackets and the commas directly inside it."""

    def step(state: Column, token: Column) -> Column:
        closes = token.isin("}", "]")
        depth = state["depth"] - closes.cast("int")
        bounds = token.isin("{", "}", "[", "]") & (depth == 0) | (token == ",") & (depth == 1)
        return F.struct(
            (depth + token.isin("{", "[").cast("int")).alias("depth"),
            (state["at"] + 1).alias("at"),
            F.when(bounds, F.array_append(state["found"], state["at"])).otherwise(state["found"]).alias("found"),
        )

    start = F.struct(F.lit(0).alias("depth"), F.lit(0).alias("at"), F.array().cast("array<int>").alias("found"))
    return F.aggregate(tokens, start, step, lambda state: state["found"])


def members(text: Column) -> Column:
    """The members of the JSON object in ``text`` as (``name``, ``value``), values with their characters as sent.

    A parser gives ``12.30`` back as ``12.3`` and drops the spaces in arrays, so the text itself
    is cut into its members.  It must hold one valid object.  Escapes in names are
    resolved.  Of a repeated name only the last member counts, see ``last_of_each``.

    One search finds the members unless a value is nested deeply; only such a text is walked token by token.
    """
    found = lambda group: F.regexp_extract_all(text, F.lit(_PAIR), F.lit(group))
    names = F.when(text.contains("\\"), F.transform(found(1), _name)).otherwise(found(1))
    pairs = F.arrays_zip(names.alias("name"), found(2).alias("value"))
    deep = text.rlike(_MANY_BRACKETS) & ~text.rlike(_ONLY_PAIRS)
    return F.when(deep, _members_by_token(text)).otherwise(pairs)


def _name(sent: Column) -> Column:
    """A member's name from the characters between its quotes."""
    return F.when(sent.contains("\\"), string_value(F.concat(F.lit('"'), sent, F.lit('"')))).otherwise(sent)


def last_of_each(found: Column) -> Column:
    """Members without those whose name comes again later."""
    names = found["name"]
    later = lambda m, n: F.array_contains(F.slice(names, n + 2, F.size(found)), m["name"])
    return F.when(F.size(F.array_distinct(names)) == F.size(found), found).otherwise(F.filter(found, lambda m, n: ~later(m, n)))


def _members_by_token(text: Column) -> Column:
    """All members of an object nested to any depth, cut at the commas between them."""

    def named(member: Column) -> Column:
        key = F.regexp_extract(member, _MEMBER, 1)
        name = _name(F.substring(key, F.lit(2), F.length(key) - 2))
        return F.struct(name.alias("name"), F.rtrim(F.regexp_extract(member, _MEMBER, 2), F.lit(" \t\r\n")).alias("value"))

    def cut(tokens: Column, bounds: Column) -> Column:
        between = lambda end, n: F.array_join(F.slice(tokens, F.get(bounds, n) + 2, end - F.get(bounds, n) - 1), "")
        parts = F.transform(F.slice(bounds, 2, F.size(bounds)), between)
        return F.transform(F.filter(parts, lambda part: part.contains(":")), named)

    tokens = F.regexp_extract_all(text, F.lit(_TOKEN), F.lit(0))
    return _let(tokens, lambda t: _let(_boundaries(t), lambda b: cut(t, b)))


def string_value(literal: Column) -> Column:
    """The text that a JSON string literal stands for."""
    return value_text(F.try_parse_json(literal))


def text_with_others(text: Column, names: list[str]) -> Column:
    """``text`` if one of the named fields may hold something else than a string or null, else NULL.

    A quick search tells, so the usual message is not cut up.  Names may also be written with escapes.
    """
    other = rf'"(?:{"|".join(names)})"{_SPACE}:{_SPACE}[^"n \t\r\n]'
    escaped = text.contains("\\u00") & text.rlike(r"\\u00[4-7]")
    return F.when(text.rlike(other) | escaped, text)


def exact_text(value: Column, sent: Column, name: str) -> Column:
    """A field's text as sent if it is no string; ``value`` is its ``field_text``, ``sent`` holds the object's ``members``, or NULL if ``text_with_others`` is."""
    own = F.get(F.filter(sent, lambda m: (m["name"] == name) & ~m["value"].startswith('"')), F.lit(0))
    return F.when(value.isNotNull() & sent.isNotNull(), F.coalesce(own["value"], value)).otherwise(value)


def field_count(doc: Column) -> Column:
    """Number of distinct top-level keys of an object document."""
    return F.size(F.try_variant_get(doc, "$[0]", "map<string,variant>")).cast("int")
