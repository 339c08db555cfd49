"""Type-exact access to JSON message payloads, evaluated inside the JVM.

A payload is parsed once into a VARIANT.  Unlike ``from_json`` with a fixed
schema, a variant keeps the JSON type of every value, so the decoders can tell
``1`` from ``"1"`` and ``1.0`` and apply the record rules exactly.  Bare
``NaN`` and ``Infinity`` tokens, which producers emit but strict JSON lacks,
are quoted with a marker before parsing and read back as numbers.

Field readers return SQL expression text over the parsed column, so a decoder
with dozens of typed columns is planned with one call per output column.
"""

from __future__ import annotations

import re

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from habitat.functions.text import sql_literal, strip_unicode_sql

# A JSON string token, a run of text without quotes, or a lone quote.  Joining
# the tokens gives back the text exactly, so only tokens outside strings change.
# Possessive repeats never backtrack, so a string of any length is read in place.
_TOKEN = r'"(?:[^"\\]|\\.)*+"|[^"]++|"'
_NON_FINITE = r"-?\b(?:NaN|Infinity)\b"
# Non-finite numbers become JSON strings starting with U+0000, which no
# producer can send unescaped inside a real string.
_NON_FINITE_SQL = ("'\\u0000NaN'", "'\\u0000Infinity'", "'\\u0000-Infinity'")

INT_KINDS = ("TINYINT", "SMALLINT", "INT", "BIGINT")
INT32_MIN, INT32_MAX = -(2**31), 2**31 - 1

# Numeric text as the loaders accept it once surrounding white space is
# stripped: a decimal or exponent number, or nan / inf / infinity, signed.
NUMERIC_TEXT = r"(?i)^[+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:e[+-]?[0-9]+)?|nan|inf|infinity)$"
# Integer text: an optional sign and decimal digits only.
SIGNED_DIGITS = r"^[+-]?[0-9]+$"

_KEY = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")

# Pieces of strict JSON text: white space, a string, a 32-bit-safe integer
# (at most nine digits) and a finite number.
_WS = r"[ \t\n\r]*"
_STR = r'"(?:[^"\\\x00-\x1f]|\\(?:["\\/bfnrt]|u[0-9a-fA-F]{4}))*+"'
_INT = r"-?(?:0|[1-9][0-9]{0,8})"
_NUM = r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"
_VALUE = {"string": _STR, "int": _INT, "double": _NUM, "string?": f"(?:{_STR}|null)"}


def canonical_pattern(layout: Sequence[tuple[str, str, bool]]) -> str:
    """Regex matching exactly the JSON objects that list ``layout``'s keys in
    order, each with a value of its declared JSON type ('string?' allows
    null), optional keys only at the end.  A match proves every kind, so
    such payloads need no per-key inspection."""
    parts, optional = [], []
    for i, (key, kind, is_optional) in enumerate(layout):
        sep = "" if i == 0 else f"{_WS},"
        item = f'{sep}{_WS}"{key}"{_WS}:{_WS}{_VALUE[kind]}'
        (optional if is_optional else parts).append(item)
    tail = "".join(f"(?:{o})?" for o in optional)
    return f"^{_WS}\\{{{''.join(parts)}{tail}{_WS}\\}}{_WS}$"


def payload_text(value: Column) -> Column:
    """Message value as text; null when the bytes are not valid UTF-8."""
    return F.try_validate_utf8(value.cast("string"))


def _quote_non_finite(text: Column) -> Column:
    tokens = F.regexp_extract_all(text, F.lit(_TOKEN), 0)
    fixed = F.transform(
        tokens,
        lambda t: F.when(t.startswith('"'), t).otherwise(
            F.regexp_replace(t, _NON_FINITE, '"\\\\u0000$0"')
        ),
    )
    return F.array_join(fixed, "")


def parse_payload(text: Column) -> Column:
    """VARIANT of the payload text, or null when it is not JSON.

    The quoting pass runs only for text that strict parsing rejects."""
    return F.coalesce(_single_value(text), _single_value(_quote_non_finite(text)))


def _single_value(text: Column) -> Column:
    """VARIANT of a text that is one JSON value and nothing else.

    The parser ignores what follows a complete value.  As the first item of a
    list with an end mark, the text can't hide anything behind its value."""
    listed = F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"\\u0000end"]')))
    return F.when(F.try_variant_get(listed, "$[1]", "string") == F.lit("\0end"),
                  F.try_variant_get(listed, "$[0]", "variant"))


def is_object(text: Column, parsed: Column) -> Column:
    """True when the payload parsed and its top level is a JSON object."""
    return parsed.isNotNull() & text.rlike(r"^[ \t\n\r]*\{") & text.rlike(r"\}[ \t\n\r]*$")


def text_to_double_sql(text: str) -> str:
    """SQL: numeric text (see NUMERIC_TEXT) as double, nan and inf spellings
    included; null for any other text."""
    t = f"lower({strip_unicode_sql(text)})"
    return (
        f"CASE WHEN NOT rlike({t}, {sql_literal(NUMERIC_TEXT)}) THEN CAST(NULL AS DOUBLE) "
        f"WHEN rlike({t}, '^[+-]?nan$') THEN double('NaN') "
        f"WHEN rlike({t}, '^[+]?inf(inity)?$') THEN double('Infinity') "
        f"WHEN rlike({t}, '^-inf(inity)?$') THEN double('-Infinity') "
        f"ELSE try_cast({t} AS DOUBLE) END"
    )


def text_to_int_sql(text: str) -> str:
    """SQL: integer text (sign and digits, surrounding white space allowed) as
    int; null for anything else or a value outside 32 bits."""
    t = strip_unicode_sql(text)
    return f"CASE WHEN rlike({t}, {sql_literal(SIGNED_DIGITS)}) THEN try_cast({t} AS INT) END"


def expand_fields(df: DataFrame, parsed: str, text: str, types: dict[str, str],
                  clean: str | None = None,
                  layout: Sequence[tuple[str, str, bool]] | None = None) -> DataFrame:
    """Read every key of the payload once, in narrow projections.

    ``types`` maps each key to the type its values normally have ('string',
    'int' or 'double').  Values come from one typed ``from_json`` pass over the
    text (Spark's JSON reader, which also reads bare NaN / Infinity tokens);
    the variant supplies each key's JSON kind, so a value is only taken from
    the JSON type its column admits.  The variant value itself is read only for
    the rare keys whose kind differs from the expected one.

    Adds, per key: ``_r_`` the value as a variant (null when absent), ``_k_``
    its JSON kind ('VOID' for JSON null), ``_nf_`` whether it is a bare
    non-finite number token, ``_num_`` its value when it is a JSON number,
    ``_str_`` its value when it is a JSON string and ``_int_`` its value when it
    is an integer literal that fits 32 bits.

    ``clean`` names a boolean column marking payloads proven (by
    :func:`canonical_pattern`) to follow ``layout``; their kinds follow from
    the layout and the variant is not consulted."""
    for key in types:
        if not _KEY.match(key):
            raise ValueError(f"unsupported payload key: {key!r}")
    keys = list(types)
    nf_list = ", ".join(_NON_FINITE_SQL)
    ints = ", ".join(repr(k) for k in INT_KINDS)
    numeric_kind = "({k} IN ({ints}, 'DOUBLE', 'FLOAT') OR startswith({k}, 'DECIMAL'))"
    schema = ", ".join(f"`{k}` {t}" for k, t in types.items())
    step1 = df.select("*", F.expr(f"from_json({text}, '{schema}')").alias("_j"),
                      *[F.expr(f"variant_get({parsed}, '$.{k}')").alias(f"_r_{k}") for k in keys])
    expected = {"string": "STRING", "string?": "STRING", "int": "BIGINT", "double": "DOUBLE"}
    declared = {key: (kind, optional) for key, kind, optional in (layout or ())}

    def kind_of(k: str) -> str:
        probe = f"schema_of_variant(_r_{k})"
        if clean is None or k not in declared:
            return probe
        kind, optional = declared[k]
        # In the canonical layout a missing value means JSON null for a
        # nullable key, an absent key for an optional one.
        when_null = "'VOID'" if kind == "string?" else "CAST(NULL AS STRING)"
        known = f"CASE WHEN _j.`{k}` IS NOT NULL THEN '{expected[kind]}' ELSE {when_null} END"
        if not optional and kind != "string?":
            known = f"'{expected[kind]}'"
        return f"CASE WHEN {clean} THEN {known} ELSE {probe} END"

    step2 = step1.select("*", *[F.expr(kind_of(k)).alias(f"_k_{k}") for k in keys])
    cols = []
    for k, t in types.items():
        kind = f"_k_{k}"
        is_num = numeric_kind.format(k=kind, ints=ints)
        # A bare NaN / Infinity token parses as a marked string in the variant.
        nf = (f"coalesce({kind} = 'STRING' AND variant_get(_r_{k}, '$', 'string') IN ({nf_list}), false)"
              if t != "string" else
              f"coalesce({kind} = 'STRING' AND _j.`{k}` IN ('NaN', 'Infinity', '-Infinity') "
              f"AND variant_get(_r_{k}, '$', 'string') IN ({nf_list}), false)")
        cols.append(F.expr(nf).alias(f"_nf_{k}"))
        if t == "string":
            cols.append(F.expr(f"CAST(NULL AS DOUBLE)").alias(f"_num_{k}"))
            cols.append(F.expr(f"CASE WHEN {kind} = 'STRING' THEN _j.`{k}` END").alias(f"_str0_{k}"))
            cols.append(F.expr("CAST(NULL AS INT)").alias(f"_int_{k}"))
        elif t == "double":
            cols.append(F.expr(f"CASE WHEN {is_num} OR {kind} = 'STRING' THEN _j.`{k}` END").alias(f"_num0_{k}"))
            cols.append(F.expr(f"CASE WHEN {kind} = 'STRING' THEN variant_get(_r_{k}, '$', 'string') END")
                        .alias(f"_str0_{k}"))
            cols.append(F.expr("CAST(NULL AS INT)").alias(f"_int_{k}"))
        else:
            cols.append(F.expr(
                f"CASE WHEN {kind} = 'STRING' THEN _j.`{k}` "
                f"WHEN {kind} IN ({ints}) AND _j.`{k}` IS NOT NULL THEN CAST(_j.`{k}` AS DOUBLE) "
                f"WHEN {is_num} THEN try_variant_get(_r_{k}, '$', 'double') END").alias(f"_num0_{k}"))
            cols.append(F.expr(f"CASE WHEN {kind} = 'STRING' THEN variant_get(_r_{k}, '$', 'string') END")
                        .alias(f"_str0_{k}"))
            cols.append(F.expr(f"CASE WHEN {kind} IN ({ints}) THEN _j.`{k}` END").alias(f"_int_{k}"))
    step3 = step2.select("*", *cols)
    finals = []
    for k, t in types.items():
        if t != "string":
            finals.append(F.expr(
                f"CASE WHEN _nf_{k} THEN _num0_{k} WHEN _k_{k} = 'STRING' THEN CAST(NULL AS DOUBLE) "
                f"ELSE _num0_{k} END").alias(f"_num_{k}"))
        finals.append(F.expr(f"CASE WHEN NOT _nf_{k} THEN _str0_{k} END").alias(f"_str_{k}"))
    out = step3.select("*", *finals)
    return out.drop(*[f"_num0_{k}" for k, t in types.items() if t != "string"],
                    *[f"_str0_{k}" for k in keys])


class Field:
    """SQL text reading one key of a payload expanded by :func:`expand_fields`."""

    def __init__(self, key: str):
        self.key = key

    @property
    def present(self) -> str:
        return f"(_k_{self.key} IS NOT NULL)"

    @property
    def missing(self) -> str:
        """Absent or JSON null."""
        return f"(_k_{self.key} IS NULL OR _k_{self.key} = 'VOID')"

    @property
    def is_string(self) -> str:
        return f"(_str_{self.key} IS NOT NULL)"

    def number(self) -> str:
        """Value of a JSON number as double (non-finite tokens included), else null."""
        return f"_num_{self.key}"

    def string(self) -> str:
        """Value of a JSON string, else null."""
        return f"_str_{self.key}"

    def int32_literal(self) -> str:
        """Value of a JSON integer literal that fits 32 bits, else null."""
        k = self.key
        return f"CASE WHEN _int_{k} BETWEEN {INT32_MIN} AND {INT32_MAX} THEN CAST(_int_{k} AS INT) END"

    def lenient_int(self) -> str:
        """Value of an integer field that also takes whole-valued numbers and
        signed-digit strings, as record validation allows; null if rejected."""
        k = self.key
        value = (
            f"CASE WHEN _int_{k} IS NOT NULL THEN _int_{k} "
            f"WHEN _num_{k} IS NOT NULL AND NOT _nf_{k} AND _num_{k} = floor(_num_{k}) "
            f"AND _num_{k} BETWEEN {INT32_MIN} AND {INT32_MAX} THEN CAST(_num_{k} AS BIGINT) "
            f"WHEN rlike(_str_{k}, {sql_literal(SIGNED_DIGITS)}) THEN try_cast(_str_{k} AS BIGINT) END"
        )
        return f"CAST(CASE WHEN ({value}) BETWEEN {INT32_MIN} AND {INT32_MAX} THEN ({value}) END AS INT)"

    def lenient_double(self) -> str:
        """Value of a float field that also takes numeric strings; null if rejected."""
        k = self.key
        return f"coalesce(_num_{k}, {text_to_double_sql(f'_str_{k}')})"
