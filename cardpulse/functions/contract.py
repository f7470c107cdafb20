"""Contract 1.0 of a payment message, as data that expands to column checks.

Every check mirrors a JSON Schema keyword: ``required``, ``type``, ``enum``,
``minLength``, ``minimum``, ``maximum`` and ``pattern``. Type, length,
range and pattern checks only apply to values of the matching JSON type;
``enum`` applies to values of any type. JSON null is a present value of the
wrong type, not a missing field. Whole-valued numbers (``1.0``, ``1e3``)
count as integers, as they do for a JSON Schema validator working on
double-precision numbers.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardpulse.functions.payload import field, json_type

CONTRACT_VERSION = "1.0"

# Required fields of contract 1.0, in the order the contract lists them.
REQUIRED_FIELDS = (
    "schema_version",
    "event_id",
    "key",
    "event_time",
    "customer_id",
    "merchant_id",
    "amount",
    "currency",
    "country",
    "channel",
    "status",
)
INTEGER_FIELDS = ("amount",)
STRING_FIELDS = tuple(f for f in REQUIRED_FIELDS if f not in INTEGER_FIELDS)

# Allowed values of the enumerated fields.
ENUMS = {
    "schema_version": ("1.0",),
    "currency": ("PYG",),
    "channel": ("POS", "WEB", "ATM"),
    "status": ("APPROVED", "PENDING", "DECLINED"),
}
# String fields that must not be empty.
NON_EMPTY_FIELDS = ("event_id", "key", "customer_id", "merchant_id")
# Inclusive range of the amount, in minor units.
AMOUNT_MINIMUM = 0
AMOUNT_MAXIMUM = 1_000_000_000
# Country code: two capital letters A-Z; like a JSON Schema pattern, ``$``
# also accepts one final line feed (``(?d)`` makes line feed the only line
# terminator, so a final carriage return is refused).
COUNTRY_PATTERN = "(?d)^[A-Z]{2}$"

# Order of checks within one field when violations are listed.
CHECK_ORDER = ("type", "enum", "minLength", "minimum", "maximum", "pattern")

_NUMBER_TYPES = ("BIGINT", "DOUBLE")


def type_col(name: str) -> str:
    """Column holding the JSON type name of a contract field."""
    return f"_t_{name}"


def text_col(name: str) -> str:
    """Column holding a contract field's value when it is a JSON string."""
    return f"_s_{name}"


NUMBER_COL = "_d_amount"


def field_columns(body: Column, shape: Column) -> list[Column]:
    """Per-field extraction, done once: the JSON type name of every contract
    field (null when absent), its string value, and the amount as a double.
    Checks then run over these plain columns.

    ``shape`` is the body's own type name. It tells the types of a body with
    just the contract's fields, which need not be cut out one by one then.
    """
    usual = {name: "BIGINT" if name in INTEGER_FIELDS else "STRING" for name in sorted(REQUIRED_FIELDS)}
    plain = shape == "OBJECT<" + ", ".join(f"{name}: {kind}" for name, kind in usual.items()) + ">"
    cols = []
    for name in REQUIRED_FIELDS:
        kind = F.when(plain, F.lit(usual[name])).otherwise(json_type(field(body, name)))
        cols.append(kind.alias(type_col(name)))
        if name in STRING_FIELDS:
            cols.append(F.try_variant_get(body, f"$.{name}", "string").alias(text_col(name)))
    cols.append(F.try_variant_get(body, "$.amount", "double").alias(NUMBER_COL))
    return cols


def _is_number(t: Column) -> Column:
    return t.isin(*_NUMBER_TYPES) | F.startswith(t, F.lit("DECIMAL"))


def field_checks() -> list[tuple[str, str, Column]]:
    """All (field, check, violated) triples of the contract, unordered, over
    the columns of :func:`field_columns`. ``violated`` is never null."""
    out: list[tuple[str, str, Column]] = []
    for name in REQUIRED_FIELDS:
        t = F.col(type_col(name))
        present = t.isNotNull()
        out.append((name, "required", ~present))
        if name in STRING_FIELDS:
            is_str = t == "STRING"
            s = F.col(text_col(name))
            out.append((name, "type", present & ~is_str))
            if name in ENUMS:
                out.append((name, "enum", present & ~(is_str & s.isin(*ENUMS[name]))))
            if name in NON_EMPTY_FIELDS:
                out.append((name, "minLength", is_str & (F.length(s) < 1)))
            if name == "country":
                out.append((name, "pattern", is_str & ~s.rlike(COUNTRY_PATTERN)))
        else:
            num = _is_number(t)
            d = F.col(NUMBER_COL)
            # The remainder stays a double, so numbers beyond 64 bits count too.
            whole = (t == "BIGINT") | (
                num & (d % 1 == 0) & ~F.isnan(d) & (F.abs(d) != F.lit(float("inf")))
            )
            out.append((name, "type", present & ~whole))
            out.append((name, "minimum", num & (d < F.lit(float(AMOUNT_MINIMUM)))))
            out.append((name, "maximum", num & (d > F.lit(float(AMOUNT_MAXIMUM)))))
    return [(f, c, F.coalesce(x, F.lit(False))) for f, c, x in out]


def _sort_key(name: str, check: str) -> tuple:
    # Missing fields come first, in the contract's order; the rest follow by
    # field name, and within a field by CHECK_ORDER.
    if check == "required":
        return (0, REQUIRED_FIELDS.index(name), "", 0)
    return (1, 0, name, CHECK_ORDER.index(check))


def violations() -> Column:
    """Array of struct(field, check) of every violation, in reporting order,
    over the columns of :func:`field_columns`. Empty for a valid body.

    Nearly all bodies are valid, so the list is built only where a check fails.
    """
    checks = sorted(field_checks(), key=lambda x: _sort_key(x[0], x[1]))
    found = F.array_compact(
        F.array(
            *[
                F.when(bad, F.struct(F.lit(f).alias("field"), F.lit(c).alias("check")))
                for f, c, bad in checks
            ]
        )
    )
    any_bad = reduce(or_, [bad for _, _, bad in checks])
    return F.when(any_bad, found).otherwise(F.array().cast("array<struct<field:string,check:string>>"))


def first_violations_text(viol: Column, limit: int = 3) -> Column:
    """The first ``limit`` violations as 'field:check' joined by '; '."""
    return F.array_join(
        F.transform(F.slice(viol, 1, limit), lambda x: F.concat_ws(":", x["field"], x["check"])),
        "; ",
    )
