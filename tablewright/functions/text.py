"""Text helpers: whitespace, case, tokens, e-mail parts, JSON repair, number text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewright.functions.columns import col_of

NO_BREAK_SPACE = "\u00a0"


def clean_whitespace(c: Column | str, trim: bool = True) -> Column:
    """No-break spaces become plain spaces; then leading and trailing spaces go."""
    out = F.translate(col_of(c), NO_BREAK_SPACE, " ")
    return F.trim(out) if trim else out


def title_case(c: Column | str) -> Column:
    """Lower-case every letter, then upper-case the first of each space-separated word."""
    return F.initcap(col_of(c))


def space_tokens(c: Column | str) -> Column:
    """Distinct maximal runs of characters other than U+0020."""
    return F.array_distinct(F.filter(F.split(col_of(c), " "), lambda t: t != ""))


def token_overlap(a: Column | str, b: Column | str) -> tuple[Column, Column]:
    """(shared token count, sorted tokens found in exactly one of the two texts)."""
    ta, tb = space_tokens(a), space_tokens(b)
    shared = F.size(F.array_intersect(ta, tb))
    only = F.array_sort(F.array_union(F.array_except(ta, tb), F.array_except(tb, ta)))
    return shared, only


def first_group(c: Column | str, pattern: str) -> Column:
    """Group 1 of the first match of ``pattern``, or empty text when none."""
    return F.regexp_extract(col_of(c), pattern, 1)


# Patterns splitting addresses shaped first.last@org.tld; \w is [A-Za-z0-9_].
EMAIL_PART_PATTERNS = {
    "first_name": r"([A-Za-z0-9_]+)\.",
    "last_name": r"\.([A-Za-z0-9_]+)@",
    "dotted_name": r"([A-Za-z0-9_]+\.[A-Za-z0-9_]+)",
    "organisation": r"@([A-Za-z0-9_]+)",
    "domain": r"@(.+)$",
}


def email_parts(c: Column | str) -> dict[str, Column]:
    parts = {k: first_group(c, p) for k, p in EMAIL_PART_PATTERNS.items()}
    parts["full_name"] = F.concat(parts["first_name"], F.lit(" "), parts["last_name"])
    return parts


def fixed_point(c: Column | str, decimals: int = 2) -> Column:
    """Fixed-point text with exactly ``decimals`` places: no exponent, no grouping.

    The value is taken at its shortest decimal form and rounded half up;
    NULL stays NULL.
    """
    exact = col_of(c).cast("string").try_cast("decimal(38,10)")
    return F.round(exact, decimals).cast(T.DecimalType(38, decimals)).cast("string")


def _is_json_object(text: Column) -> Column:
    """Text that is exactly one JSON object; field names may repeat.

    The parser alone ignores what follows an object. As the only item of a
    list, an object with text after it breaks the list, unless that text
    closes the list itself; as the only field of an object it then breaks that.
    """
    items = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<map<string,string>>")
    field = F.from_json(F.concat(F.lit('{"x":'), text, F.lit("}")), "map<string,string>")
    alone = F.coalesce((F.size(items) == 1) & items[0].isNotNull(), F.lit(False))
    return text.rlike(r"^\s*\{") & alone & (~text.rlike(r"\}\s*\]") | F.coalesce(F.size(field) == 1, F.lit(False)))


def parse_json_repaired(c: Column | str, schema: T.StructType) -> Column:
    """Struct of ``value`` (parsed to ``schema``), ``repaired`` and ``parse_ok``.

    Text that parses as a JSON object is used as is. Otherwise everything
    after the last '}' is dropped and doubled quotes are collapsed, and the
    result is parsed again. Valid text is never altered, so empty strings
    inside good JSON survive. NULL text gives NULL fields, ``repaired``
    false and ``parse_ok`` NULL.
    """
    text = col_of(c)
    fixed = F.replace(F.regexp_replace(text, r"\}[^}]*$", "}"), F.lit('""'), F.lit('"'))
    ok_raw = _is_json_object(text)
    ok_fixed = _is_json_object(fixed)
    chosen = F.when(ok_raw, text).when(ok_fixed, fixed)
    return F.struct(
        F.from_json(chosen, schema).alias("value"),
        (text.isNotNull() & ~ok_raw).alias("repaired"),
        F.when(text.isNotNull(), ok_raw | ok_fixed).alias("parse_ok"),
    )
