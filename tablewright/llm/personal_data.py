"""Find personal data in whole texts: exact forms, and other spellings judged by boosted trees.

Exact forms are e-mail addresses, IPv4 addresses, card numbers that pass the
Luhn check, and international phone numbers. Besides these, generators with a
high recall propose spans that may be personal data written differently, such
as ``name [at] example dot com`` or a phone number without its ``+``. Boosted
trees judge each proposal by its format and by the words before it. The score
from which on a proposal counts is calibrated on examples the trees have not
seen, so that at least ``PRECISION`` of what is added is personal data.

The trees learn from made-up examples and become one column expression.
Everything is DataFrame functions; texts are scanned once and never shuffled.

Odd input: NULL and empty texts hold nothing. Repeated rows are each searched.
Other columns pass unchanged; columns named like the new ones are replaced.
"""

from __future__ import annotations

import functools
import operator
from collections.abc import Callable

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
PRECISION = 0.98
EXAMPLES = 8000
LOT = 64

#: The exact forms. Possessive loops and the condition on what precedes a match only save time on long runs.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"(?=[0-9][ -]?[0-9])[0-9]++(?:[ -][0-9]++)*+"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"

#: Wider forms: addresses with spelt-out signs, and any number of seven digits or more in groups.
SPELT_EMAIL = r"(?i)(?<![a-z0-9._%+-])[a-z0-9._%+-]{1,64}+ ?(?:@|[\[(]at[\])]| at ) ?[a-z0-9-]{1,63}+(?: ?(?:[\[(]dot[\])]| dot ) ?[a-z0-9-]{1,63}+|\.[a-z0-9-]{1,63}+)++"
NUMBER = r"(?<![A-Za-z0-9.,+$€£-])\(?[0-9](?:[ ().-]{0,2}[0-9]){6,24}+(?![A-Za-z0-9%])"

HINTS = r"(?i)\b(?:tel|phone|mobile|call|fax|whatsapp|mail|e-mail|contact|card|visa|mastercard|iban|account|telefon|handy|anrufen|téléphone|appeler|teléfono|llamar|tarjeta|carte|karte)\b"
FEATURES = ("digits", "letters", "dots", "dashes", "spaces", "brackets", "groups", "first", "last", "longest", "at", "valid", "hint")


def running_sums(numbers: Column) -> Column:
    """Sums of the first items of an array. Adding the item 1, 2, 4, ... places before takes as many passes as the length has bits."""
    steps = F.transform(F.sequence(F.lit(0), F.floor(F.log2(F.size(numbers) + 1)).cast("int")), lambda k: F.pow(F.lit(2), k).cast("int"))
    return F.aggregate(steps, numbers, lambda sums, step: F.transform(sums, lambda x, k: x + F.coalesce(F.get(sums, k - step), F.lit(0))))


def find_spans(text: Column, pattern: str) -> Column:
    """(start, end, text, before) of all matches, in code points: lengths of the matches and of what lies between them add up.

    ``before`` is what comes before a match, back to the end of the second match before it.
    """
    gaps, matches = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pairs = F.zip_with(F.slice(gaps, F.lit(1), F.size(matches)), matches, lambda g, m: F.struct(g.alias("gap"), m.alias("match")))
    last = F.concat(F.array(F.lit(None).cast("struct<gap:string,match:string>")), pairs)
    before = F.zip_with(pairs, last, lambda x, y: F.concat(F.coalesce(y["gap"], F.lit("")), F.coalesce(y["match"], F.lit("")), x["gap"]))
    ends = running_sums(F.transform(pairs, lambda x: F.length(x["gap"]) + F.length(x["match"])))
    found = F.arrays_zip(matches.alias("text"), ends.alias("end"), F.slice(before, F.lit(1), F.size(matches)).alias("before"))
    return F.transform(found, lambda x: F.struct((x["end"] - F.length(x["text"])).alias("start"), x["end"].alias("end"), x["text"].alias("text"), x["before"].alias("before")))


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def luhn(text: Column) -> Column:
    """Whether the digits of a text pass the Luhn check."""
    digits = F.split(F.reverse(_digits(text)), "")
    value = lambda d, k: F.when(k % 2 == 0, d).otherwise(d * 2 - F.when(d > 4, 9).otherwise(0))
    return F.aggregate(F.transform(digits, lambda d, k: value(F.ascii(d) - 48, k)), F.lit(0), lambda a, b: a + b) % 10 == 0


def _is_ip(text: Column) -> Column:
    number = lambda part: F.regexp_replace(part, "^0+(?=[0-9])", "")
    return F.forall(F.split(text, r"\."), lambda p: (F.length(number(p)) < 3) | ((F.length(number(p)) == 3) & (number(p) <= "255")))


def exact_spans(text: Column) -> dict[str, Column]:
    """The exact forms of each kind; matches that fail their check are dropped."""
    count = lambda x: F.length(_digits(x["text"]))
    none = F.expr("cast(array() as array<struct<start:int,end:int,text:string,before:string>>)")
    digits = text.rlike("[0-9][0-9. -]{6}")
    return {
        "email": F.when(F.contains(text, F.lit("@")), find_spans(text, EMAIL)).otherwise(none),
        "ip": F.when(digits, F.filter(find_spans(text, IP), lambda x: _is_ip(x["text"]))).otherwise(none),
        "card": F.when(digits, F.filter(find_spans(text, CARD), lambda x: count(x).between(16, 19) & luhn(x["text"]))).otherwise(none),
        "phone": F.when(F.contains(text, F.lit("+")), F.filter(find_spans(text, PHONE), lambda x: count(x).between(8, 15))).otherwise(none),
    }


def _features(text: Column, before: Column) -> Column:
    """What the trees see of a proposal; in the order of ``FEATURES``."""
    groups = F.filter(F.split(text, "[^0-9]+"), lambda g: g != "")
    sizes = F.transform(groups, F.length)
    values = [
        F.length(_digits(text)),
        F.regexp_count(text, F.lit("[A-Za-z]")),
        F.regexp_count(text, F.lit(r"\.")),
        F.regexp_count(text, F.lit("-")),
        F.regexp_count(text, F.lit(" ")),
        F.regexp_count(text, F.lit(r"[()\[\]]")),
        F.size(groups),
        F.coalesce(F.get(sizes, F.lit(0)), F.lit(0)),
        F.coalesce(F.get(sizes, F.size(sizes) - 1), F.lit(0)),
        F.coalesce(F.array_max(sizes), F.lit(0)),
        F.regexp_count(text, F.lit(r"(?i)@|[\[(]at[\])]|[\[(]dot[\])]| dot ")),
        F.when(luhn(text), 1).otherwise(0),
        F.regexp_count(before, F.lit(HINTS)),
    ]
    return F.array(*[v.cast("double") for v in values])


def _examples(spark: SparkSession, count: int) -> DataFrame:
    """Made-up spellings of personal data (label 1) and of other numbers and phrases (label 0)."""
    number = lambda n, salt: F.lpad(F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(10**n)).cast("string"), n, "0")
    word = lambda salt: F.translate(F.substring(F.md5(F.concat(F.col("id").cast("string"), F.lit(salt))), 1, 6), "0123456789", "ghijklmnop")
    body = number(15, "c")
    card = functools.reduce(lambda c, k: F.when(luhn(F.concat(body, F.lit(str(k)))), F.concat(body, F.lit(str(k)))).otherwise(c), range(10), body)
    four = lambda k: F.substring(card, 4 * k + 1, 4)
    personal = [
        F.concat(F.lit("("), number(3, "a"), F.lit(") "), number(3, "b"), F.lit("-"), number(4, "d")),
        F.concat(number(3, "a"), F.lit("-"), number(3, "b"), F.lit("-"), number(4, "d")),
        F.concat(F.lit("1 ("), number(3, "a"), F.lit(") "), number(3, "b"), F.lit("-"), number(4, "d")),
        F.concat(F.lit("0"), number(3, "a"), F.lit(" "), number(7, "b")),
        F.concat_ws(".", *map(four, range(4))),
        F.concat(word("a"), F.lit(" [at] "), word("b"), F.lit(" [dot] com")),
        F.concat(word("a"), F.lit(" at "), word("b"), F.lit(" dot org")),
        F.concat(word("a"), F.lit("(at)"), word("b"), F.lit(".net")),
    ]
    other = [
        F.concat(F.lit("20"), number(2, "a"), F.lit("-0"), number(1, "b"), F.lit("-1"), number(1, "d")),
        F.concat(F.lit("1"), number(1, "b"), F.lit(".0"), number(1, "d"), F.lit(".20"), number(2, "a")),
        F.concat(body, F.pmod(F.substring(card, 16, 1).cast("int") + 1 + F.pmod("id", F.lit(7)), F.lit(10)).cast("string")),
        F.concat_ws("-", four(0), four(1), four(3), four(2)),
        number(8, "a"),
        number(12, "a"),
        F.concat(number(1, "a"), F.lit("."), number(9, "b")),
        F.concat(F.lit("978-"), number(1, "a"), F.lit("-"), number(4, "b"), F.lit("-"), number(4, "d"), F.lit("-"), number(1, "e")),
        F.concat(word("a"), F.lit(" at "), word("b"), F.lit("."), word("c")),
        F.concat(number(4, "a"), F.lit(" "), number(4, "b"), F.lit(" "), number(2, "d")),
        F.concat_ws(".", number(1, "a"), number(2, "b"), number(3, "c"), number(4, "d")),
        F.concat_ws(" ", *[number(2, str(k)) for k in range(7)]),
    ]
    forms = [F.struct(text.alias("text"), F.lit(label).alias("label")) for label, group in ((1.0, personal), (0.0, other)) for text in group]
    hints = F.array(*map(F.lit, ("", "", "phone: ", "call ", "mail ", "card ")))
    hint = F.when(F.col("form.label") == 1, F.get(hints, F.pmod(F.xxhash64("id"), F.lit(6)).cast("int"))).otherwise("")
    rows = spark.range(count, numPartitions=1).select("id", F.get(F.array(*forms), F.pmod("id", F.lit(len(forms))).cast("int")).alias("form"))
    return rows.select("id", F.col("form.label").alias("label"), _features(F.col("form.text"), hint).alias("values"))


def _tree(node, values: Column) -> Column:
    if node.numDescendants() == 0:
        return F.lit(float(node.prediction()))
    split = node.split()
    return F.when(F.get(values, F.lit(split.featureIndex())) <= split.threshold(), _tree(node.leftChild(), values)).otherwise(_tree(node.rightChild(), values))


def train(spark: SparkSession, examples: int = EXAMPLES, precision: float = PRECISION) -> Callable[[Column], Column]:
    """Fit the trees; the result tells from a column of features whether a proposal is personal data."""
    rows = _examples(spark, examples).withColumn("features", array_to_vector("values")).cache()
    unseen = F.pmod(F.xxhash64("id", F.lit("part")), F.lit(4)) == 0
    model = GBTClassifier(maxDepth=4, maxIter=15, stepSize=0.3, seed=3).fit(rows.where(~unseen))
    roots = [(w, t._java_obj.rootNode()) for w, t in zip(model.treeWeights, model.trees)]
    score = lambda values: functools.reduce(operator.add, [_tree(root, values) * weight for weight, root in roots])
    judged = sorted(((r["score"], r["label"]) for r in rows.where(unseen).select(score(F.col("values")).alias("score"), "label").collect()), reverse=True)
    rows.unpersist()
    right, limit = 0.0, float("inf")
    for k, (value, label) in enumerate(judged, 1):
        right += label
        if right >= precision * k and (k == len(judged) or judged[k][0] < value):
            limit = value
    return lambda values: score(values) >= limit


def _proposals(text: Column) -> Column:
    hints = lambda x: F.substring(x["before"], -20, 20)
    none = F.expr("cast(array() as array<struct<start:int,end:int,text:string,before:string>>)")
    spelt = text.rlike(r"(?i)@|[\[(]at[\])]| at [a-z0-9-]+(?:\.[a-z]| dot |[\[( ]dot[\]) ])")
    found = F.concat(
        F.when(spelt, find_spans(text, SPELT_EMAIL)).otherwise(none),
        F.when(text.rlike("[0-9][0-9(). -]{5,}[0-9]"), find_spans(text, NUMBER)).otherwise(none),
    )
    return F.transform(found, lambda x: F.struct(x["start"].alias("start"), x["end"].alias("end"), x["text"].alias("text"), _features(x["text"], hints(x)).alias("values")))


def _kind(span: Column) -> Column:
    digits = F.get(span["values"], F.lit(0))
    return F.when(F.get(span["values"], F.lit(10)) > 0, 0).when(F.get(span["values"], F.lit(1)) > 0, 0).when(digits >= 13, 2).otherwise(3)


def find_personal_data(documents: DataFrame, text_column: str = "text", personal: Callable[[Column], Column] | None = None) -> DataFrame:
    """Add ``exact`` and ``added``: arrays of (kind, start, end), kind being a place in ``KINDS``, sorted."""
    personal = personal or train(documents.sparkSession)
    text = F.coalesce(F.col(text_column), F.lit(""))
    span = lambda kind: lambda x: F.struct(F.lit(kind).alias("kind") if isinstance(kind, int) else kind(x).alias("kind"), x["start"].alias("start"), x["end"].alias("end"))
    exact = F.concat(*[F.transform(found, span(k)) for k, found in enumerate(exact_spans(text).values())])
    likely = F.filter(_proposals(text), lambda x: personal(x["values"]))
    found = documents.drop("exact", "added").withColumns({"exact": F.array_sort(exact), "added": F.transform(likely, span(_kind))})
    apart = lambda x: ~F.exists("exact", lambda y: (x["start"] < y["end"]) & (y["start"] < x["end"]))
    return found.withColumn("added", F.array_sort(F.filter("added", apart)))


def written(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", F.get(kinds, x["kind"]), x["start"], x["end"])), ",")


def redact(documents: DataFrame, text_column: str = "text", personal: Callable[[Column], Column] | None = None) -> DataFrame:
    """Replace each span by its kind in brackets; all other text and columns stay."""
    found = find_personal_data(documents, text_column, personal)
    kinds = F.array(*[F.lit(f"[{k}]") for k in KINDS])
    # columns of their own, as what a lambda refers to is otherwise worked out for each item
    ordered = F.array_sort(F.transform(F.concat("exact", "added"), lambda x: F.struct(x["start"].alias("start"), x["end"].alias("end"), x["kind"].alias("kind"))))
    text = F.col(text_column)

    # Spans are replaced some at a time, each lot in its own part of the text, so that no long text is copied for each span.
    order, lots, reached = map(F.col, ("spans in order", "lots of spans", "ends of lots"))
    in_lots = F.transform(F.sequence(F.lit(0), F.floor((F.size(order) - 1) / LOT).cast("int")), lambda k: F.slice(order, k * LOT + 1, F.lit(LOT)))
    last_end = lambda lot: F.array_max(F.transform(lot, lambda x: x["end"]))
    ends_of_lots = F.aggregate(lots, F.array(F.lit(0)), lambda ends, lot: F.concat(ends, F.array(F.greatest(F.element_at(ends, -1), last_end(lot)))))

    def replaced(part: Column, first: Column, lot: Column) -> Column:
        def add(state: Column, x: Column) -> Column:
            between = F.substring(part, state["at"] - first + 1, F.greatest(x["start"] - state["at"], F.lit(0)))
            after = F.struct(x["end"].alias("at"), F.concat(state["text"], between, F.get(kinds, x["kind"])).alias("text"))
            return F.when(x["end"] <= state["at"], state).otherwise(after)

        return F.aggregate(lot, F.struct(first.alias("at"), F.lit("").alias("text")), add, lambda state: state["text"])

    parts = F.transform(
        F.zip_with(lots, F.slice(reached, F.lit(1), F.size(lots)), lambda lot, first: F.struct(lot.alias("lot"), first.alias("first"))),
        lambda x: F.struct(x["lot"].alias("lot"), x["first"].alias("first"), F.substring(text, x["first"] + 1, F.greatest(last_end(x["lot"]) - x["first"], F.lit(0))).alias("part")),
    )
    rest = F.substring(text, F.element_at(reached, -1) + 1, F.length(text))
    clean = F.concat(F.array_join(F.transform(parts, lambda x: replaced(x["part"], x["first"], x["lot"])), ""), rest)
    split = found.withColumn("spans in order", ordered).withColumn("lots of spans", in_lots).withColumn("ends of lots", ends_of_lots)
    return split.withColumn(text_column, F.when(F.size(order) > 0, clean).otherwise(text)).select(documents.columns)
