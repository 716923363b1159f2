"""Find personal data: fixed formats, and candidates that boosted trees accept.

Generators with high recall propose spans, which may overlap: anything like a long
number and anything like a mail address, also when disguised. Gradient-boosted trees
score them by format and context. They learn from generated examples, and thresholds
calibrated on examples left out of training select what is redacted. Only SQL
functions and Spark's own trees are used, and the trees are applied as plain column expressions.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sftforge.llm.matching import let, matches, spans_text

LOCAL = "A-Za-z0-9._%+-"
EMAIL = rf"(?:\G|(?<![{LOCAL}]))[{LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
KINDS = ("email", "ip", "card", "phone")

NUMBER_LIKE = r"(?<![0-9A-Za-z])[+(]?[0-9](?:[ ()./-]{0,3}[0-9]){6,}+(?![0-9A-Za-z])"
MAIL_LIKE = (
    r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}+"
    r"(?: ?(?:@|\(at\)|\[at\]) ?[A-Za-z0-9-]{1,63}+(?:(?:\.| ?\(dot\) ?| ?\[dot\] ?| dot )[A-Za-z]{2,63}+)++"
    r"| at [A-Za-z0-9-]{1,63}+(?:(?: ?\(dot\) ?| ?\[dot\] ?| dot )[A-Za-z]{2,63}+)++)"
)
PHONE_CUE = r"(?i)(?<![a-z])(?:phone|tel|telephone|call|mobile|cell|fax|ring|text|reach|contact|telefon|teléfono)(?![a-z])[^0-9]*$"
CARD_CUE = r"(?i)(?<![a-z])(?:card|visa|amex|mastercard|credit|debit)(?![a-z])[^0-9]*$"
OTHER_CUE = r"(?i)(?<![a-z])(?:order|invoice|no|nr|isbn|build|version|page|pages|ticket|serial|id|sum|about|part)(?![a-z])[^0-9]*$"
DATE = r"^(?:(?:19|20)[0-9]{2}[-./ ][01]?[0-9][-./ ][0-3]?[0-9]|[0-3]?[0-9][-./ ][0-3]?[0-9][-./ ](?:19|20)[0-9]{2})(?![0-9])"
DOMAIN_END = r"(?i)[^a-z](?:com|org|net|edu|gov|info|[a-z]{2})$"

# Generated examples are made from formats (# is a digit, @ a letter, _ the separator), the separators that
# each takes, and what decides whether it is personal data.
ALWAYS, NEVER, CUED, CHECKED = "always", "never", "after a cue", "with a valid check digit"
SEPARATORS = [" ", "-", ".", "/"]
NUMBER_FORMATS = [
    (ALWAYS, SEPARATORS, ["###_###_####", "(###) ###_####", "(###)###_####", "1_###_###_####", "1 (###) ###_####", "###_###-####"]),
    (ALWAYS, SEPARATORS[:3], ["0##_####_####", "0###_###_####", "0####_######", "0##_#######", "0#_##_##_##_##", "0###_######", "(0##) ####_####", "(0####) ######", "0##_###_####"]),
    (ALWAYS, SEPARATORS[:3], ["00##_##_####_####", "00##_###_#######", "00##_#_##_##_##_##", "001_###_###_####", "00##_####_######", "00## (0)##_####_####"]),
    (CUED, [""], ["##########", "0##########", "0#########", "1##########", "#######", "########", "00##########"]),
    (CUED, SEPARATORS[:3], ["###_####", "####_####", "##_##_##_##", "###_###_###"]),
    (CHECKED, SEPARATORS[:3], ["3###_######_#####", "####_####_####_####", "4###_####_####_####", "####_######_#####", "####_####_####_####_###"]),
    (CHECKED, [""], ["3##############", "###############", "################", "#################"]),
    (NEVER, SEPARATORS, ["20##_0#_1#", "19##_1#_2#", "1#_0#_20##", "0#_1#_19##", "20##_0#_2# 1#", "2#_1#_20## 0#", "20##_1#_0# 2#.##"]),
    (NEVER, SEPARATORS[1:2], ["19##_20##", "20##_20##", "978_#_##_######_#", "978_#_###_#####_#", "979_##_####_###_#"]),
    (NEVER, SEPARATORS[::2], ["#_###_###", "##_###_###", "#_###_###_###", "##_###_###_###", "###_###_###_###"]),
    (NEVER, [".", "-"], ["#_##_####_##", "#_#_#####", "##_#_####_###", "##_######", "#_########"]),
    (NEVER, ["."], ["##_#_#####_####", "#_#_####_#####", "###_##_###_###", "##_###_##_###", "##_#_####_###"]),
    (NEVER, [""], ["############", "##############", "#############", "#####################", "####################"]),
    (NEVER, [" ", "/"], ["#_#_#_#_#_#_#", "##_##_##_##_##_##_##", "####_####_####_####_####_####"]),
]
MAIL_FORMATS = [
    (ALWAYS, [" (dot) ", "(dot)", " [dot] ", "[dot]", " dot ", "."], ["@@@@@ (at) @@@@@@_com", "@@_@@(at)@@@@@@@_org", "@@@@[at]@@@@@_net", "@@@@@@ [at] @@@@@_@@", "@@#(at)@@@@@@_edu", "@@@ @ @@@@@@@_com"]),
    (ALWAYS, [" (dot) ", "(dot)", " [dot] ", "[dot]", " dot "], ["@@@@ at @@@@@@@_com", "@@ at @@@@@_org", "@@@@@## at @@@@@@_net", "@@@ at @@@@_@@"]),
    (NEVER, [" dot "], ["@@@@ at @@@_@@@@@@@@@", "@@@@@@@ at @@@@_@@@", "@@@@ at @@@@@@_@@@@", "@@@@@ at @@@_@@@@@"]),
]
CONTEXTS = {
    "phone": ["call me on ", "phone: ", "Tel. ", "my mobile is ", "reach me at ", "fax ", "contact: ", "text "],
    "card": ["card number ", "visa ", "credit card: "],
    "other": ["order ", "invoice no. ", "ISBN ", "build ", "pages ", "ticket ", "serial ", "about "],
    "none": ["", "and then ", "the ", "in there, ", "with it ", "was. "],
}
# The contexts in which each sort of example stands.
PLACES = {ALWAYS: ["phone", "none"], NEVER: ["phone", "other", "none"], CUED: ["phone", "card", "other", "none"], CHECKED: ["card", "none"]}
FEATURES = 23


def luhn_sum(digits: Column) -> Column:
    """The weighted sum of a string of digits, which ends in 0 if the last is a valid check digit."""
    doubled = lambda d, i: F.when(i % 2 == 1, d * 2 - F.when(d > 4, 9).otherwise(0)).otherwise(d)
    values = F.transform(F.filter(F.split(F.reverse(digits), ""), lambda c: c != ""), lambda c, i: doubled(c.cast("int"), i))
    return F.aggregate(values, F.lit(0), lambda a, b: a + b)


def luhn(digits: Column) -> Column:
    """Whether a string of digits has a valid check digit."""
    return luhn_sum(digits) % 10 == 0


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]++", "")


def _count(text: Column, pattern: str) -> Column:
    return (F.length(text) - F.length(F.regexp_replace(text, pattern, ""))).cast("double")


def features(match: Column) -> list[Column]:
    """Format and context of a candidate, as numbers."""
    text, before, flag = match["text"], match["before"], lambda c: c.cast("double")
    sizes = F.transform(F.filter(F.split(text, "[^0-9]++"), lambda g: g != ""), lambda g: F.length(g).cast("double"))
    size = lambda value: F.coalesce(value, F.lit(0.0))
    return [
        _count(text, "[0-9]"),
        _count(text, "[A-Za-z]"),
        F.size(sizes).cast("double"),
        size(F.get(sizes, F.lit(0))),
        size(F.try_element_at(sizes, F.lit(-1))),
        size(F.try_element_at(sizes, F.lit(-2))),
        size(F.array_max(sizes)),
        size(F.array_min(sizes)),
        flag(text.startswith("(") | text.startswith("+")),
        flag(text.rlike("^[(]?0")),
        flag(text.startswith("00")),
        flag(text.rlike("^[(]?1[^0-9]")),
        flag(luhn(_digits(text))),
        flag(text.rlike(DATE)),
        _count(text, "[.]"),
        _count(text, "[/]"),
        flag(text.rlike("@|[(\\[]at[)\\]]")),
        flag(text.rlike("[(\\[]dot[)\\]]")),
        flag(text.rlike(DOMAIN_END)),
        flag(before.rlike(PHONE_CUE)),
        flag(before.rlike(CARD_CUE)),
        flag(before.rlike(OTHER_CUE)),
        F.length(F.regexp_extract(text, "[A-Za-z]*$", 0)).cast("double"),
    ]


@dataclass(frozen=True)
class Trees:
    """Boosted trees as nested tuples ``(feature, threshold, left, right)``, with weights and a calibrated threshold for each kind."""

    trees: list
    weights: list[float]
    thresholds: dict[str, float]

    def margin(self, x: Column) -> Column:
        """The score of a struct of features ``f0``, ``f1`` and so on."""

        def walk(node: tuple | float) -> Column:
            if isinstance(node, float):
                return F.lit(node)
            feature, threshold, left, right = node
            return F.when(x[f"f{feature}"] <= threshold, walk(left)).otherwise(walk(right))

        return sum((walk(t) * w for t, w in zip(self.trees, self.weights)), F.lit(0.0))


def _parse(lines: Iterator[str]) -> tuple | float:
    """A tree from its printed form, which lists both branches of each condition in order."""
    words = next(lines).replace("(", " ").replace(")", " ").split()
    if words[0] == "Predict:":
        return float(words[1])
    left = _parse(lines)
    next(lines)
    return int(words[2]), float(words[4]), left, _parse(lines)


def _feature_struct(match: Column) -> Column:
    return F.struct(*[f.alias(f"f{i}") for i, f in enumerate(features(match))])


def added_kind(text: Column) -> Column:
    """What a candidate is if it is accepted; only phone numbers with an international prefix have over 14 digits."""
    return F.when(text.rlike("[A-Za-z]"), "email").when((F.length(_digits(text)) >= 15) & ~text.startswith("00"), "card").otherwise("phone")


def generated_examples(spark: SparkSession, copies: int = 40) -> DataFrame:
    """Candidates made from the formats with random digits, letters and contexts, with their ``form`` and ``label``."""
    forms = [(form, form.replace("_", mark), truth) for truth, marks, group in [*NUMBER_FORMATS, *MAIL_FORMATS] for form in group for mark in marks]
    rows = spark.range(copies).withColumn("e", F.explode(F.array(*[F.struct(F.lit(a).alias("form"), F.lit(b).alias("shape"), F.lit(c).alias("truth")) for a, b, c in forms])))
    draw = lambda i, n: F.pmod(F.xxhash64("id", "e", i), F.lit(n)).cast("int")
    fill = lambda c, i: F.when(c == "#", draw(i, 10).cast("string")).when(c == "@", F.char(draw(i, 26) + 97)).otherwise(c)
    places = {truth: F.array(*[F.lit(c) for p in found for c in CONTEXTS[p]]) for truth, found in PLACES.items()}
    before = F.coalesce(*[F.when(F.col("e.truth") == truth, F.get(found, draw(F.lit(-1), sum(len(CONTEXTS[p]) for p in PLACES[truth])))) for truth, found in places.items()])
    rows = rows.select("id", "e.form", "e.truth", F.array_join(F.transform(F.split("e.shape", ""), fill), "").alias("text"), before.alias("before"))
    # Every other card number gets the right check digit.
    first = F.expr("left(text, length(text) - 1)")
    checked = F.concat(first, ((10 - luhn_sum(F.concat(_digits(first), F.lit("0"))) % 10) % 10).cast("string"))
    rows = rows.withColumn("text", F.when((F.col("truth") == CHECKED) & (F.col("id") % 2 == 0), checked).otherwise(F.col("text")))
    truth = {ALWAYS: F.lit(True), NEVER: F.lit(False), CUED: F.col("before").isin(CONTEXTS["phone"]), CHECKED: luhn(_digits(F.col("text")))}
    return rows.select("id", "form", "text", "before", F.coalesce(*[F.when(F.col("truth") == t, y) for t, y in truth.items()]).cast("double").alias("label"))


@cache
def train_trees(spark: SparkSession, precision: float = 0.98) -> Trees:
    """Fit the trees on generated examples and calibrate a threshold for each kind.

    A quarter of the formats is left out of training. A kind's threshold is the lowest score
    down to which the share ``precision`` of the candidates in those formats is personal data.
    The trees depend on nothing else, so one process trains them once.
    """
    names = [f"f{i}" for i in range(FEATURES)]
    rows = generated_examples(spark).select("label", added_kind(F.col("text")).alias("kind"), (F.pmod(F.xxhash64("form"), F.lit(4)) == 0).alias("left_out"), _feature_struct(F.struct("text", "before")).alias("x"))
    data = VectorAssembler(inputCols=names, outputCol="features").transform(rows.select("label", "kind", "left_out", "x.*").coalesce(1)).cache()
    model = GBTClassifier(maxIter=20, maxDepth=5, stepSize=0.3, seed=7).fit(data.filter("NOT left_out"))
    texts = [t.toDebugString.splitlines()[1:] for t in model.trees]
    found = Trees([_parse(iter(t)) for t in texts], list(model.treeWeights), {})
    rest = data.filter("left_out").select("kind", "label", found.margin(F.struct(*names)).alias("margin"))
    levels = rest.groupBy("kind", "margin").agg(F.count("*").alias("n"), F.sum("label").alias("good")).orderBy(F.desc("margin")).collect()
    data.unpersist()
    thresholds, seen = dict.fromkeys(("email", "card", "phone"), float("inf")), {}
    for kind, margin, n, good in levels:
        n, good = seen[kind] = seen.get(kind, (0, 0))[0] + n, seen.get(kind, (0, 0))[1] + good
        if good >= precision * n:
            thresholds[kind] = margin
    return Trees(found.trees, found.weights, thresholds)


def _spans(found: Column, kind: Column) -> Column:
    return F.transform(found, lambda m: F.struct(kind(m).alias("kind"), m["start"].alias("start"), m["end"].alias("end")))


def find_personal_data(docs: DataFrame, trees: Trees, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per input row: ``n_email``, ``n_ip``, ``n_card``, ``n_phone``, ``base_sha256`` and ``spans``.

    The counts and ``base_sha256`` cover the fixed formats. ``spans`` adds the accepted candidates that overlap none of
    those; of two that overlap, the mail address wins. Spans are ``kind:start:end`` in code points,
    by kind and start. A null or empty text has none.
    """
    body = F.coalesce(F.col("text"), F.lit(""))
    digit = body.rlike("[0-9]")
    octets = lambda m: F.forall(F.split(m["text"], r"\."), lambda p: p.cast("double") <= 255)
    card = lambda m: let(_digits(m["text"]), lambda d: F.length(d).between(16, 19) & luhn(d))
    base = {
        "email": matches(body, EMAIL, body.contains("@")),
        "ip": F.filter(matches(body, IP, body.rlike(r"[0-9]\.[0-9]")), octets),
        "card": F.filter(matches(body, CARD, digit), card),
        "phone": F.filter(matches(body, PHONE, body.contains("+")), lambda m: F.length(_digits(m["text"])).between(8, 15)),
    }
    least = lambda m: F.coalesce(*[F.when(added_kind(m["text"]) == k, F.lit(t)) for k, t in trees.thresholds.items()])
    accepted = lambda m: let(_feature_struct(m), lambda x: trees.margin(x)) >= least(m)
    mails = F.filter(matches(body, MAIL_LIKE, body.rlike(r"@|[(\[](?:at|dot)[)\]]| dot ")), accepted)
    numbers = F.filter(matches(body, NUMBER_LIKE, digit), accepted)
    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    found = rows.select(
        "key",
        *[_spans(m, lambda _, k=k: F.lit(k)).alias(k) for k, m in base.items()],
        _spans(mails, lambda _: F.lit("email")).alias("mails"),
        _spans(numbers, lambda m: added_kind(m["text"])).alias("numbers"),
    )
    free = lambda spans, taken: F.filter(spans, lambda s: ~F.exists(taken, lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"])))
    found = found.withColumn("base", F.concat(*KINDS)).withColumn("mails", free("mails", "base"))
    found = found.withColumn("numbers", free("numbers", F.concat("base", "mails"))).withColumn("added", F.concat("mails", "numbers"))
    added = lambda kind: F.filter("added", lambda s: s["kind"] == kind)
    every = F.concat(*[F.array_sort(F.concat(k, added(k))) for k in KINDS])
    return found.select(
        F.col("key").alias(key), *[F.size(k).cast("long").alias(f"n_{k}") for k in KINDS],
        F.sha2(spans_text(F.col("base")).cast("binary"), 256).alias("base_sha256"), spans_text(every).alias("spans"), F.size("added").cast("long").alias("n_added"),
    )
