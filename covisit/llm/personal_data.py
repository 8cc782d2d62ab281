"""Personal data in texts: wide generators propose spans, boosted trees select among them.

Four kinds of spans are certain by their format: e-mail and IP addresses, card numbers with
a valid check digit, and phone numbers with a country code. Wider patterns also propose
number runs and address-like words. Gradient-boosted trees, one model for phone numbers and one for
addresses, choose among these. They learn from the certain spans rewritten as people write them
elsewhere (without a country code, or with 'at' and 'dot' in brackets) against numbers that are known
to be something else: cards, IP addresses, dates and amounts. A proposal needs a score above its
kind's threshold, which is calibrated on examples kept aside. Certain spans always stay.

Everything is a column expression: texts are never exploded, and no Python runs on them.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from covisit.llm.storage import read_corpus, stored

KINDS = ("email", "ip", "card", "phone")
# Possessive repeats find the same spans as greedy ones here, without Java's deep recursion on long
# runs; a match begins where a run of its characters does, or right behind the match before.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9]++(?:[\x20-][0-9]++)*+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# High-recall proposals and the kind that they would have. A dot or space that ends a sentence ends them too.
PROPOSALS = {
    "email": (r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]{1,64}+\x20?(?:@|(?i:[\[({]\x20?at\x20?[\])}]))\x20?"
              r"[A-Za-z0-9-]{1,63}+(?:(?:\.|\x20\.\x20|(?i:\x20?[\[({]\x20?dot\x20?[\])}]\x20?))[A-Za-z0-9-]{1,63}+){0,4}+"),
    "phone": (r"(?<![0-9A-Za-z])(?<![0-9][.,])(?:\([0-9]{1,6}\)|[0-9])"
              r"(?:(?:\x20-\x20|[\x20.-])?(?:\([0-9]{1,6}\)|[0-9])){4,22}(?!,?[0-9A-Za-z])"),
}
# Share of the examples above the threshold that must be right among those kept aside.
MIN_PRECISION = 0.99

_MARK, _OTHER = "￿", "￾"
_SPAN = "array<struct<start:int,stop:int,found:string>>"
_COUNTRY_CODE = (r"^\+(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[0-9]{3})[\x20.-]*(?:\(0\))?[\x20.-]*")
_CONTEXT = r"(?i)(?:tel|phone|fon|fone|mobile|mobil|cell|call|fax|whatsapp|mail|contact|kontakt)[^a-z0-9]{0,4}$"


def find_spans(text: Column, pattern: str, needs: str) -> Column:
    """All matches as (start, stop, found), in characters from 0; ``needs`` is a cheap test first."""
    plain = F.when(F.contains(text, F.lit(_MARK)), F.translate(text, _MARK, _OTHER)).otherwise(text)
    parts = F.split(F.regexp_replace(plain, pattern, f"{_MARK}$0{_MARK}"), _MARK)

    def step(state: Column, part: Column) -> Column:
        stop = state["at"] + F.char_length(part)
        span = F.struct(state["at"].alias("start"), stop.alias("stop"), part.alias("found"))
        return F.struct(stop.alias("at"), (~state["inside"]).alias("inside"),
                        F.when(state["inside"], F.concat(state["spans"], F.array(span)))
                        .otherwise(state["spans"]).alias("spans"))

    none = F.array().cast(_SPAN)
    start = F.struct(F.lit(0).alias("at"), F.lit(False).alias("inside"), none.alias("spans"))
    return F.when(text.rlike(needs), F.aggregate(parts, start, step, lambda s: s["spans"])).otherwise(none)


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    return F.call_function("luhn_check", digits)


def certain_spans(text: Column) -> dict[str, Column]:
    """Validated spans by kind; a match that fails its check is dropped as a whole."""
    part_fits = lambda p: ((F.char_length(F.ltrim(p, F.lit("0"))) <= 3)
                           & (F.coalesce(F.right(p, F.lit(3)).try_cast("int"), F.lit(0)) <= 255))
    size = lambda s: F.char_length(_digits(s["found"]))
    checks = {
        "email": lambda s: F.lit(True),
        "ip": lambda s: F.forall(F.split(s["found"], r"\."), part_fits),
        "card": lambda s: size(s).between(13, 19) & _luhn(_digits(s["found"])),
        "phone": lambda s: size(s).between(9, 15),
    }
    needs = {"email": "@", "ip": r"[0-9]\.[0-9]", "card": r"[0-9][0-9\x20-]{11}", "phone": r"\+[0-9]"}
    return {k: F.filter(find_spans(text, PATTERNS[k], needs[k]), checks[k]) for k in KINDS}


def _format_features(found: Column, before: Column) -> Column:
    """Format of a proposal, and whether the text ``before`` it announces one."""
    count = lambda chars: F.char_length(F.regexp_replace(found, f"[^{chars}]", ""))
    groups = F.filter(F.split(found, "[^0-9]+"), lambda g: g != "")
    return F.array(*[F.coalesce(c.cast("double"), F.lit(0.0)) for c in (
        F.char_length(found), count("0-9"), F.size(groups), F.array_max(F.transform(groups, F.char_length)),
        F.char_length(F.try_element_at(groups, F.lit(1))), F.char_length(F.try_element_at(groups, F.lit(-1))),
        count("()"), count("."), count("\\-"), count("\\x20"), count("A-Za-z"),
        found.rlike(r"^\(?0[1-9]").cast("int"), _luhn(_digits(found)).cast("int"), before.rlike(_CONTEXT).cast("int"),
        found.rlike(r"(?i)(?:\.|dot\x20?[\])}])\x20?[a-z]{2,12}$").cast("int"),
        found.rlike(r"^(?:(?:19|20)[0-9]{2}[.\x20-][01]?[0-9][.\x20-][0-3]?[0-9]|"
                    r"[0-3]?[0-9][.\x20-][0-3]?[0-9][.\x20-](?:19|20)[0-9]{2})(?![0-9])").cast("int"))])


def with_spans(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``_certain`` (a list of spans per kind) and ``_proposed`` spans with their features."""
    body = F.coalesce(F.col(text), F.lit(""))
    certain = certain_spans(body)
    out = docs.withColumn("_certain", F.struct(*[certain[k].alias(k) for k in KINDS]))
    needs = {"email": r"@|(?i:[\[({]\x20?at\x20?[\])}])", "phone": r"[0-9][\x20().0-9-]{4}"}
    before = lambda s: F.substr(body, F.greatest(s["start"] - 15, F.lit(0)) + 1, F.least(s["start"], F.lit(16)))

    def proposals(kind: str) -> Column:
        return F.transform(find_spans(body, PROPOSALS[kind], needs[kind]), lambda s: F.struct(
            F.lit(kind).alias("kind"), s["start"].alias("start"), s["stop"].alias("stop"),
            _format_features(s["found"], before(s)).alias("features")))

    return out.withColumn("_proposed", F.concat(*map(proposals, PROPOSALS)))


def _overlaps(spans: Column, proposal: Column) -> Column:
    return F.exists(spans, lambda s: (s["start"] < proposal["stop"]) & (proposal["start"] < s["stop"]))


@dataclass
class SpanSelector:
    """Boosted trees of one kind as plain data: (weight, tree), a tree being a leaf value or (feature, at most, yes, no)."""

    trees: list[tuple[float, tuple | float]]
    threshold: float

    def score(self, features: Column) -> Column:
        def value(tree):
            if isinstance(tree, float):
                return F.lit(tree)
            feature, most, yes, no = tree
            return F.when(features[feature] <= most, value(yes)).otherwise(value(no))

        return sum((F.lit(weight) * value(tree) for weight, tree in self.trees), F.lit(0.0))


def _tree(node) -> tuple | float:
    if node.subtreeDepth() == 0:
        return float(node.prediction())
    split = node.split()
    return (split.featureIndex(), float(split.threshold()), _tree(node.leftChild()), _tree(node.rightChild()))


def _other_phone_forms(found: Column) -> list[Column]:
    """A phone number with a country code as it is written inside its country."""
    national = F.regexp_replace(found, _COUNTRY_CODE, "")
    digits = _digits(national)
    grouped = F.trim(F.regexp_replace(national, "[^0-9]+", " "))
    area_first = F.concat(F.lit("0"), F.substr(digits, F.lit(1), F.lit(3)), F.lit(" "), F.substr(digits, F.lit(4)))
    return [national, grouped, F.translate(grouped, " ", "-"), F.translate(grouped, " ", "."), digits,
            F.concat(F.lit("0"), grouped), F.concat(F.lit("0"), F.translate(grouped, " ", "-")),
            F.concat(F.lit("0"), digits), area_first, F.translate(area_first, " ", "-"),
            F.regexp_replace(F.concat(F.lit("0"), digits), "([0-9]{2})(?=[0-9])", "$1 "),
            F.regexp_replace(digits, "^([0-9]{3})([0-9]{3})([0-9]+)$", "($1) $2-$3")]


def _other_address_forms(found: Column) -> list[Column]:
    """An e-mail address as it is written to hide it from programs."""
    name, host = F.substring_index(found, "@", 1), F.substring_index(found, "@", -1)
    form = lambda at, dot: F.concat(name, F.lit(at), F.replace(host, F.lit("."), F.lit(dot)))
    return [form(" [at] ", " [dot] "), form("[at]", "[dot]"), form(" (at) ", " (dot) "), form("(at)", "."),
            form(" [at] ", "."), form(" @ ", "."), form(" @ ", " . ")]


def _dates_and_amounts(found: Column) -> tuple[list[Column], list[Column]]:
    """Dates and amounts that differ from span to span."""
    seed = F.pmod(F.xxhash64(found), F.lit(9 * 10**14))
    day = F.date_add(F.lit("1950-01-01").cast("date"), F.pmod(seed, F.lit(36_500)).cast("int"))
    year = F.year(day)
    amount = F.substr((seed + 10**14).cast("string"), F.lit(1), (F.pmod(seed, F.lit(7)) + 6).cast("int"))
    thousands = lambda mark: F.regexp_replace(amount, "(?<=[0-9])(?=(?:[0-9]{3})+$)", mark)
    dates = [F.date_format(day, f) for f in ("yyyy-MM-dd", "dd.MM.yyyy", "dd-MM-yyyy", "yyyy.MM.dd", "yyyy-MM-dd 10")]
    dates += [F.concat(year, F.lit(mark), year + 5) for mark in ("-", " - ", " ")]
    return dates, [amount, thousands("."), thousands(" "), F.concat(amount, F.lit(".50")), F.concat(F.lit("0."), amount),
                   F.concat(F.substr(amount, F.lit(1), F.lit(4)), F.lit(" - "), F.substr(amount, F.lit(2), F.lit(4)))]


def _examples(spans: DataFrame) -> DataFrame:
    """Labelled examples (kind, label, features) made of certain spans (kind, found)."""
    found = F.col("found")
    bare, named = F.lit(""), F.lit("phone: ")

    def rows(kind: str, label: int, forms: list[Column], *before: Column) -> list[Column]:
        return [F.struct(F.lit(kind).alias("kind"), F.lit(float(label)).alias("label"), f.alias("found"), b.alias("before"))
                for f in forms for b in before]

    dates, amounts = _dates_and_amounts(found)
    # Numbers that only just miss the format of a card or an IP address are no phone numbers either.
    near = [F.regexp_replace(found, "[0-9]$", str(d)) for d in (0, 5)]
    fours = F.regexp_replace(_digits(found), "([0-9]{4})(?=[0-9])", "$1 ")
    host = F.substring_index(F.substring_index(found, "@", -1), ".", 1)
    name = F.substring_index(found, "@", 1)
    no_address = [F.concat(name, F.lit(at), host) for at in ("@", " @ ", " [at] ", " (at) ")]
    no_address += [F.concat(F.substr(amounts[0], F.lit(1), F.lit(2)), F.lit(at), F.substr(amounts[0], F.lit(3), F.lit(1)),
                            F.lit(".50")) for at in ("@", " @ ")]
    made = {
        "phone": (rows("phone", 1, _other_phone_forms(found), bare, named) + rows("phone", 0, dates, bare, named)
                  + rows("phone", 0, amounts, bare)),
        "card": rows("phone", 0, [found, fours, *near], bare, named),
        "ip": rows("phone", 0, [found, *near], bare, named),
        "email": rows("email", 1, _other_address_forms(found), bare) + rows("email", 0, no_address, bare),
    }
    example = F.coalesce(*[F.when(F.col("kind") == k, F.array(*made[k])) for k in KINDS])
    return (spans.select(F.explode(example).alias("e"))
            .select("e.kind", "e.label", _format_features(F.col("e.found"), F.col("e.before")).alias("features"),
                    (F.pmod(F.xxhash64("e"), F.lit(1 << 30)) / (1 << 30)).alias("mix")))


def fit_selectors(spanned: DataFrame) -> dict[str, SpanSelector]:
    """Learn from all certain spans in other forms; a kind without certain spans has no selector.

    A third of the examples only serves to find the threshold.
    """
    own = lambda k: F.transform(F.col("_certain")[k], lambda s: F.struct(F.lit(k).alias("kind"), s["found"].alias("found")))
    listed = F.concat(*map(own, KINDS))
    spans = stored(spanned.select(F.explode(listed).alias("s")).select("s.*").distinct(), "certain-spans")
    held = {r["kind"] for r in spans.select("kind").distinct().collect()}
    rows = stored(_examples(spans).withColumn("features", array_to_vector("features")), "examples")
    return {k: s for k in PROPOSALS if k in held and (s := _fit(rows.where(F.col("kind") == k)))}


def _fit(rows: DataFrame) -> SpanSelector | None:
    fit = rows.where("mix < 0.67")
    if fit.select("label").distinct().count() < 2:
        return None
    model = GBTClassifier(maxIter=8, maxDepth=3, stepSize=0.4, seed=7).fit(fit)
    java = model._java_obj
    weights = list(java.treeWeights())
    selector = SpanSelector([(float(w), _tree(t.rootNode())) for w, t in zip(weights, java.trees(), strict=True)], 0.0)
    aside = (model.transform(rows.where("mix >= 0.67"))
             .select(F.round(vector_to_array("rawPrediction")[1], 3).alias("score"), "label")
             .groupBy("score").agg(F.sum("label").alias("right"), F.count("*").alias("all")).orderBy(F.desc("score")))
    # Distinct rounded scores are few: at most one per combination of leaves.
    right = all_of = 0
    threshold = None
    for row in aside.collect():
        right, all_of = right + row["right"], all_of + row["all"]
        if right >= MIN_PRECISION * all_of:
            threshold = row["score"]
    if threshold is None:
        return None
    selector.threshold = max(0.0, threshold - 0.001)
    return selector


def personal_spans(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``certain`` and ``spans``, lists of (kind, start, stop) by kind and start, to every row.

    A null text has no spans. Added proposals never overlap certain spans or each other's kind.
    """
    spanned = with_spans(docs, text)
    selectors = fit_selectors(spanned)
    flat = lambda k: F.transform(F.col("_certain")[k], lambda s: F.struct(
        F.lit(KINDS.index(k)).alias("kind"), s["start"].alias("start"), s["stop"].alias("stop")))
    certain = F.concat(*[flat(k) for k in KINDS])
    if not selectors:
        added = F.array().cast("array<struct<kind:int,start:int,stop:int>>")
    else:
        fits = lambda p: reduce(or_, [(p["kind"] == k) & (s.score(p["features"]) >= s.threshold)
                                      for k, s in selectors.items()])
        chosen = F.filter("_proposed", lambda p: ~_overlaps(F.col("_all"), p) & fits(p))
        added = F.transform(chosen, lambda p: F.struct(
            F.when(p["kind"] == "email", 0).otherwise(3).alias("kind"), p["start"].alias("start"), p["stop"].alias("stop")))
    return (spanned.withColumn("_all", certain).withColumn("_spans", F.array_sort(F.concat("_all", added)))
            .select(*[c for c in docs.columns if c not in ("certain", "spans")],
                    F.col("_all").alias("certain"), F.col("_spans").alias("spans")))


def redact(docs: DataFrame) -> DataFrame:
    """Replace personal data in ``text`` by its kind in brackets; overlapping spans become one."""
    label = F.array(*[F.lit(f"[{k.upper()}]") for k in KINDS])
    body = F.col("text")

    def step(state: Column, span: Column) -> Column:
        fresh = span["start"] >= state["at"]
        piece = F.concat(F.substr(body, state["at"] + 1, F.greatest(span["start"] - state["at"], F.lit(0))),
                         label[span["kind"]])
        return F.struct(F.greatest(state["at"], span["stop"]).alias("at"),
                        F.when(fresh, F.concat(state["out"], piece)).otherwise(state["out"]).alias("out"))

    by_start = F.transform(F.array_sort(F.transform("spans", lambda s: F.struct(s["start"], s["stop"], s["kind"]))),
                           lambda s: s)
    clean = F.aggregate(by_start, F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), step,
                        lambda s: F.concat(s["out"], F.substr(body, s["at"] + 1)))
    found = personal_spans(docs)
    return found.withColumn("text", F.when(F.size("spans") > 0, clean).otherwise(body)).select(*docs.columns)


def _listed(spans: str) -> Column:
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["stop"])), ",")


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = personal_spans(read_corpus(spark, data_dir, "documents").select("doc_id", "text"))
    count = lambda k: F.size(F.filter("certain", lambda s: s["kind"] == KINDS.index(k))).cast("bigint")
    return found.select("doc_id", *[count(k).alias(f"n_{k}") for k in KINDS],
                        F.sha2(_listed("certain").cast("binary"), 256).alias("base_sha256"), _listed("spans").alias("spans"))
