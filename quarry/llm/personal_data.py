"""Personal data in texts: strict formats, and looser candidates picked by boosted trees.

E-mail addresses, IP addresses, payment cards and phone numbers are found by
format and checksum.  Generators then propose many more, overlapping spans that
might be one of these.  No labels are needed: all valid data of the documents is
rewritten in loose forms (no plus sign, spelled-out signs, other separators), each in
its own context, and gradient-boosted trees learn to tell these from the other
candidates.  A threshold set on further rows picks the candidates to add.  The trees
become one column expression, so texts are judged by built-in functions only.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.frames import staged
from quarry.llm.spans import apart, count_of, cutter, let, listed, matches, none, replaced
from quarry.session import read_table

_LOCAL = "A-Za-z0-9._%+-"
# \G lets a match begin right where the last one ended, inside a run of the same characters
EMAIL = rf"(?:(?<![{_LOCAL}])|\G)[{_LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?=[0-9])(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9]){13,}+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])"

#: Proposed spans: addresses with spelled-out signs, numbers with separators, and numbers in one piece.
CANDIDATES = {
    "address": rf"(?<![{_LOCAL}])[{_LOCAL}]{{1,64}}+\x20?(?:@|[(\[]at[)\]])\x20?[A-Za-z0-9-]{{1,63}}+(?:\x20?(?:\.|[(\[]dot[)\]])\x20?[A-Za-z0-9-]{{1,63}}+)++",
    "number": r"[+(]?[0-9](?:[\x20().-]{0,2}[0-9]){7,40}+",
    "digits": r"(?<![0-9])[0-9]{8,}+",
}
#: Eight digits near each other, which every candidate that is a number has.
DIGITS = r"[0-9](?:[\x20().-]{0,2}[0-9]){7}"
CONTEXT = {"phone": "(?i)phone|tel|call|fax|mobile", "card": "(?i)card|visa|pay|credit", "mail": "(?i)mail|contact|write", "other": "(?i)order|isbn|serial|version|page|part"}
#: Loose forms of valid data, as patterns and what replaces them, one after the other; the last form of a card has a mistyped digit.
LOOSE = {
    "email": [[("@", " [at] "), (r"\.(?=[^\[]*$)", " [dot] ")], [("@", "(at)"), (r"\.(?=[^(]*$)", "(dot)")], [("@", " [at] ")]],
    "card": [[("[^0-9]", ""), ("(.{4})(?=.)", "$1.")], [("[^0-9]", ""), ("(.{4})(?=.)", "$1 - ")], [("[^0-9]", ""), ("(.{4})(?=.)", "$1  ")], [("[0-8]$", "9")]],
    "phone": [[(r"^\+", "")], [(r"^\+", "00")], [(r"^\+", ""), ("[^0-9]+", ".")], [(r"^\+", ""), ("[^0-9]+", "-")], [(r"^\+[0-9]{1,2}[^0-9(]+", "")]],
}
#: Near misses, written likewise: numbers cut short, doubled, or inside a longer name.
MISSES = {kind: [[("[^0-9]", ""), ("^(.{8}).*", "$1")], [("[^0-9]", ""), ("^(.+)$", "$1$1")], [("[^0-9]", ""), ("^(.+)$", "x$1y")]] for kind in ("card", "phone")}
#: Characters kept on each side of a rewritten span.
AROUND = 48
#: The precision wanted of added spans.
PRECISION = 0.95


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _card_number(match: Column) -> Column:
    """14 to 19 digits with a valid Luhn sum."""
    def valid(digits: Column) -> Column:
        each = F.transform(F.filter(F.split(F.reverse(digits), ""), lambda x: x != ""), lambda x, i: x.cast("int") * (1 + i % 2))
        return F.aggregate(each, F.lit(0), lambda s, x: s + F.when(x > 9, x - 9).otherwise(x)) % 10 == 0

    return let(_digits(match), lambda d: F.when(F.length(d).between(14, 19), valid(d)).otherwise(False))


def known_personal_data(text: Column) -> Column:
    """Spans of valid e-mail addresses, IP addresses, card numbers and international phone numbers."""
    return F.concat(
        F.when(text.contains("@"), matches(text, EMAIL, "email", 0)).otherwise(none()),
        matches(text, IP, "ip", 1, lambda m: m.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")),
        matches(text, CARD, "card", 2, _card_number),
        F.when(text.contains("+"), matches(text, PHONE, "phone", 3, lambda m: F.length(_digits(m)).between(10, 15))).otherwise(none()))


def _candidates(text: Column) -> Column:
    """All proposed spans; a text without a sign for "at", or without enough digits, isn't searched for that kind."""
    address, number, digits = (matches(text, pattern, kind, 4 + i) for i, (kind, pattern) in enumerate(CANDIDATES.items()))
    has_at = text.contains("@") | text.contains("at)") | text.contains("at]")
    return F.concat(F.when(has_at, address).otherwise(none()), F.when(text.rlike(DIGITS), F.concat(number, digits)).otherwise(none()))


def _proposed(text: Column, known: Column) -> Column:
    """The candidates apart from known spans; ``let`` keeps ``apart`` from searching the text for each use of them."""
    return let(_candidates(text), lambda found: apart(found, known))


def _features(cut: Callable[[Column, Column], Column], span: Column) -> dict[str, Column]:
    """Format and context of a candidate, as numbers; ``cut`` gives parts of its text."""
    value = cut(span["start"], span["end"])
    before = cut(F.greatest(span["start"] - 24, F.lit(0)), span["start"])
    after = cut(span["end"], span["end"] + 1)
    count = lambda kept: F.length(F.regexp_replace(value, f"[^{kept}]", ""))
    found = {
        "length": F.length(value), "digits": count("0-9"), "letters": count("A-Za-z"), "dots": count("."), "dashes": count("-"),
        "blanks": count(" "), "brackets": count("()"), "signs": count("@"), "plus": value.startswith("+"),
        "spelled": value.rlike(r"[(\[]at[)\]]"), "checksum": _card_number(value), "date": value.rlike(r"^(?:19|20)[0-9]{2}[.-][01]?[0-9][.-]"),
        "groups": F.length(F.regexp_replace(F.regexp_replace(value, "[^0-9]", " "), "[0-9]++|\x20++", "x")), "first": F.ascii(_digits(value)),
        "joined": before.rlike("[A-Za-z0-9]$"), "continued": after.rlike("[A-Za-z0-9]"),
        **{f"near_{k}": before.rlike(p) for k, p in CONTEXT.items()},
    }
    return {k: v.cast("double") for k, v in found.items()}


def _rewritten(value: Column, kind: Column, pick: Column, rules: dict[str, list[list[tuple[str, str]]]]) -> Column:
    """The value in one of the forms for its kind; null for kinds without any."""
    def form(steps: list[tuple[str, str]]) -> Column:
        return reduce(lambda v, step: F.regexp_replace(v, *step), steps, value)

    return F.coalesce(*[F.when((kind == k) & (F.pmod(pick, F.lit(len(forms))) == i), form(steps)) for k, forms in rules.items() for i, steps in enumerate(forms)])


def _looks_personal() -> Column:
    """True for a candidate, given by its features, that may well be personal data though nothing confirms it."""
    introduced = F.greatest("near_phone", "near_card", "near_mail") > 0
    card = F.col("digits").between(14, 19) & F.col("first").between(ord("3"), ord("6"))
    phone = F.col("digits").between(10, 15) & F.col("groups").between(3, 11)
    alone = F.greatest("joined", "continued", "near_other", "date") == 0
    return (F.col("spelled") > 0) | (alone & (introduced | card | phone))


def _tree(node, values: list[Column]) -> Column:
    """A fitted tree as nested conditions."""
    if node.subtreeDepth() == 0:
        return F.lit(float(node.prediction()))
    split = node.split()
    return F.when(values[split.featureIndex()] <= float(split.threshold()), _tree(node.leftChild(), values)).otherwise(_tree(node.rightChild(), values))


class SpanModel:
    """Boosted trees over candidate features, and the score from which a candidate is taken."""

    def __init__(self, trees: list, weights: list[float], threshold: float):
        self.trees, self.weights, self.threshold = trees, weights, threshold

    def score(self, values: list[Column]) -> Column:
        return reduce(lambda a, b: a + b, [F.lit(float(w)) * _tree(t, values) for t, w in zip(self.trees, self.weights)])

    def takes(self, cut: Callable[[Column, Column], Column], span: Column) -> Column:
        features = _features(cut, span)
        packed = F.struct(*[v.alias(k) for k, v in features.items()])
        return let(packed, lambda f: self.score([f[k] for k in features]) >= self.threshold)


def fit_candidates(docs: DataFrame, text: str = "text", precision: float = PRECISION) -> SpanModel | None:
    """Learns which candidates look like valid personal data.

    Reads every document whole.  Positive are their valid spans in loose forms.
    Negative are near misses of those, and all candidates apart from valid spans but for
    those that look like personal data themselves.  Examples equal in value and context
    count once.  A quarter is kept aside; the threshold is the
    least score above which at least ``precision`` of those are positive.  None if
    there are too few of either kind, or no such score.
    """
    def described(cut: Callable[[Column, Column], Column], found: Column) -> Column:
        return F.transform(found, lambda s: F.struct(F.xxhash64(cut(F.greatest(s["start"] - 24, F.lit(0)), s["end"])).alias("example"),
                                                     *[v.alias(k) for k, v in _features(cut, s).items()]))

    def around(cut: Callable[[Column, Column], Column], known: Column) -> Column:
        return F.transform(known, lambda s: F.struct(
            cut(F.greatest(s["start"] - AROUND, F.lit(0)), s["start"]).alias("before"), cut(s["start"], s["end"]).alias("value"),
            cut(s["end"], s["end"] + AROUND).alias("after"), s["kind"].alias("kind")))

    # one pass over the texts gives the other candidates, and each valid span with the text around it
    whole = F.coalesce(F.col(text), F.lit(""))
    seen = let(known_personal_data(whole), lambda known: let(_proposed(whole, known), lambda proposed: F.when(
        F.size(known) + F.size(proposed) > 0,
        cutter(whole, lambda cut: F.struct(described(cut, proposed).alias("others"), around(cut, known).alias("valid"))))))
    spans = staged(docs.select(seen.alias("seen")), "spans")
    others = spans.select(F.inline("seen.others")).filter(~_looks_personal()).withColumn("label", F.lit(0.0))
    parts = spans.select(F.inline("seen.valid"))
    pick = F.xxhash64("before", "value")
    made = F.explode(F.array(*[F.struct(_rewritten(F.col("value"), F.col("kind"), pick, rules).alias("value"), F.lit(label).alias("label"))
                               for rules, label in ((LOOSE, 1.0), (MISSES, 0.0))]))
    made = (parts.select("before", "after", made.alias("made")).filter("made.value is not null")
            .select(F.length("before").alias("start"), F.length("made.value").alias("length"), F.concat("before", "made.value", "after").alias("text"), "made.label"))
    # a candidate stands for the rewritten span if it covers it, but for a bracket, sign or letter
    covering = F.filter(_candidates(F.col("text")), lambda s: (s["start"] <= F.col("start") + 1) & (s["end"] >= F.col("start") + F.col("length") - 1))
    rewritten = made.select(cutter(F.col("text"), lambda cut: described(cut, covering)).alias("found"), "label").select(F.inline("found"), "label")
    features = [c for c in others.columns if c not in ("example", "label")]
    rows = staged(others.unionByName(rewritten).distinct().withColumn("aside", F.pmod("example", F.lit(4)) == 0), "candidates")
    counts = {(r.label, r.aside): r["count"] for r in rows.groupBy("label", "aside").count().collect()}
    if min(counts.get((y, a), 0) for y in (0.0, 1.0) for a in (True, False)) < 5:
        return None
    ready = VectorAssembler(inputCols=features, outputCol="features").transform(rows.filter("not aside"))
    fitted = GBTClassifier(maxIter=12, maxDepth=3, seed=7).fit(ready)
    model = SpanModel([t._call_java("rootNode") for t in fitted.trees], fitted.treeWeights, 0.0)
    scored = rows.filter("aside").select("label", F.round(model.score([F.col(k) for k in features]), 2).alias("score")).groupBy("score").agg(F.sum("label").alias("good"), F.count("*").alias("all"))
    good = every = 0
    model.threshold = float("inf")
    for r in scored.orderBy(F.desc("score")).collect():  # at most a few hundred distinct scores
        good, every = good + r.good, every + r.all
        if good >= precision * every:
            model.threshold = r.score - 0.005
    return model if model.threshold < float("inf") else None


def _added(text: Column, known: Column, model: SpanModel | None) -> Column:
    """Spans of the candidates that the trees take, apart from known ones; of those that overlap, the one of the last generator."""
    def of_last(taken: Column) -> Column:
        return F.concat(*[apart(F.filter(taken, lambda s: s["rank"] == 4 + i), F.filter(taken, lambda s: s["rank"] > 4 + i)) for i in range(len(CANDIDATES))])

    if model is None:
        return none()
    return let(_proposed(text, known), lambda found: F.when(F.size(found) == 0, none()).otherwise(
        let(cutter(text, lambda cut: F.filter(found, lambda s: model.takes(cut, s))), of_last)))


def find_personal_data(docs: DataFrame, text: str = "text", known: str = "known", added: str = "added") -> DataFrame:
    """Adds two columns of spans: valid personal data, and candidates that the trees take, apart from those.

    Works on whole texts; a null text counts as empty and has no spans.  Existing
    columns of these names are replaced; all other columns and rows stay.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    model = fit_candidates(docs, text)
    return docs.withColumn(known, known_personal_data(whole)).withColumn(added, _added(whole, F.col(known), model))


def redact_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """The documents with all personal data in their text replaced by its kind in square brackets; all other columns stay."""
    whole, model = F.coalesce(F.col(text), F.lit("")), fit_candidates(docs, text)
    spans = let(known_personal_data(whole), lambda known: F.concat(known, _added(whole, known, model)))
    return docs.withColumn(text, replaced(F.col(text), spans))


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """All personal data in the documents, with counts by format and a digest of the valid ones' places."""
    found = find_personal_data(read_table(spark, root, "documents").select("doc_id", "text"))
    return found.select("doc_id", *[count_of(F.col("known"), k).alias(f"n_{k}") for k in ("email", "ip", "card", "phone")],
                        F.sha2(listed(F.col("known")), 256).alias("base_sha256"), listed(F.concat("known", "added")).alias("spans"))
