"""Secrets in texts: known formats, and tokens that pass for random in a battery of tests.

Three formats are found by their pattern.  Any other long token is read in the
encoding that its characters suggest (hexadecimal, base 32, 36 or 64) and tested
for uniform symbols and character classes (chi-squared), for runs of high and low
symbols, for correlation of neighbours, and for more of the letters that words are
made of than chance gives.  Ordinary names and paths fail these tests.  Which p-values count as failed is set for each length band by the
Benjamini-Hochberg rule over the whole table, so few random tokens are given up
whatever their length.  All of it is column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from quarry.llm.spans import apart, count_of, let, listed, matches, none, replaced
from quarry.session import read_table

ASSIGN = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*+[:=]\x20*+["']?([A-Za-z0-9+/_.=-]++)"""
ACCESS = r"AKIA[A-Z0-9]{16,}+"
HEX = r"[0-9a-f]{24,}+"
#: Tokens to test.
TOKEN = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}+"
#: For each encoding: its symbols, and the shares of upper case, lower case and digits among them.
ENCODINGS = {
    "hex": ("0123456789ABCDEF", 6 / 16, 0.0, 10 / 16),
    "base32": ("ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", 26 / 32, 0.0, 6 / 32),
    "base36": ("0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ", 26 / 36, 0.0, 10 / 36),
    "base64": ("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", 26 / 62, 26 / 62, 10 / 62),
}
#: Letters that make up about three quarters of words in European languages.
WORD_LETTERS = "ADEILNORST"
#: Share of random tokens that may be given up, and bins of the p-values' logarithm.
DISCOVERY_RATE, BINS = 0.01, 400
#: The least p-value that is told apart; smaller ones share the last bin.
_LEAST = 1e-12


def _tail(z: Column) -> Column:
    """Upper tail of the normal distribution (logistic approximation)."""
    z = F.least(F.greatest(z, F.lit(-8.0)), F.lit(8.0))
    return 1 / (1 + F.exp(1.5976 * z + 0.07056 * z * z * z))


def _chi_squared_tail(x: Column, freedom: Column) -> Column:
    """Upper tail of the chi-squared distribution (cube-root approximation)."""
    part = 2 / (9 * freedom)
    return _tail((F.cbrt(x / freedom) - (1 - part)) / F.sqrt(part))


def _encoding(token: Column) -> Column:
    """The token's symbols and what its encoding expects of them; null for plain numbers."""
    def read(name: str, symbols: Column) -> Column:
        alphabet, upper, lower, digit = ENCODINGS[name]
        return F.struct(symbols.alias("token"), F.length(symbols).cast("double").alias("n"), F.lit(alphabet).alias("alphabet"),
                        F.lit(float(len(alphabet))).alias("size"), F.lit(upper).alias("upper"), F.lit(lower).alias("lower"), F.lit(digit).alias("digit"))

    return (F.when(~token.rlike("[A-Za-z]"), None)
            .when(token.rlike("^(?:[0-9A-F]++|[0-9a-f]++)$"), read("hex", F.upper(token)))
            .when(token.rlike("^(?:[A-Z2-7]++|[a-z2-7]++)$"), read("base32", F.upper(token)))
            .when(token.rlike("^(?:[A-Z0-9]++|[a-z0-9]++)$"), read("base36", F.upper(token)))
            .otherwise(read("base64", F.translate(token, "-_", "+/"))))


def _symbols(e: Column) -> Column:
    """Chi-squared test of uniform symbols."""
    def times(x: Column) -> Column:
        return e["n"] - F.length(F.replace(e["token"], x, F.lit("")))

    squares = F.aggregate(F.array_distinct(F.split(e["token"], "")), F.lit(0.0), lambda s, x: s + F.when(x == "", 0.0).otherwise(F.pow(times(x), F.lit(2.0))))
    return _chi_squared_tail(squares * e["size"] / e["n"] - e["n"], e["size"] - 1)


def _classes(e: Column) -> Column:
    """Chi-squared test of the numbers of upper-case letters, lower-case letters and digits."""
    def part(kind: str, share: str) -> Column:
        expected = F.length(F.regexp_replace(e["token"], "[+/]", "")) * e[share]
        return F.when(e[share] > 0, F.pow(F.length(F.regexp_replace(e["token"], f"[^{kind}]", "")) - expected, F.lit(2.0)) / (expected + 1e-9)).otherwise(0.0)

    freedom = F.when(e["lower"] > 0, 2.0).otherwise(1.0)
    return _chi_squared_tail(part("A-Z", "upper") + part("a-z", "lower") + part("0-9", "digit"), freedom)


def _runs(e: Column) -> Column:
    """Number of runs of symbols from the lower and the upper half of the alphabet."""
    def test(bits: Column) -> Column:
        ones = F.length(F.replace(bits, F.lit("0"), F.lit("")))
        product = 2 * ones * (e["n"] - ones)
        spread = F.sqrt(F.greatest(product * (product - e["n"]) / (e["n"] * e["n"] * (e["n"] - 1)), F.lit(1e-9)))
        return F.when(product == 0, 0.0).otherwise(
            2 * _tail(F.abs(F.length(F.regexp_replace(bits, "0++|1++", "x")) - product / e["n"] - 1) / spread))

    half = (e["size"] / 2).cast("int")
    return let(F.call_function("translate", e["token"], e["alphabet"], F.concat(F.repeat(F.lit("0"), half), F.repeat(F.lit("1"), half))), test)


def _serial(e: Column) -> Column:
    """Correlation of neighbouring symbols."""
    def total(values: Column) -> Column:
        return F.aggregate(values, F.lit(0.0), lambda s, x: s + x)

    def test(gaps: Column) -> Column:
        rest = F.size(gaps) - 1
        both = F.zip_with(F.slice(gaps, F.lit(1), rest), F.slice(gaps, F.lit(2), rest), lambda x, y: x * y)
        return let(total(F.transform(gaps, lambda x: x * x)), lambda v: F.when(v == 0, 0.0).otherwise(2 * _tail(F.abs(total(both) / v) * F.sqrt(e["n"]))))

    places = F.transform(F.filter(F.split(e["token"], ""), lambda x: x != ""), lambda x: F.position(x, e["alphabet"]).cast("double"))
    return let(places, lambda v: let(total(v) / e["n"], lambda mean: let(F.transform(v, lambda x: x - mean), test)))


def _wordlike(e: Column) -> Column:
    """Number of letters that are common in words; hexadecimal tokens have too few kinds of letters for it."""
    share = len(WORD_LETTERS) / 26
    letters = F.regexp_replace(F.upper(e["token"]), "[^A-Z]", "")
    common = F.length(F.regexp_replace(letters, f"[^{WORD_LETTERS}]", ""))
    return F.when((e["size"] == 16) | (letters == ""), 1.0).otherwise(
        _tail((common - share * F.length(letters)) / F.sqrt(share * (1 - share) * F.length(letters))))


def _p_value(token: Column) -> Column:
    """The least p-value of the tests, times their number, if the token were random; 0 for plain numbers.

    The three tests of how often symbols occur count as one (Fisher's method): a long
    word without digits may pass each of them, but hardly all.
    """
    def joint(product: Column) -> Column:
        log = F.log(F.greatest(product, F.lit(1e-300)))
        return product * (1 - log + log * log / 2)

    return let(_encoding(token), lambda e: F.when(e.isNull(), 0.0).otherwise(
        F.least(F.lit(1.0), 3 * F.least(let(_symbols(e) * _classes(e) * _wordlike(e), joint), _runs(e), _serial(e)))))


def _band(length: Column) -> Column:
    return F.floor(2 * F.log2(length.cast("double"))).cast("int")


def _bin(p: Column) -> Column:
    return F.floor(-F.log10(F.greatest(p, F.lit(_LEAST))) * (BINS / 12)).cast("int")


def randomness_limits(docs: DataFrame, text: str = "text") -> dict[int, int]:
    """For each length band of tokens, the bin of p-values from which a token counts as not random.

    P-values are counted in bins over the whole table; the rule then needs a few
    hundred counts a band, whatever the number of tokens.
    """
    token = F.explode(F.regexp_extract_all(F.col(text), F.lit(TOKEN), F.lit(0))).alias("token")
    counts = (docs.filter(F.col(text).rlike(TOKEN)).select(token).select(_band(F.length("token")).alias("band"), _bin(_p_value(F.col("token"))).alias("bin"))
              .filter("bin is not null").groupBy("band", "bin").count())
    down = Window.partitionBy("band").orderBy(F.desc("bin"))
    return {r.band: r.limit for r in counts
            .withColumns({"smaller": F.sum("count").over(down), "all": F.sum("count").over(Window.partitionBy("band"))})
            .filter(F.pow(F.lit(10.0), -F.col("bin") * 12 / BINS) <= DISCOVERY_RATE * F.col("smaller") / F.col("all"))
            .groupBy("band").agg(F.min("bin").alias("limit")).collect()}


def known_secrets(text: Column) -> Column:
    """Spans of assigned secrets, access keys and long hexadecimal numbers."""
    return F.concat(matches(text, ASSIGN, "assign", 0, lambda m: F.length(F.regexp_extract(m, ASSIGN, 2)) >= 6), matches(text, ACCESS, "access", 1), matches(text, HEX, "hex", 2))


def random_tokens(text: Column, limits: dict[int, int]) -> Column:
    """Spans of long tokens that pass for random."""
    limit = F.create_map(*[F.lit(x) for pair in limits.items() for x in pair]) if limits else F.lit(None).cast("map<int,int>")

    def random(token: Column) -> Column:
        return F.coalesce(_bin(_p_value(token)) < F.coalesce(limit[_band(F.length(token))], F.lit(2 * BINS)), F.lit(False))

    return F.when(text.rlike(TOKEN), matches(text, TOKEN, "random", 3, random)).otherwise(none())


def find_secrets(docs: DataFrame, text: str = "text", known: str = "known", added: str = "added") -> DataFrame:
    """Adds two columns of spans: secrets of known formats, and random tokens apart from those.

    Works on whole texts; a null text counts as empty and has no spans.  Existing
    columns of these names are replaced; all other columns and rows stay.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    limits = randomness_limits(docs, text)
    return docs.withColumn(known, known_secrets(whole)).withColumn(added, apart(random_tokens(whole, limits), F.col(known)))


def redact_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """The documents with every secret in their text replaced by its kind in square brackets; all other columns stay."""
    whole = F.coalesce(F.col(text), F.lit(""))
    random = random_tokens(whole, randomness_limits(docs, text))
    return docs.withColumn(text, replaced(F.col(text), let(known_secrets(whole), lambda known: F.concat(known, apart(random, known)))))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """All secrets in the documents, with counts by format and a digest of the known ones' places."""
    found = find_secrets(read_table(spark, root, "documents").select("doc_id", "text"))
    return found.select("doc_id", *[count_of(F.col("known"), k).alias(f"n_{k}") for k in ("assign", "access", "hex")],
                        F.sha2(listed(F.col("known")), 256).alias("base_sha256"), listed(F.concat("known", "added")).alias("spans"))
