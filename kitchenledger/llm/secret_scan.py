"""Secrets in text: known forms by pattern, others by how random a string looks.

Everything here is made of Spark's own column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kitchenledger.sources.tables import table_path

#: Known forms: pattern, the group that holds the secret, its least length.
KNOWN = {
    "assign": (
        r"""(?i:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([a-z0-9+/_.=-]+))""",
        2,
        12,
    ),
    "access": ("AKIA[A-Z0-9]{14,}", 0, 18),
    "hex": ("[0-9a-f]{16,}", 0, 16),
}
#: Strings whose randomness is tested.
TOKEN = r"\b[A-Za-z0-9][A-Za-z0-9+/_-]{19,}"
#: Encodings a string may be in, tried in this order: pattern, alphabet in order of value.
DIGITS, UPPER, LOWER = "0123456789", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: and the chance that two characters of an ordinary string in it are the same.
ENCODINGS = {
    "digits": ("^[0-9]+$", DIGITS, 0.1),  # ordinary numbers look random
    "hex": ("^[0-9A-F]+$|^[0-9a-f]+$", DIGITS + "abcdef", 0.2),
    "letters": ("^[a-z]+$|^[A-Z]+$", LOWER, 0.067),
    "base32": ("^[A-Z2-7]+$", UPPER + "234567", 0.067),
    "base36": ("^[0-9a-z]+$|^[0-9A-Z]+$", DIGITS + LOWER, 0.067),
    "base64": ("", UPPER + LOWER + DIGITS + "+/", 0.067),
}
FOLDED = ("hex", "letters", "base36")  # case carries no value in these
#: Largest expected share of random strings among those ruled out as ordinary text, within each class of length.
MISSED_SHARE = 0.05
#: Lengths from which the classes after the first begin.
LONGER = (28, 40, 64)
#: How far, in standard deviations, ordinary text must lie from random text before a string of its length can be judged.
LEAST_POWER = 3.5
#: Chances are rounded down to tenths of a decimal power, this many at most.
LEVELS = 200
KINDS = (*KNOWN, "random")
SPAN = "struct<first:int,kind_order:int,after:int,kind:string>"


def with_matches(rows: DataFrame, name: str, pattern: str, group: int = 0) -> DataFrame:
    """Add the leftmost matches in ``text`` that don't overlap: first, after and the length of ``group``.

    Places count characters, end exclusive.  They follow from the lengths of the
    matches and of the text between them; rows without a match are searched once.
    """

    def lengths(parts: Column) -> Column:
        return F.transform(parts, F.length)

    parts = F.struct(
        lengths(F.split("text", pattern, -1)).alias("between"),
        lengths(F.regexp_extract_all("text", F.lit(pattern), F.lit(0))).alias("whole"),
        lengths(F.regexp_extract_all("text", F.lit(pattern), F.lit(group))).alias("inner"),
    )
    found = "array<struct<first:int,after:int,inner:int>>"

    def add(done: Column, step: Column) -> Column:
        first = done["at"] + step["between"]
        match = F.struct(first.alias("first"), (first + step["whole"]).alias("after"), step["inner"].alias("inner"))
        return F.struct((first + step["whole"]).alias("at"), F.concat(done["spans"], F.array(match)).alias("spans"))

    steps = F.filter(F.arrays_zip("_parts.between", "_parts.whole", "_parts.inner"), lambda s: s["whole"].isNotNull())
    start = F.struct(F.lit(0).alias("at"), F.array().cast(found).alias("spans"))
    spans = F.when(F.col("_parts").isNotNull(), F.aggregate(steps, start, add)["spans"]).otherwise(F.array().cast(found))
    return rows.withColumn("_parts", F.when(F.col("text").rlike(pattern), parts)).withColumn(name, spans).drop("_parts")


def span(match: Column, kind: str) -> Column:
    """A span that sorts by place, then by kind in the order of ``KINDS``."""
    return F.struct(match["first"], F.lit(KINDS.index(kind)), match["after"], F.lit(kind)).cast(SPAN)


def with_known(rows: DataFrame) -> DataFrame:
    """Add ``known``: the spans of all known forms in ``text``, by kind and then by place."""

    def of_kind(kind: str, least: int) -> Column:
        return F.transform(F.filter(kind, lambda m: m["inner"] >= least), lambda m: span(m, kind))

    for kind, (pattern, group, _) in KNOWN.items():
        rows = with_matches(rows, kind, pattern, group)
    return rows.withColumn("known", F.concat(*[of_kind(kind, least) for kind, (_, _, least) in KNOWN.items()])).drop(*KNOWN)


def upper_tail(z: Column) -> Column:
    """Chance that a standard normal value exceeds ``z``, within one percent for the tails that matter here."""
    size = F.abs(z)
    tail = 0.5 * F.exp(-0.717 * size - 0.416 * size * size)
    return F.when(z >= 0, tail).otherwise(1 - tail)


def battery(token: Column, encoding: Column) -> Column:
    """The smallest chance, times the number of tests, that a random string looks this uneven.

    Three tests look at how evenly the letters are used (chi-squared), how often
    the string crosses the middle of the alphabet (runs), and how neighbours
    correlate.  Each compares with a string drawn evenly from the alphabet.
    """
    alphabet = F.lit("")
    for name, (_, letters, _) in ENCODINGS.items():
        alphabet = F.when(encoding == name, F.lit(letters)).otherwise(alphabet)
    folded = F.when(encoding.isin(*FOLDED), F.lower(token)).otherwise(F.translate(token, "-_", "+/"))
    n, k = F.length(token).cast("double"), F.length(alphabet).cast("double")
    squares = F.aggregate(
        F.split(alphabet, ""), F.lit(0.0), lambda a, c: a + F.pow(n - F.length(F.replace(folded, c)), F.lit(2.0))
    )
    uneven = (k / n * squares - n - (k - 1)) / F.sqrt(2 * (k - 1) * (n - 1) / n)
    values = F.transform(F.split(folded, ""), lambda c: F.instr(alphabet, c).cast("double") - (k + 1) / 2)
    rest = F.length(token) - 1
    pairs = F.zip_with(F.slice(values, 1, rest), F.slice(values, 2, rest), lambda a, b: F.struct(a.alias("a"), b.alias("b")))
    changes = F.size(F.filter(pairs, lambda p: p["a"] * p["b"] < 0))
    crossings = (changes - (n - 1) / 2) / (F.sqrt(n - 1) / 2)
    spread = (k * k - 1) / 12
    serial = F.aggregate(pairs, F.lit(0.0), lambda s, p: s + p["a"] * p["b"]) / (spread * F.sqrt(n - 1))
    chances = F.least(upper_tail(uneven), 2 * upper_tail(F.abs(crossings)), 2 * upper_tail(F.abs(serial)))
    return F.least(F.lit(1.0), 3 * chances)


def with_tested(rows: DataFrame) -> DataFrame:
    """Add ``tested``: strings in ``text`` that can be judged, with their class of length and the level of their chance to be random."""

    def encoded(token: Column) -> Column:
        out = F.lit("base64")
        for name, (pattern, _, _) in reversed(ENCODINGS.items()):
            if pattern:
                out = F.when(token.rlike(pattern), name).otherwise(out)
        return out

    def power(n: Column, encoding: Column) -> Column:
        out = F.lit(0.0)
        for name, (_, letters, coincidence) in ENCODINGS.items():
            k = len(letters)
            out = F.when(encoding == name, n * (k * coincidence - 1) / (2 * (k - 1)) ** 0.5).otherwise(out)
        return out

    rows = with_matches(rows, "tested", TOKEN)
    tokens = F.transform("tested", lambda m: m.withField("token", F.substring("text", m["first"] + 1, m["inner"])))
    tokens = F.transform(tokens, lambda m: m.withField("encoding", encoded(m["token"])))
    tokens = F.filter(tokens, lambda m: power(F.length(m["token"]), m["encoding"]) >= LEAST_POWER)

    def judged(m: Column) -> Column:
        size = sum(((F.length(m["token"]) >= longer).cast("int") for longer in LONGER), F.lit(0))
        level = F.least(F.ceil(-10 * F.log10(F.greatest(battery(m["token"], m["encoding"]), F.lit(1e-30)))), F.lit(LEVELS))
        return F.struct(m["first"], m["after"], size.alias("size"), level.cast("int").alias("level"))

    return rows.withColumn("tested", tokens).withColumn("tested", F.transform("tested", judged))


def ruled_out_from(docs: DataFrame, share: float = MISSED_SHARE) -> dict[int, int]:
    """For each class of length, the level from which strings are ruled out as random.

    This is the step-up rule for the false-discovery rate over all strings of all
    documents.  Levels are few, so one small table holds all that the rule needs.
    """
    tokens = with_tested(docs.select("text")).select(F.explode("tested").alias("t")).groupBy("t.size", "t.level").count().collect()
    limits = {}
    for size in {t["size"] for t in tokens}:
        own = sorted(((t["level"], t["count"]) for t in tokens if t["size"] == size), reverse=True)
        total, so_far = sum(n for _, n in own), 0
        limits[size] = LEVELS + 1
        for level, n in own:
            so_far += n
            if 10 ** (-level / 10) <= share * so_far / total:
                limits[size] = level
    return limits


def find_secrets(docs: DataFrame, share: float = MISSED_SHARE) -> DataFrame:
    """Add ``spans``: where the whole ``text`` of each row holds a secret, sorted by place.

    Known forms are assignments to a name such as "password", access keys and long
    hexadecimal strings.  Other long strings count as secrets of kind "random" if a
    battery of randomness tests can't tell them from random ones although it would
    tell ordinary text of that length; those inside a known form aren't listed
    again.  Spans count characters from 0, end exclusive.  NULL and empty texts have
    none; a column named ``spans`` is replaced.  ``docs`` is read twice: once for the thresholds, once for the result.
    """
    limits = ruled_out_from(docs, share)
    rows = docs.drop("spans").select(F.struct("*").alias("row"), F.coalesce("text", F.lit("")).alias("text"))

    def random(t: Column) -> Column:
        allowed = F.lit(0)
        for size, level in limits.items():
            allowed = F.when(t["size"] == size, level).otherwise(allowed)
        inside = F.exists("known", lambda s: (s["first"] <= t["first"]) & (t["after"] <= s["after"]))
        return (t["level"] < allowed) & ~inside

    added = F.transform(F.filter("tested", random), lambda t: span(t, "random"))
    found = with_tested(with_known(rows)).select("row", F.array_sort(F.concat("known", added)).alias("_spans"))
    return found.select("row.*", F.col("_spans").alias("spans"))


def redact(text: Column, spans: Column, mark: str = "<secret>") -> Column:
    """``text`` with every span replaced by ``mark``; spans that overlap are replaced together."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("done"))

    def cut(a: Column, s: Column) -> Column:
        before = F.substring(text, a["at"] + 1, s["first"] - a["at"])
        done = F.when(s["first"] >= a["at"], F.concat(a["done"], before, F.lit(mark))).otherwise(a["done"])
        return F.struct(F.greatest(a["at"], s["after"]).alias("at"), done.alias("done"))

    whole = F.aggregate(spans, start, cut, lambda a: F.concat(a["done"], F.substring(text, a["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, whole).otherwise(text)


def document_secrets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, places and a digest of the secrets in every document."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    spans = F.col("spans")

    def listed(chosen: Column) -> Column:
        return F.array_join(F.transform(chosen, lambda s: F.concat_ws(":", s["kind"], s["first"], s["after"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter(spans, lambda s: s["kind"] != "random")
    digest = F.sha2(listed(base), 256).alias("base_sha256")
    return find_secrets(docs).select("doc_id", *map(count, KNOWN), digest, listed(spans).alias("spans"))
