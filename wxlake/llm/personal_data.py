"""Personal data in texts, found by form and then by context, in DataFrame operations alone.

Addresses and numbers of a strict form (`FORMS`) are found first and always
stay. Whole, they are the seeds of a bootstrap: the words before them become
lexical patterns, and other identifiers (runs with six digits or more that fit
no form, blanks between groups of digits included) share those patterns. Patterns and identifiers score each other in
turns: a pattern is as good as the share of known personal data among what it
introduces, an unknown identifier as likely as its patterns are good. Patterns
that end up confident and well supported then mark the identifiers behind them.
Secrets such as access keys are found by their contexts only.

Texts are read once; all later steps work on the small table of spans.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wxlake.llm.columns import read_table
from wxlake.workspace import stored

#: Kinds in order, each with a character that its texts must hold and its pattern. The patterns never give
#: characters back and start at the start of a run only, so that long runs take linear time; they match the same
#: spans as without either.
FORMS = {
    "email": ("@", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"),
    "ip": (".", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
    "card": ("", r"[0-9](?:[\x20-]?[0-9])++"),
    "phone": ("+", r"\+[0-9][\x20().0-9-]+[0-9]"),
}
KINDS = list(FORMS)
#: A kind of its own for passwords and access keys, which have no form that would prove them: long runs of letters and
#: digits are its seeds, and they count only behind words that introduce such runs again and again.
SECRET, SECRET_FORM = len(KINDS), r"^(?=.*[A-Za-z])[A-Za-z0-9]{20,}\z"
#: A run of identifier characters with a digit, and groups of digits behind it after a single blank or bracket.
IDENTIFIER = (r"(?<![A-Za-z0-9@._%+-])(?:\((?=[0-9]++\)\x20?[0-9]))?+[A-Za-z@._%+-]*+[0-9](?:[@._%+-]*+[A-Za-z0-9]++)*+"
              r"(?:\)?\x20?\(?[0-9]++(?:[.-][0-9]++)*+(?![A-Za-z0-9@_%+]))*+")
#: Printable ASCII, which all that has a form consists of, and private characters that stand for it in `marked`.
PLAIN = "".join(map(chr, range(0x20, 0x7F)))
MARKED = "".join(map(chr, range(0xE000, 0xE000 + len(PLAIN))))
_SPAN = "struct<kind: int, start: int, end: int>"
_FOUND = "array<struct<start: int, end: int, value: string, before: string>>"


def matches(text: Column, pattern: str) -> Column:
    """All matches with start and end in code points, the match, and up to 60 characters between it and the last one."""
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value"))

    def add(found: Column, part: Column) -> Column:
        start = found["at"] + F.length(part["gap"])
        end = start + F.length(part["value"])
        own = F.struct(start.alias("start"), end.alias("end"), part["value"].alias("value"),
                       F.substring(part["gap"], -60, 60).alias("before"))
        return F.struct(end.alias("at"), F.when(end.isNull(), found["all"]).otherwise(F.concat(found["all"], F.array(own))).alias("all"))

    def add_block(found: Column, block: Column) -> Column:
        own = F.aggregate(block, F.struct(found["at"].alias("at"), F.array().cast(_FOUND).alias("all")), add)
        return F.struct(own["at"].alias("at"), F.concat(found["all"], F.array(own["all"])).alias("all"))

    def locate(parts: Column) -> Column:
        # In blocks, since each step copies what its array holds already.
        width = F.ceil(F.sqrt(F.size(parts))).cast("int")
        blocks = F.transform(F.sequence(F.lit(0), width - 1), lambda k: F.slice(parts, k * width + 1, width))
        empty = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{_FOUND}>").alias("all"))
        return F.flatten(F.aggregate(blocks, empty, add_block, lambda found: found["all"]))

    # As the only element of an array the parts are worked out once, not for every block.
    return F.get(F.transform(F.array(parts), locate), F.lit(0))


def passes_luhn(digits: Column) -> Column:
    """Whether the check digit of a card number is right."""
    def weighed(at: Column) -> Column:
        digit = F.substring(digits, -at, F.lit(1)).cast("int")
        return F.when(at % 2 == 1, digit).otherwise(digit * 2 - F.when(digit > 4, 9).otherwise(0))

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), lambda total, at: total + weighed(at)) % 10 == 0


def is_valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return value.rlike(r"^0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])){3}\z")
    if kind == "card":
        return F.when(F.length(digits).between(12, 19), passes_luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def _spans_of_form(text: Column, kind: str) -> Column:
    number, (sign, pattern) = KINDS.index(kind), FORMS[kind]
    valid = F.filter(matches(text, pattern), lambda m: is_valid(kind, m["value"]))
    spans = F.transform(valid, lambda m: F.struct(F.lit(number).alias("kind"), m["start"].alias("start"), m["end"].alias("end")))
    may_have = text.contains(sign) if kind == "email" else text.contains(sign) & text.rlike("[0-9]")
    return F.when(may_have, spans).otherwise(F.array().cast(f"array<{_SPAN}>"))


def spans_by_form(text: Column) -> Column:
    """Spans of every kind, by start, then kind."""
    return _in_order(F.concat(*(_spans_of_form(text, kind) for kind in KINDS)))


def _in_order(spans: Column) -> Column:
    keyed = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end"))))
    return F.transform(keyed, lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))


def marked(text: Column, known: Column) -> Column:
    """``text`` with the characters of its known spans replaced by those of `MARKED`, so that no other match runs into them."""
    def marks(kind: str) -> Callable[[Column], Column]:
        pattern = FORMS[kind][1]

        def piece(m: Column) -> Column:
            value = F.when(is_valid(kind, m["value"]), F.translate(m["value"], PLAIN, MARKED)).otherwise(m["value"])
            return F.concat(m["gap"], F.coalesce(value, F.lit("")))

        def mark(text: Column) -> Column:
            parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value"))
            has_kind = F.exists(known, lambda s: s["kind"] == KINDS.index(kind))
            return F.when(has_kind, F.array_join(F.transform(parts, piece), "")).otherwise(text)

        return mark

    # Those that can hold others come first.
    for kind in ("email", "phone", "ip", "card"):
        # As the only element of an array the text is worked out once.
        text = F.get(F.transform(F.array(text), marks(kind)), F.lit(0))
    return text


def identifiers(text: Column, known: Column) -> Column:
    """The known spans and other identifiers, with the kind of the known ones and the pattern before each.

    The pattern is the last word before the identifier with what follows it, in lower case.
    """
    every = matches(marked(text, known), f"[{MARKED[0]}-{MARKED[-1]}]++|{IDENTIFIER}")
    found = F.filter(every, lambda m: m["before"].rlike(r"\p{L}"))
    return F.transform(found, lambda m: F.struct(
        m["start"].alias("start"), m["end"].alias("end"), F.translate(m["value"], MARKED, PLAIN).alias("value"),
        F.lower(F.regexp_extract(m["before"], r"(\p{L}++[^\p{L}]*+)\z", 1)).alias("pattern"),
        F.get(F.filter(known, lambda s: (s["start"] < m["end"]) & (s["end"] > m["start"])), F.lit(0))["kind"].alias("kind")))


def confident_patterns(seen: DataFrame, rounds: int, confidence: float, support: int) -> DataFrame:
    """``pattern, kind, trust`` of the patterns that introduce personal data of one kind.

    ``seen`` has ``pattern, value, kind`` (null where unknown).
    """
    edges = stored(seen.groupBy("pattern", "value").agg(F.min("kind").alias("seed")), "pattern-graph")
    degree = edges.groupBy("pattern").agg(F.count("*").alias("values"))
    scores = edges.where("seed IS NOT NULL").select("value", F.col("seed").alias("kind"), F.lit(1.0).alias("score")).distinct()
    for turn in range(rounds):
        trust = (
            edges.select("pattern", "value").join(scores, "value")
            .groupBy("pattern", "kind").agg(F.sum("score").alias("known"), F.count_if(F.col("score") == 1.0).alias("seeds"))
            .join(degree, "pattern")
            .select("pattern", "kind", (F.col("known") / F.col("values")).alias("trust"), "seeds")
        )
        if turn < rounds - 1:
            # Chance that not all of its patterns are wrong about it.
            wrong = F.exp(F.sum(F.log(F.greatest(1 - F.col("trust"), F.lit(1e-6)))))
            guessed = edges.where("seed IS NULL").join(trust, "pattern").groupBy("value", "kind") \
                .agg(F.least(1 - wrong, F.lit(0.99)).alias("score"))
            scores = edges.where("seed IS NOT NULL").select("value", F.col("seed").alias("kind"), F.lit(1.0).alias("score")) \
                .distinct().unionByName(guessed)
    return trust.where((F.col("trust") >= confidence) & (F.col("seeds") >= support)).select("pattern", "kind", "trust")


def find_personal_data(docs: DataFrame, rounds: int = 2, confidence: float = 0.8, support: int = 5,
                       id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per input row: the id column, ``by_form`` and ``spans``.

    Both are arrays of ``kind`` (its place in `KINDS`, or `SECRET`), ``start`` and ``end`` in
    code points, end exclusive, by start, then kind. ``spans`` adds to
    ``by_form`` what the patterns found. Null and empty texts have none.
    Rows with equal or null ids are kept apart.
    """
    text = F.col("text")
    read = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text")) \
        .withColumn("by_form", spans_by_form(text))
    may_have = text.rlike("[0-9]") | (F.size("by_form") > 0)
    found = stored(read.select(
        F.monotonically_increasing_id().alias("row"), "id", "by_form",
        F.when(may_have, identifiers(text, F.col("by_form"))).alias("identifiers")), "spans")
    seen = found.select("row", F.inline("identifiers")).where("pattern != ''")
    secret = F.col("value").rlike(SECRET_FORM)
    seeds = seen.withColumn("kind", F.coalesce("kind", F.when(secret, SECRET)))
    patterns = confident_patterns(seeds, rounds, confidence, support)
    unknown = seen.where(F.col("kind").isNull() & (secret | (F.length(F.regexp_replace("value", "[^0-9]", "")) >= 6))).drop("kind")
    best = unknown.join(patterns, "pattern").groupBy("row", "start", "end").agg(F.max_by("kind", F.struct("trust", -F.col("kind"))).alias("kind"))
    added = best.groupBy("row").agg(F.collect_list(F.struct("kind", "start", "end")).alias("added"))
    return found.join(added, "row", "left").select(
        F.col("id").alias(id_column), "by_form",
        F.when(F.col("added").isNull(), F.col("by_form")).otherwise(_in_order(F.concat("by_form", "added"))).alias("spans"))


def _count_of(kind: str) -> Column:
    return F.size(F.filter("by_form", lambda s: s["kind"] == KINDS.index(kind))).cast("long").alias(f"n_{kind}")


def _listed(spans: str) -> Column:
    names = F.array(*map(F.lit, [*KINDS, "secret"]))
    return F.array_join(F.transform(F.col(spans), lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def run_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of each kind found by form in every document, a hash of those spans, and the list of all spans."""
    found = find_personal_data(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", *map(_count_of, KINDS), F.sha2(_listed("by_form"), 256).alias("base_sha256"), _listed("spans").alias("spans"))
