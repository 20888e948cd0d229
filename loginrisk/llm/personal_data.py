"""Personal data in texts: fixed forms, and what stands where they usually stand.

Electronic addresses, network addresses, card and telephone numbers are found
by their forms. These seeds teach patterns: the two words before an entity, or
the one between it and the start of its line. A graph joins patterns to the values seen after them, and scores pass along it a
few times: a pattern is as good as its values, a value as good as its other
patterns. Word pairs that mostly precede ordinary words teach nothing. Sure
patterns then find values that look alike but miss the strict form, such
as a telephone number without a country code. All of it runs as native
expressions and joins.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loginrisk.llm.tables import saved
from loginrisk.runtime import run_dir, write_table

#: Strict forms. Possessive loops and the checks of the character before keep each linear in the text.
FORMS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: What a text must hold for a form to be worth a search.
HINTS = {"email": "@", "phone": "+"}
#: Looser forms of whole words that sure patterns may find.
LOOSE = {
    "email": r"^[^@]+@[^@]+$",
    "ip": r"^[0-9]{1,3}([.:][0-9]{1,3}){3}(:[0-9]+)?$",
    "card": r"^[0-9Xx*-]*[0-9]{4}[0-9Xx*-]{8,}$|^(?:[0-9][\x20.-]?){13,19}$",
    "phone": r"^\(?[0-9][0-9().-]{5,}[0-9]$|^(?=(?:[^0-9]?[^0-9]?[0-9]){7,15}$)\(?[0-9][\x20().0-9-]+$",
}
CANDIDATE = r"(?<!\S)(?=[^\s0-9@]*+[0-9@])\S{3,}+"
#: Groups of digits with single spaces, dots, hyphens or brackets between them, and one space at least.
#: No loose form has over 19 digits, and so none has over ten groups.
SPACED = (r"(?<!\S)(?=[0-9().-]{1,48}\x20\(?[0-9])\(?+[0-9]++\)?+(?:[\x20.-]?+\(?+[0-9]{2,}+\)?+){1,9}+"
          r"(?=[^\w\s]*+(?:\s|$))")
KINDS = list(FORMS)
#: A sure pattern has this score and this many different seeds.
MIN_SCORE, MIN_SEEDS, ROUNDS = 0.8, 3, 3
#: In so large a part of all its places, a sure pattern stands before an entity or what looks like one.
MIN_SHARE = 0.8
#: One document in so many is counted first, which rules out most ordinary word pairs.
FIRST_PART = 64
#: A pattern has no more blanks than this between and around its words.
_CONTEXT_BLANKS = 9


def _occurrences(text: Column, form: str, kind: str) -> Column:
    """All matches of ``form`` as structs: kind, start, end (code points, end exclusive), value and the text before."""
    values, gaps = F.regexp_extract_all(text, F.lit(form), F.lit(0)), F.split(text, form, -1)
    found = F.arrays_zip(values.alias("value"), F.slice(gaps, F.lit(1), F.size(values)).alias("gap"))

    def add(before, x):
        start = F.coalesce(F.try_element_at(before, F.lit(-1))["end"], F.lit(0)) + F.char_length(x["gap"])
        # A text begins like any other line.
        gap = F.concat(F.when(F.size(before) == 0, "\n").otherwise(""), x["gap"])
        return F.concat(before, F.array(F.struct(
            F.lit(kind).alias("kind"), start.alias("start"), (start + F.char_length(x["value"])).alias("end"),
            x["value"].alias("value"), F.substring_index(gap, " ", -1 - _CONTEXT_BLANKS).alias("before"))))

    return F.aggregate(found, F.lit([]).cast(_SPANS), add)


_SPANS = "array<struct<kind: string, start: int, end: int, value: string, before: string>>"


def _luhn(digits: Column) -> Column:
    """Whether a string of digits passes the card numbers' check sum."""
    turned = F.filter(F.split(F.reverse(digits), ""), lambda d: d != "")
    doubled = F.transform(turned, lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(
        d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0)))
    return F.aggregate(doubled, F.lit(0), lambda a, x: a + x) % 10 == 0


def _valid(kind: str) -> Callable[[Column], Column]:
    return lambda found: _holds(kind, found["value"])


def _holds(kind: str, value: Column) -> Column:
    """Whether a match of a strict form is one: the checks that a pattern can't make."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda part: F.regexp_replace(part, "^0+(?=.)", "").rlike("^[0-9]{1,3}$")
                        & (F.right(part, F.lit(3)).cast("int") <= 255))
    if kind == "card":
        return F.when(F.char_length(digits).between(13, 19), _luhn(digits)).otherwise(False)
    return F.char_length(digits).between(9, 15) if kind == "phone" else F.lit(True)


def _fixed(text: Column) -> Column:
    """All strict finds of a text, by kind as listed and then by start."""
    none = F.lit([]).cast(_SPANS)
    kinds = []
    for kind, form in FORMS.items():
        likely = F.contains(text, F.lit(HINTS[kind])) if kind in HINTS else text.rlike("[0-9][0-9. -]*[0-9]")
        found = F.filter(_occurrences(text, form, kind), _valid(kind))
        kinds.append(F.when(likely, found).otherwise(none))
    return F.concat(*kinds)


def _pattern(before: Column) -> Column:
    """The two words before a value, or a line's only word before it, or null: other values and line ends separate."""
    lower = F.lower(before)
    words = F.regexp_extract(lower, r"(?:^|[^\p{L}])(\p{L}++[^\p{L}\n0-9]{1,3}+\p{L}++)[^\p{L}\n0-9]{1,4}+$", 1)
    first = F.regexp_extract(lower, r"\n[^\p{L}\n0-9]{0,4}+(\p{L}++)[^\p{L}\n0-9]{1,4}+$", 1)
    return F.when(words != "", F.regexp_replace(words, r"[^\p{L}]+", " ")).when(first != "", F.concat(F.lit("\n"), first))


def _all_patterns(text: Column) -> Column:
    """What ``_pattern`` gives before every word or number of a text."""
    lower = F.concat(F.lit("\n"), F.lower(text))
    pairs = F.regexp_extract_all(lower, F.lit(
        r"(?<!\p{L})(?=(\p{L}++[^\p{L}\n0-9]{1,3}+\p{L}++)[^\p{L}\n0-9]{1,6}+[\p{L}0-9])"), F.lit(1))
    firsts = F.regexp_extract_all(lower, F.lit(r"\n[^\p{L}\n0-9]{0,4}+(\p{L}++)[^\p{L}\n0-9]{1,6}+[\p{L}0-9]"), F.lit(1))
    return F.concat(F.transform(pairs, lambda x: F.regexp_replace(x, r"[^\p{L}]+", " ")),
                    F.transform(firsts, lambda x: F.concat(F.lit("\n"), x)))


def _sure_patterns(seen: DataFrame, texts: DataFrame) -> DataFrame:
    """Score the graph of patterns and values in ``seen``; return sure (kind, pattern).

    ``seen`` has kind, pattern, value, seed and ``part``, which adds up to one
    for each place. ``texts`` (text) tells how often a pattern stands anywhere.
    """
    spark = seen.sparkSession
    edges = write_table(seen.groupBy("kind", "pattern", "value").agg(F.max("seed").alias("seed"), F.sum("part").alias("places")),
                        run_dir(spark, "pattern-graph"))
    size = edges.count()
    scored = edges.withColumn("score", F.col("seed").cast("double"))
    for _ in range(ROUNDS):
        patterns = saved(scored.groupBy("kind", "pattern").agg(F.avg("score").alias("trust")), "pattern-trust", size)
        doubts = edges.join(patterns, ["kind", "pattern"]).select(
            "kind", "pattern", "value", "seed", F.log(F.greatest(1 - F.col("trust"), F.lit(1e-6))).alias("doubt"))
        values = saved(doubts.groupBy("kind", "value").agg(F.sum("doubt").alias("doubts")), "value-doubts", size)
        # Without the pattern's own word for it, or a pattern would confirm itself.
        others = 1 - F.exp(F.least(F.col("doubts") - F.col("doubt"), F.lit(0.0)))
        scored = saved(doubts.join(values, ["kind", "value"]).select(
            "kind", "pattern", "value", "seed", F.when(F.col("seed") == 1, F.lit(1.0)).otherwise(others).alias("score")),
            "pattern-scores", size)
    good = saved(scored.groupBy("kind", "pattern").agg(F.avg("score").alias("trust"), F.sum("seed").alias("seeds"))
                 .filter((F.col("trust") >= MIN_SCORE) & (F.col("seeds") >= MIN_SEEDS))
                 .join(edges.groupBy("pattern").agg(F.sum("places").alias("places")), "pattern")
                 .select("kind", "pattern", "places"), "good-patterns", size)
    # A part of the documents can hold too many other places of a pattern already; few patterns are left for the whole count.
    for part in (FIRST_PART, 1):
        if good.isEmpty():
            break
        counted = (texts.filter(F.pmod(F.xxhash64("text"), F.lit(part)) == 0)
                   .select(F.explode(_all_patterns(F.col("text"))).alias("pattern"))
                   .join(good.select("pattern").distinct(), "pattern", "left_semi").groupBy("pattern").count())
        good = saved(good.join(counted, "pattern", "left")
                     .filter(F.col("places") >= MIN_SHARE * F.coalesce("count", F.lit(0)))
                     .select("kind", "pattern", "places"), "sure-patterns", size)
    return good.select("kind", "pattern")


def _found(docs: DataFrame, text_col: str, keep: list[str]) -> DataFrame:
    """Rows of ``doc`` (a struct of the columns ``keep``), ``fixed`` and ``spans`` (fixed and learned finds)."""
    spark = docs.sparkSession
    text = F.coalesce(F.col(text_col), F.lit(""))
    none = F.lit([]).cast(_SPANS)
    spaced = F.when(text.rlike(r"[0-9]\)?\x20\(?[0-9]"), _occurrences(text, SPACED, "")).otherwise(none)
    single = F.when(text.rlike("[0-9@]"), _occurrences(text, CANDIDATE, "")).otherwise(none)
    # A word that begins a longer run of digits that looks like an entity is part of it.
    runs = F.filter(spaced, lambda x: F.exists(F.array(F.lit(LOOSE["card"]), F.lit(LOOSE["phone"])), lambda form: F.regexp_like(
        F.regexp_replace(x["value"], r"\)$", ""), form)))
    words = F.transform(F.array(F.struct(runs.alias("runs"), single.alias("single"))), lambda x: F.concat(
        x["runs"], F.filter(x["single"], lambda w: ~F.exists(x["runs"], lambda y: y["start"] == w["start"]))))[0]
    scanned = write_table(docs.select(
        F.monotonically_increasing_id().alias("row"), F.struct(*keep).alias("doc"), _fixed(text).alias("fixed"),
        words.alias("words")), run_dir(spark, "personal-data"))

    seeds = scanned.select(F.explode("fixed").alias("x")).select(
        "x.kind", _pattern(F.col("x.before")).alias("pattern"), "x.value", F.lit(1).alias("seed"), F.lit(1.0).alias("part"))
    apart = F.filter("words", lambda w: ~F.exists(
        "fixed", lambda x: (x["start"] < w["end"]) & (w["start"] < x["end"])))
    tests = F.array(*[F.struct(F.lit(k).alias("kind"), F.lit(form).alias("form")) for k, form in LOOSE.items()])
    # Without opening brackets and quotes before and anything but letters and digits after.
    core = F.regexp_replace(F.regexp_replace("x.value", r"^(?:[\"'<\[]|\((?![0-9]+\)))++", ""),
                            r"(?:^|(?<=[A-Za-z0-9]))[^A-Za-z0-9]++$", "")
    loose = (scanned.filter(F.size("words") > 0).select("row", F.explode(apart).alias("x"))
             .select("row", "x.*", core.alias("core")).drop("kind").filter("core != ''")
             .withColumn("fits", F.filter(tests, lambda t: F.regexp_like(F.col("core"), t["form"])))
             .select("*", F.explode("fits").alias("t"))
             .select("row", (1 / F.size("fits")).alias("part"), "t.kind", _pattern(F.col("before")).alias("pattern"), F.col("core").alias("value"),
                     (F.col("start") + F.instr("value", F.col("core")) - 1).alias("start"))
             .filter("pattern IS NOT NULL"))
    seen = seeds.filter("pattern IS NOT NULL").union(
        loose.select("kind", "pattern", "value", F.lit(0), "part"))
    learned = loose.join(_sure_patterns(seen, docs.select(text.alias("text"))), ["kind", "pattern"]).groupBy("row").agg(F.collect_set(F.struct(
        "kind", "start", (F.col("start") + F.char_length("value")).alias("end"))).alias("learned"))
    learned = write_table(learned, run_dir(spark, "learned-spans"))

    def place(x):
        return F.struct(F.array_position(F.lit(KINDS), x["kind"]).alias("rank"), x["start"].alias("start"),
                        x["end"].alias("end"), x["kind"].alias("kind"))

    fixed, more = F.transform("fixed", place), F.transform("learned", place)
    return scanned.join(learned, "row", "left").select(
        "doc", fixed.alias("fixed"), F.sort_array(F.when(F.col("learned").isNull(), fixed).otherwise(
            F.concat(fixed, more))).alias("spans"))


def find(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``fixed`` (finds by form) and ``spans`` (those and the learned ones).

    Both are arrays of structs with ``kind``, ``start`` and ``end`` in code
    points, ordered by kind as in ``KINDS`` and then by start. Null and empty
    texts have none. Repeated rows give repeated results.
    """
    return _found(docs, text_col, [id_col]).select(f"doc.{id_col}", "fixed", "spans")


def redact(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The same rows and columns, with each find in the text replaced by its kind, such as ``<EMAIL>``.

    Finds that overlap are replaced together. Null texts stay null.
    """
    text = F.col(f"doc.{text_col}")
    ordered = F.array_sort("spans", lambda a, b: F.when(a["start"] == b["start"], b["end"] - a["end"]).otherwise(
        a["start"] - b["start"]))
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))

    def cut(done, x):
        fresh = F.concat(done["text"], F.substring(text, done["at"] + 1, x["start"] - done["at"]),
                         F.lit("<"), F.upper(x["kind"]), F.lit(">"))
        return F.struct(F.greatest(done["at"], x["end"]).alias("at"),
                        F.when(x["start"] >= done["at"], fresh).otherwise(done["text"]).alias("text"))

    clean = F.aggregate(ordered, start, cut, lambda done: F.concat(
        done["text"], F.substring(text, done["at"] + 1, F.char_length(text))))
    out = _found(docs, text_col, docs.columns)
    return out.select(*[F.when(F.size("spans") > 0, clean).otherwise(text).alias(c) if c == text_col
                        else F.col(f"doc.{c}") for c in docs.columns])


def count_of(spans: str, kind: str) -> Column:
    return F.size(F.filter(spans, lambda x: x["kind"] == kind)).cast("long")
