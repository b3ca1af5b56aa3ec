"""Secrets in texts: known forms, and strings that look random.

Known forms are assignments to names such as `password`, access key ids, and long
hexadecimal strings. In addition, every run of key-like characters is read with a
sliding window. The Shannon entropy of the window's characters is kept up as it
moves: only the counts of the character that enters and of the one that leaves
change. A run is reported when a window reaches the limit of its character class.
Runs on the allow-list (identifiers in the UUID form, words without digits, numbers)
are suppressed, and pieces between separators that call themselves examples are not
read. Letters whose case changes as it does not in words are no words. Where a known form covers part of a run, the parts
beside it are judged as runs of their own.

Everything is Spark SQL functions on one row at a time; nothing is shuffled.
Places count code points from 0, ends are exclusive. Null and empty texts have no
secrets. Repeated rows are scanned each. The added columns replace columns of the
same names; other columns are kept.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "entropy")
ASSIGNMENT = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
LEAST_VALUE = 8
ACCESS_KEY = r"AKIA[A-Z0-9]{12,}"
HEX = r"[0-9a-f]{32,}"

WINDOW = 20
RUN = rf"[A-Za-z0-9+/_=-]{{{WINDOW},}}"
# Windows that start in the same stretch of a run are read together; stretches overlap, so that no window is cut.
STRETCH = 200
STRETCHES = rf"(?=(.{{{WINDOW},{STRETCH + WINDOW - 1}}})).{{1,{STRETCH}}}"
# The counts of a window are a text with one place for each character from "+" to "z"; the letter there is as far from
# NONE as the character is frequent.
BEFORE_FIRST, PLACES, NONE = ord("+") - 1, ord("z") - ord("+") + 1, "A"
# Least entropy of a window, in bits per character, by character class.
HEX_CLASS, HEX_BITS = r"^[0-9a-fA-F]+$", 3.0
ONE_CASE_CLASS, ONE_CASE_BITS = r"^([0-9a-z+/_=-]+|[0-9A-Z+/_=-]+)$", 3.5
MIXED_BITS = 3.7
# In words, a capital after a small letter begins a new word.
ALLOWED = (r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$|^[0-9+/_=-]+$"
           r"|^(?!.*[a-z][A-Z](?![a-z]{2}))[A-Za-z+/_=-]*[0-9]{0,4}$")
EXAMPLE = r"(?<![A-Za-z0-9+])[A-Za-z0-9+]*?(?i:example|placeholder|changeme)[A-Za-z0-9+]*"
SPAN = "array<struct<start:int,rank:int,end:int>>"


def spans(text: Column, pattern: str, rank: int, kept: Column | None = None) -> Column:
    """Places of all matches: the pieces between matches and the matches add up to the text."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.split(text, pattern, -1)
    empty = F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("spans"))

    def step(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["between"])
        end = start + F.length(pair["found"])
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    pairs = F.filter(F.arrays_zip(between.alias("between"), found.alias("found")), lambda p: p["found"].isNotNull())
    placed = F.aggregate(pairs, empty, step)["spans"]
    if kept is not None:
        placed = F.filter(placed, lambda span, k: F.get(kept, k))
    return F.when(text.rlike(pattern), placed).otherwise(F.array().cast(SPAN))


def bits(count: Column) -> Column:
    return F.when(count > 0, count * F.log2(count)).otherwise(0.0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """The body with a value that is worked out once, however often the body names it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def changed(window: Column, letter: Column, change: int) -> Column:
    """The window's counts and their sum of count * log2(count) after a letter enters (1) or leaves (-1)."""
    place = F.ascii(letter) - F.lit(BEFORE_FIRST)

    def counted(count: Column) -> Column:
        after = count + F.lit(change)
        return F.struct(F.overlay(window["counts"], F.char(after + F.lit(ord(NONE))), place, F.lit(1)).alias("counts"),
                        (window["total"] + bits(after) - bits(count)).alias("total"))

    return let(F.ascii(F.substring(window["counts"], place, F.lit(1))) - F.lit(ord(NONE)), counted)


def highest_entropy(run: Column) -> Column:
    """Highest entropy of a window of the run, by counts that are kept while characters enter and leave."""
    def moves(letters: Column) -> Column:
        return F.transform(letters, lambda letter, k: F.struct(
            letter.alias("entering"), F.get(letters, k - WINDOW).alias("leaving"), (k >= WINDOW - 1).alias("full")))

    def step(state: Column, move: Column) -> Column:
        rest = F.when(move["leaving"].isNull(), state["window"]).otherwise(changed(state["window"], move["leaving"], -1))

        def with_entropy(window: Column) -> Column:
            entropy = F.when(move["full"], F.log2(F.lit(float(WINDOW))) - window["total"] / WINDOW).otherwise(0.0)
            return F.struct(window.alias("window"), F.greatest(state["most"], entropy).alias("most"))

        return let(let(rest, lambda window: changed(window, move["entering"], 1)), with_entropy)

    nothing = F.struct(F.lit(NONE * PLACES).alias("counts"), F.lit(0.0).alias("total"))
    start = F.struct(nothing.alias("window"), F.lit(0.0).alias("most"))
    return F.aggregate(let(F.split(run, ""), moves), start, step)["most"]


def looks_random(run: Column) -> Column:
    least = F.when(run.rlike(HEX_CLASS), HEX_BITS).when(run.rlike(ONE_CASE_CLASS), ONE_CASE_BITS).otherwise(MIXED_BITS)
    stretches = F.regexp_extract_all(run, F.lit(STRETCHES), F.lit(1))
    # The limit is an array of one, so that it is worked out once and not for every stretch.
    reached = F.exists(F.array(least), lambda limit: F.exists(stretches, lambda part: highest_entropy(part) >= limit))
    return F.when(run.rlike(ALLOWED), False).otherwise(reached)


def uncovered(run: Column, known: Column) -> Column:
    """The parts of a run (span, text) that no known form covers and that fill a window, each with its text to judge."""
    span = run["span"]

    def judged(part: Column) -> Column:
        text = F.substring(run["text"], part["start"] - span["start"] + 1, part["end"] - part["start"])
        return F.regexp_replace(text, EXAMPLE, "")

    def part(start: Column, end: Column) -> Column:
        return F.array(F.struct(start.alias("start"), F.lit(KINDS.index("entropy")).alias("rank"), end.alias("end")))

    def step(state: Column, form: Column) -> Column:
        return F.struct(F.greatest(state["at"], form["end"]).alias("at"),
                        F.concat(state["parts"], part(state["at"], form["start"])).alias("parts"))

    start = F.struct(span["start"].alias("at"), F.array().cast(SPAN).alias("parts"))
    inside = F.filter(known, lambda form: (form["start"] < span["end"]) & (span["start"] < form["end"]))
    parts = F.aggregate(inside, start, step, lambda state: F.concat(state["parts"], part(state["at"], span["end"])))
    return F.transform(
        F.filter(parts, lambda s: s["end"] - s["start"] >= WINDOW),
        lambda s: F.struct(s.alias("span"), judged(s).alias("text")))


def number_of(column: str, kind: str) -> Column:
    """How many spans of a kind a column of spans has."""
    return F.size(F.filter(column, lambda span: span["rank"] == KINDS.index(kind))).cast("long")


def named(found: Column) -> Column:
    """kind:start:end of each span, comma-joined."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", F.get(names, s["rank"]), s["start"], s["end"])), ",")


def scan(docs: DataFrame) -> DataFrame:
    """The documents with `known` and `secrets`: sorted spans of known forms, and of all secrets."""
    text = F.coalesce("text", F.lit(""))
    values = F.transform(F.regexp_extract_all(text, F.lit(ASSIGNMENT), F.lit(2)), lambda v: F.length(v) >= LEAST_VALUE)
    known = F.array_sort(F.concat(spans(text, ASSIGNMENT, 0, values), spans(text, ACCESS_KEY, 1), spans(text, HEX, 2)))
    runs = F.arrays_zip(spans(text, RUN, 3).alias("span"), F.regexp_extract_all(text, F.lit(RUN), F.lit(0)).alias("text"))
    parts = F.flatten(F.transform(runs, lambda run: uncovered(run, F.col("known"))))
    random = F.transform(F.filter(parts, lambda part: looks_random(part["text"])), lambda part: part["span"])
    return docs.withColumn("known", known).withColumn("secrets", F.array_sort(F.concat("known", random)))


def without_secrets(docs: DataFrame, mark: str = "[secret]") -> DataFrame:
    """The documents with every secret replaced by a mark, and n_chars brought up to date."""
    columns, text = docs.columns, F.col("text")

    def step(state: Column, span: Column) -> Column:
        between = F.substring(text, state["at"] + 1, span["start"] - state["at"])
        written = F.when(span["start"] >= state["at"], F.concat(state["written"], between, F.lit(mark))).otherwise(state["written"])
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), written.alias("written"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("written"))
    rest = F.aggregate("secrets", start, step, lambda s: F.concat(s["written"], F.substring(text, s["at"] + 1, F.length(text))))
    # Columns of the documents that are named like the found spans are kept aside.
    aside = {name: f"_own_{name}" for name in ("known", "secrets") if name in columns}
    cleaned = scan(docs.withColumnsRenamed(aside)).withColumn("text", F.when(F.size("secrets") > 0, rest).otherwise(text))
    if "n_chars" in columns:
        cleaned = cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cleaned.drop("known", "secrets").withColumnsRenamed({kept: name for name, kept in aside.items()}).select(*columns)
