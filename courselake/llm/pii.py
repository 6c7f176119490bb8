"""Removes personal data and the words that give it away.

Addresses, card and phone numbers are found by pattern. Other words of the document can disclose them
as well: co-occurrence over the whole corpus tells how much of the information about a protected value
a word carries (pointwise mutual information over the value's own information content). Most values
are rare, so the parts that they share with others count too: the name and the domain of an address,
the leading digits of a number. Words above the disclosure threshold are generalised to their kind,
those that give away everything are removed.
Everything is built-in SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courselake.llm.common import read_table, staged

# The patterns match what plain greedy ones would; look-behinds and possessive repeats keep them linear on long runs.
_MAIL = r"[A-Za-z0-9._%+-]"
PATTERNS = {
    "email": rf"(?:(?<!{_MAIL})|\G){_MAIL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){15,18}+(?![ -]?[0-9])",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
_OCTETS = r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|$)){4}$"
TERM = "term"
_SPLIT = r"[^\p{L}\p{N}]+"
_SPANS = "array<struct<start:int,end:int,value:string>>"


def matches(text: Column, pattern: str | Column) -> Column:
    """All matches as (start, end, value), in code points: the lengths of matches and of the texts between add up."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    parts = F.filter(F.zip_with(found, F.split(text, pattern, -1), lambda value, before: F.struct(
        value.alias("value"), F.length(before).alias("gap"))), lambda p: p["value"].isNotNull())
    start = F.struct(F.lit(0).alias("at"), F.array().cast(_SPANS).alias("spans"))

    def add(state: Column, part: Column) -> Column:
        begin = state["at"] + part["gap"]
        end = begin + F.length(part["value"])
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(F.struct(
            begin.alias("start"), end.alias("end"), part["value"].alias("value")))).alias("spans"))

    return F.when(F.regexp_like(text, F.lit(pattern)), F.aggregate(parts, start, add, lambda s: s["spans"])).otherwise(
        F.array().cast(_SPANS))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


_CHECKS = {
    "email": lambda v: F.lit(True), "ip": lambda v: F.regexp_like(v, F.lit(_OCTETS)),
    "card": lambda v: F.call_function("luhn_check", _digits(v)), "phone": lambda v: F.length(_digits(v)).between(8, 15),
}


def _checked(spans: Column, kind: str) -> Column:
    return F.filter(spans, lambda s: _CHECKS[kind](s["value"]))


def _of_kind(spans: Column, kind: str) -> Column:
    return F.filter(spans, lambda s: s["kind"] == kind)


def _tagged(spans: Column, kind: str) -> Column:
    return F.transform(spans, lambda s: F.struct(F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end"),
                                                 s["value"].alias("value"), F.lit(0.0).alias("disclosure")))


def _entities(span: Column) -> Column:
    """The value and the parts of it that others share."""
    value, digits = F.lower(span["value"]), _digits(span["value"])
    name = F.regexp_replace(F.substring_index(value, "@", 1), "[^a-z]+$", "")
    shared = F.when(span["kind"] == "email", F.array(F.concat(name, F.lit("@")), F.concat(F.lit("@"), F.substring_index(value, "@", -1))))
    shared = shared.when(span["kind"] == "ip", F.array(F.concat(F.lit("ip "), F.substring_index(value, ".", 3))))
    shared = shared.when(span["kind"] == "card", F.array(F.concat(F.lit("card "), F.substring(digits, 1, 6))))
    shared = shared.otherwise(F.array(F.concat(F.lit("phone "), F.regexp_replace(digits, "[0-9]{4}$", ""))))
    return F.concat(F.array(value), F.filter(shared, lambda e: e != "@"))


def _words(text: Column) -> Column:
    return F.filter(F.array_distinct(F.split(F.lower(text), _SPLIT)), lambda w: w != "")


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", reach: int = 60,
                       contexts: int = 3, generalise_at: float = 0.8, remove_at: float = 0.999) -> DataFrame:
    """``doc_id``, ``text_hash`` and ``spans`` (kind, start, end, value, disclosure) of every document.

    Spans come by kind (email, ip, card, phone, term), then by start; offsets are code points, ends
    exclusive. A term is a word anywhere in a document with a protected value whose disclosure of the
    value, or of a part that it shares with others, reaches ``generalise_at``. It must have been seen
    with it in at least ``contexts`` documents that differ within ``reach`` characters of the value (so
    copies of one text prove nothing), and more often than chance explains. From ``remove_at`` on it has
    the value ``null`` and is to be removed altogether. Null texts count as empty.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(docs[id_col].alias("doc_id"), docs[text_col].alias("text")).withColumn("text", text)
    terms = rows.select(F.explode(_words(F.col("text"))).alias("term")).groupBy("term").agg(
        F.count(F.lit(1)).alias("with_term")).where(F.col("with_term") >= contexts)
    for kind, pattern in PATTERNS.items():
        rows = rows.withColumn(kind, _tagged(_checked(matches(F.col("text"), pattern), kind), kind))
    rows = rows.withColumn("base", F.concat(*PATTERNS))
    around = F.transform("base", lambda s: F.struct(_entities(s).alias("entities"), F.xxhash64(F.substring(
        F.col("text"), F.greatest(s["start"] - reach, F.lit(0)) + 1, s["end"] - s["start"] + 2 * reach)).alias("surrounding")))
    base = staged(rows.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.xxhash64("text").alias("text_hash"), "base",
                              around.alias("around"), F.when(F.size("base") > 0, F.col("text")).alias("text")), "personal")
    total = F.lit(float(base.count()))

    near = base.select("row", F.inline("around")).select("row", "surrounding", F.explode("entities").alias("entity"))
    near = near.groupBy("row", "entity").agg(F.min("surrounding").alias("surrounding"))
    entities = near.groupBy("entity", "surrounding").agg(F.count(F.lit(1)).alias("n")).groupBy("entity").agg(
        F.sum("n").alias("with_entity"), F.count(F.lit(1)).alias("seen")).where(F.col("seen") >= contexts).drop("seen")
    held = near.join(entities, "entity").groupBy("row").agg(
        F.collect_list(F.struct("entity", "with_entity", "surrounding")).alias("held"))
    pairs = staged(base.select("row", "text").join(held, "row").select("row", "held", F.explode(_words(F.col("text"))).alias("term")).join(
        terms, "term").select("row", "term", "with_term", F.inline("held")), "pairs")
    joint = pairs.groupBy("entity", "term", "surrounding").agg(
        F.count(F.lit(1)).alias("n"), F.first("with_entity").alias("with_entity"), F.first("with_term").alias("with_term"))
    joint = joint.groupBy("entity", "term").agg(
        F.sum("n").alias("both"), F.count(F.lit(1)).alias("seen"), F.first("with_entity").alias("with_entity"),
        F.first("with_term").alias("with_term")).where(F.col("seen") >= contexts)
    # Information about the entity that the term carries, as a share of all there is.
    share = F.log(F.col("both") * total / (F.col("with_entity") * F.col("with_term"))) / F.log(total / F.col("with_entity") + 1e-12)
    # Chernoff's bound on meeting so often by chance must be below one in all documents.
    expected = F.col("with_entity") * F.col("with_term") / total
    surprise = F.col("seen") * F.log(F.col("seen") / expected) - F.col("seen") + expected
    telling = joint.withColumn("disclosure", share).where(
        (F.col("disclosure") >= generalise_at) & (F.col("seen") > expected) & (surprise >= F.log(total))).select("entity", "term", "disclosure")
    told = pairs.join(telling, ["entity", "term"]).groupBy("row", "term").agg(F.max("disclosure").alias("disclosure"))
    told = told.groupBy("row").agg(F.map_from_entries(F.collect_list(F.struct("term", "disclosure"))).alias("telling"))

    pattern = F.concat(F.lit(r"(?iu)(?<![\p{L}\p{N}])(?:"), F.array_join(F.map_keys("telling"), "|"), F.lit(r")(?![\p{L}\p{N}])"))
    found = F.transform(matches(F.col("text"), pattern), lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), s["value"].alias("value"),
        F.try_element_at("telling", F.lower(s["value"])).alias("disclosure")))
    free = F.filter(found, lambda t: t["disclosure"].isNotNull() & ~F.exists(
        "base", lambda s: (s["start"] < t["end"]) & (t["start"] < s["end"])))
    named = F.transform(free, lambda s: F.struct(
        F.lit(TERM).alias("kind"), s["start"].alias("start"), s["end"].alias("end"),
        F.when(s["disclosure"] < remove_at, s["value"]).alias("value"), s["disclosure"].alias("disclosure")))
    marked = base.select("row", "text", "base").join(told, "row").select("row", named.alias("terms"))
    return base.select("row", "doc_id", "text_hash", "base").join(marked, "row", "left").select(
        "doc_id", "text_hash", F.when(F.col("terms").isNull(), F.col("base")).otherwise(F.concat("base", "terms")).alias("spans"))


def _stand_in(span: Column) -> Column:
    """What replaces a span: the kind of personal data, the kind of word, or nothing."""
    word = F.when(span["value"].isNull(), "").when(F.regexp_like(span["value"], F.lit(r"^\p{N}")), "[NUMBER]").when(
        F.regexp_like(span["value"], F.lit(r"^\p{Lu}")), "[NAME]").otherwise("[WORD]")
    return F.when(span["kind"] == TERM, word).otherwise(F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]")))


def masked(text: Column, spans: Column) -> Column:
    """``text`` with every span replaced; overlapping spans give one replacement."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), _stand_in(s).alias("new"))))

    def put(state: Column, span: Column) -> Column:
        free = span["start"] >= state["at"]
        added = F.concat(state["out"], F.substring(text, state["at"] + 1, span["start"] - state["at"]), span["new"])
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), F.when(free, added).otherwise(state["out"]).alias("out"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    rest = F.aggregate(ordered, start, put, lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, rest).otherwise(text)


def sanitise(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """``docs`` with personal data and telling words replaced in the text; all other columns and rows stay."""
    found = find_personal_data(docs, id_col, text_col, **options).where(F.size("spans") > 0).select(
        F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), F.col("spans").alias("_spans")).distinct()
    text = docs[text_col]
    joined = docs.join(found, docs[id_col].eqNullSafe(F.col("_id")) & (F.xxhash64(F.coalesce(text, F.lit(""))) == F.col("_hash")), "left")
    clean = F.when(F.col("_spans").isNull(), text).otherwise(masked(text, F.col("_spans")))
    return joined.select(*(clean.alias(c) if c == text_col else docs[c] for c in docs.columns))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document: counts by kind, all spans, and a digest of those found by pattern."""
    found = find_personal_data(read_table(spark, data_dir, "documents"))
    counts = [F.size(_of_kind(F.col("spans"), k)).cast("long").alias(f"n_{k}") for k in PATTERNS]
    base = F.filter("spans", lambda s: s["kind"] != TERM)
    return found.select("doc_id", *counts, F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))
