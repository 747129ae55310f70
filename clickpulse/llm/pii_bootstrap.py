"""Personal identifiers, from known formats and from the words they follow.

Formats find e-mail and IP addresses, card and phone numbers. These are seeds:
the words in front of them are candidate patterns, and whatever else follows
such a word is a candidate identifier. Patterns and identifiers score each other
over a few rounds. Words that mostly introduce identifiers then mark the ones
that no format knows, such as customer numbers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.llm.columns import broadcast_if_small, fresh, read_corpus
from clickpulse.llm.spans import SPAN, count_of, digest, find_spans, of_kinds, ordered

KINDS = ["email", "ip", "card", "phone"]
FOUND = "context"

# Possessive loops and the checks in front keep the search linear on long runs;
# \G lets a match start where the one before it ended.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
BYTE_PARTS = r"^0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])){3}$"

# A number, alone or in groups with single spaces between them, that no letter or sign ties to more text.
_GROUP = r"[0-9]++(?:[().-]++[0-9]++)*+\)?+(?![^\s\p{L}\p{N}@]*+[\p{L}\p{N}@])"
_OPEN = r"[^\s\p{L}\p{N}@+]*+"
# A word, and what parts it from the text that it introduces.
_WORD = r"(\p{L}++)(?:\x20*+[:#=])?\x20++"
# A word, then something that looks like an identifier: grouped digits, four digits or more, an @, or what a format may know.
MENTION = (rf"(?<!\p{{L}}){_WORD}("
           rf"{_OPEN}{PHONE}(?![\p{{L}}\p{{N}}@])|{_OPEN}{_GROUP}(?:\x20\(?+{_GROUP})++"
           rf"|(?:[^\s0-9@]*+[0-9]){{4}}\S*+|[^\s@]*+@\S++|{_OPEN}(?:{PHONE}|(?=[0-9](?:[\x20-]?[0-9]){{12}}){CARD}))")
# What a value has at least if no format knows it.
UNSEEN = r"@|(?:[^0-9]*+[0-9]){4}"

ROUNDS = 3
# Distinct seeds a word must introduce, its least score, and the least share of its uses that introduce identifiers.
LEAST_SEEDS, LEAST_SCORE, LEAST_SHARE = 5, 0.5, 0.3


def format_spans(text: Column) -> Column:
    """The identifiers that known formats find, by kind and start; matches that fail their check are skipped."""

    def digits(match: Column) -> Column:
        return F.regexp_replace(match, "[^0-9]", "")

    def is_card(match: Column, _: Column) -> Column:
        return F.length(digits(match)).between(13, 19) & F.call_function("luhn_check", digits(match))

    return F.flatten(F.array(
        find_spans(text, "email", EMAIL, "@"),
        find_spans(text, "ip", IP, r"[0-9]\.[0-9]++\.[0-9]++\.[0-9]", lambda match, _: match.rlike(BYTE_PARTS)),
        find_spans(text, "card", CARD, r"[0-9](?:[\x20-]?[0-9]){12}", is_card),
        find_spans(text, "phone", PHONE, r"\+[0-9]", lambda match, _: F.length(digits(match)).between(9, 15))))


def _mentions(rows: DataFrame) -> DataFrame:
    """(row, word, value, known, start, end) for each identifier-like text behind a word."""
    matches = F.regexp_extract_all("text", F.lit(MENTION), F.lit(0))
    at = find_spans(F.col("text"), FOUND, MENTION, "[0-9@]")
    found = rows.where(F.col("text").rlike("[0-9@]")).select(
        "row", "spans", F.explode(F.arrays_zip(at.alias("at"), matches.alias("match"))).alias("m"))
    # A match is short, so its word and value are cut from it instead of searching the text again.
    found = found.select("row", "spans", F.col("m.at.end").alias("stop"), F.regexp_extract("m.match", _WORD, 1).alias("word"),
                         F.regexp_replace("m.match", f"^{_WORD}", "").alias("value"))
    value, start = F.col("value"), F.col("stop") - F.length("value")
    met = F.filter("spans", lambda s: (s["start"] < F.col("stop")) & (s["end"] > start))
    # An identifier of a known format ends the value in front of it, or is the value if nothing else is there.
    ahead = F.greatest(F.array_min(F.transform(met, lambda s: s["start"])) - start, F.lit(0))
    before = F.when(F.size(met) > 0, value.substr(F.lit(1), ahead)).otherwise(value)
    found = found.select("row", F.lower("word").alias("word"), value.alias("whole"), before.alias("before"), start.alias("start"),
                         (F.size(met) > 0).alias("met"), before.rlike(UNSEEN).alias("unseen"))
    found = found.where(F.col("unseen") | F.col("met") & ~F.col("before").rlike(r"\s"))
    value = F.regexp_replace(F.when(F.col("unseen"), F.col("before")).otherwise(F.col("whole")), r"[^\p{L}\p{N}]+$", "")
    return found.select("row", "word", value.alias("value"), (~F.col("unseen")).alias("known"), "start",
                        (F.col("start") + F.length(value)).alias("end"))


def score_patterns(mentions: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """(word, score, seeds, uses) from mentions (word, value, known).

    A word scores as high as the values it introduces do on average. A known
    value scores 1; any other as the chance that one of its words is right.
    """
    edges = mentions.groupBy("word", "value").agg(F.max("known").alias("known"), F.count("*").alias("uses")).checkpoint()
    values = edges.groupBy("value").agg(F.max(F.col("known").cast("double")).alias("value_score"))
    for left in reversed(range(rounds)):
        patterns = edges.join(values, "value").groupBy("word").agg(
            F.avg("value_score").alias("score"), F.sum(F.col("known").cast("long")).alias("seeds"), F.sum("uses").alias("uses"))
        if not left:
            return patterns
        wrong = F.sum(F.log(1 - 0.9 * F.when(F.col("seeds") >= LEAST_SEEDS, F.col("score")).otherwise(0.0)))
        values = edges.join(patterns.drop("uses"), "word").groupBy("value").agg(
            F.when(F.max("known"), 1.0).otherwise(1 - F.exp(wrong)).alias("value_score")).checkpoint()
    raise ValueError("at least one round is needed")


def trusted_words(texts: DataFrame, mentions: DataFrame) -> DataFrame:
    """The words whose uses in all ``texts`` mostly introduce identifiers; they are kept, so the texts are read once."""
    good = score_patterns(mentions).where((F.col("seeds") >= LEAST_SEEDS) & (F.col("score") >= LEAST_SCORE)).checkpoint()
    if good.isEmpty():
        return good.select("word")
    words = texts.select(F.explode(F.split(F.lower("text"), r"[^\p{L}]+")).alias("word"))
    all_uses = words.join(broadcast_if_small(good.select("word")), "word").groupBy("word").agg(F.count("*").alias("all_uses"))
    return good.join(all_uses, "word").where(F.col("uses") >= LEAST_SHARE * F.col("all_uses")).select("word").checkpoint()


def find_identifiers(docs: DataFrame, text: str = "text", out: str = "identifiers") -> DataFrame:
    """``docs`` with the column ``out``: spans of known formats and of identifiers found by context.

    Spans found by context never overlap those of a format. A null text has
    none, and equal texts have equal spans.
    """
    content = F.xxhash64(F.col(text))
    rows = docs.select(F.coalesce(text, F.lit("")).alias("text"), content.alias("row"))
    # Equal texts have equal mentions; the hash of the text is enough to find them again.
    spans = format_spans(F.col("text"))
    mentions = _mentions(rows.where(F.col("text").rlike("[0-9@]")).withColumn("spans", spans)).checkpoint()
    trusted = trusted_words(rows.select("text"), mentions)
    new = mentions.where("not known").join(broadcast_if_small(trusted), "word").distinct()
    span = F.struct(F.lit(FOUND).alias("kind"), F.col("start").cast("int").alias("start"), F.col("end").cast("int").alias("end"))
    mark, held = fresh(docs, "text_"), fresh(docs, "found_")
    new = new.groupBy(F.col("row").alias(mark)).agg(F.collect_set(span).alias(held))
    every = F.concat(format_spans(F.coalesce(text, F.lit(""))), F.coalesce(held, F.array().cast(f"array<{SPAN}>")))
    return (docs.withColumn(mark, content).join(broadcast_if_small(new), mark, "left")
            .withColumn(out, ordered(every, KINDS, by_kind=True)).drop(mark, held))


def document_identifiers(spark: SparkSession, base_dir: str) -> DataFrame:
    """The personal identifiers in every document: counts, a hash of the format spans, and all spans."""
    docs = read_corpus(spark, base_dir, "documents").select("doc_id", "text")
    found, spans = find_identifiers(docs), F.col("identifiers")
    return found.select("doc_id", *[count_of(spans, k).alias(f"n_{k}") for k in KINDS],
                        F.sha2(digest(of_kinds(spans, KINDS)), 256).alias("base_sha256"), digest(spans).alias("spans"))
