"""Personal data in texts: fixed forms, and identifiers found through the words before them.

E-mail addresses, IP addresses, payment cards and phone numbers are found by
their form.  They are the seeds of a bootstrap: a word that nearly always stands
before known identifiers is a cue, and what else follows a cue is an identifier
too, which may make further cues.  All steps are DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumage.llm.tables import written

# Matches begin where a run of allowed characters begins or right after the last
# match, and repeats give nothing back: the same matches, in linear time.
EMAIL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
TOKEN = r"(?<![^\x20\x09-\x0D])[^\x20\x09-\x0D0-9@]*+[0-9@][^\x20\x09-\x0D]*+"
BASE_KINDS = ("email", "ip", "card", "phone")
SPANS = "array<struct<kind:string,start:int,end:int,value:string,before:string>>"

MIN_KNOWN = 5  # different known identifiers after a cue
MIN_CONFIDENCE = 0.8
CONTEXT = 64  # characters in which the word before an identifier is looked for


def spans(text: Column, kind: str, pattern: str) -> Column:
    """Matches of a pattern with their places in code points and the text just before them."""
    parts = F.zip_with(F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
                       lambda gap, match: F.struct(F.length(gap).alias("skip"), match.alias("value"),
                                                   F.right(gap, F.lit(CONTEXT)).alias("before")))

    def add(done: Column, part: Column) -> Column:
        start = done["at"] + part["skip"]
        end = start + F.coalesce(F.length(part["value"]), F.lit(0))
        span = F.struct(F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"),
                        part["value"].alias("value"), part["before"].alias("before"))
        return F.struct(end.alias("at"), F.when(part["value"].isNull(), done["spans"])
                        .otherwise(F.concat(done["spans"], F.array(span))).alias("spans"))

    none = F.array().cast(SPANS)
    return F.aggregate(parts, F.struct(F.lit(0).alias("at"), none.alias("spans")), add, lambda x: x["spans"])


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(number: Column) -> Column:
    def weighed(digit: Column, place: Column) -> Column:
        n = digit.cast("int")
        return F.when(place % 2 == 0, n).otherwise(n * 2 - F.when(n > 4, 9).otherwise(0))

    total = F.aggregate(F.transform(F.split(F.reverse(number), ""), weighed), F.lit(0), lambda a, b: a + b)
    return total % 10 == 0


def base_spans(text: Column) -> Column:
    """E-mail addresses, IP addresses, cards and phone numbers, in this order, then by place."""
    none = F.array().cast(SPANS)
    has_digit = text.rlike("[0-9]")
    byte = r"^0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])$"
    ips = F.filter(spans(text, "ip", IP),
                   lambda s: F.forall(F.split(s["value"], r"\."), lambda part: part.rlike(byte)))
    cards = F.filter(spans(text, "card", CARD),
                     lambda s: F.length(digits(s["value"])).between(16, 19) & passes_luhn(digits(s["value"])))
    phones = F.filter(spans(text, "phone", PHONE), lambda s: F.length(digits(s["value"])).between(8, 15))
    return F.concat(F.when(F.contains(text, F.lit("@")), spans(text, "email", EMAIL)).otherwise(none),
                    F.when(has_digit, ips).otherwise(none), F.when(has_digit, cards).otherwise(none),
                    F.when(has_digit & F.contains(text, F.lit("+")), phones).otherwise(none))


def last_word(before: Column) -> Column:
    """The word that ends a piece of text, in lower case."""
    words = F.split(F.rtrim(F.lower(before)), r"[\x20\x09-\x0D]+")
    return F.element_at(words, -1)


def identifiers(texts: DataFrame) -> DataFrame:
    """Words with a digit or @: (key, start, end, value, cue, known).

    ``texts`` has columns (key, text).  ``value`` is the word without
    punctuation around it, ``cue`` the word before it, and ``known`` says whether
    it belongs to a span of fixed form.
    """
    found = texts.select("key", base_spans(F.col("text")).alias("base"),
                         F.explode(spans(F.col("text"), "context", TOKEN)).alias("s"))
    bare = F.regexp_extract("s.value", r"^[^\p{L}\p{N}]*+(.*?)[^\p{L}\p{N}]*$", 1)
    start = F.col("s.start") + F.instr("s.value", F.col("bare")) - 1
    known = F.exists("base", lambda b: (b["start"] < F.col("s.end")) & (b["end"] > F.col("s.start")))
    return (found.select("key", known.alias("known"), "s", bare.alias("bare")).where("length(bare) >= 4")
            .select("key", start.alias("start"), (start + F.length("bare")).alias("end"),
                    F.col("bare").alias("value"), last_word(F.col("s.before")).alias("cue"), "known")
            .where("cue <> ''"))


def learn_cues(found: DataFrame, words: DataFrame) -> DataFrame:
    """Words that announce an identifier: (cue).

    Confidence of a cue is the share of known ones among the different values
    after it, times the share of the word's own occurrences that stand before an
    identifier.  Values after a confident cue are known in the next round, and the
    last round is the first that adds no cue.
    ``words`` holds the words of the texts, one row (word) for each occurrence.
    """
    seeds = found.groupBy("value").agg(F.max("known").alias("seed"))
    pairs = found.groupBy("cue", "value").agg(F.count("*").alias("n"))
    graph = written(pairs.join(seeds, "value"), "identifier-graph")
    uses = graph.groupBy("cue").agg(F.sum("n").alias("before_identifier"))
    used = (words.groupBy(F.col("word").alias("cue")).agg(F.count("*").alias("uses")).join(uses, "cue")
            .select("cue", (F.col("before_identifier") / F.col("uses")).alias("share")))
    shares = written(used.where(F.col("share") >= MIN_CONFIDENCE), "cue-shares")
    graph = graph.join(shares, "cue")
    known = seeded = graph.where("seed").select("value").distinct()
    n_before, n_cues = -1, 0
    while n_cues > n_before:
        marked = graph.join(known.withColumn("is_known", F.lit(1)), "value", "left")
        scored = marked.groupBy("cue").agg(
            F.count("is_known").alias("n_known"), (F.avg(F.coalesce("is_known", F.lit(0))) * F.max("share")).alias("confidence"))
        cues = written(scored.where((F.col("n_known") >= MIN_KNOWN) & (F.col("confidence") >= MIN_CONFIDENCE))
                       .select("cue"), "cues")
        known = graph.join(cues, "cue", "left_semi").select("value").union(seeded).distinct()
        n_before, n_cues = n_cues, cues.count()
    return cues


def find_personal_data(docs: DataFrame) -> DataFrame:
    """The documents with a column ``spans``: kind, start and end (exclusive) in code points, and value.

    Spans of fixed form come first, by kind and place, then those of kind
    ``context`` that only the bootstrap found.  Null and empty texts have none.
    Any column named spans is replaced.
    """
    key = F.struct(F.xxhash64("text").alias("hash"), F.length("text").alias("length"))
    texts = docs.where(F.col("text").rlike("[0-9@]")).select(key.alias("key"), "text")
    found = written(identifiers(texts), "identifiers")
    # Words of texts without any identifier count too: they show which words are common anyway.
    words = docs.select(F.explode(F.split(F.lower("text"), r"[\x20\x09-\x0D]+")).alias("word"))
    cues = learn_cues(found, words)
    more = (found.where("NOT known").join(cues, "cue", "left_semi").groupBy("key")
            .agg(F.array_sort(F.collect_set(F.struct("start", "end", "value"))).alias("more")))
    extra = F.transform(F.coalesce("more", F.array().cast("array<struct<start:int,end:int,value:string>>")),
                        lambda s: F.struct(F.lit("context").alias("kind"), s["start"].alias("start"),
                                           s["end"].alias("end"), s["value"].alias("value")))
    base = F.transform(base_spans(F.coalesce(F.col("page.text"), F.lit(""))),
                       lambda s: F.struct(*[s[c].alias(c) for c in ("kind", "start", "end", "value")]))
    pages = docs.select(F.struct("*").alias("page"), key.alias("key"))
    joined = pages.join(written(more, "context-spans"), "key", "left")
    return joined.select(*[F.col(f"page.`{c}`") for c in docs.columns if c != "spans"],
                         F.concat(base, extra).alias("spans"))
