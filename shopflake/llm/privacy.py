"""Personal data in texts, and the words that give it away.

Four kinds of personal data are found by pattern and checked by rule: e-mail
addresses, IPv4 addresses, payment cards (Luhn digit) and international phone
numbers. Masking them isn't enough where a word is used almost only near one
address or number: whoever reads the word still knows whose data was there.
So the corpus itself is asked how much each word reveals. With the shares of
documents that hold an entity ``e``, and that hold ``e`` near the word ``t``,

    exposure(e, t) = log(p(e | t) / p(e)) / -log p(e)

is 0 if the word says nothing about the entity and 1 if it names it; ``p(e)``
counts as at least ``RAREST``. Words
above ``GENERALISE_AT`` are replaced by a general mark wherever they occur, and
those above ``REMOVE_AT`` are removed. A word counts only if it was seen with
the entity in at least ``MIN_CONTEXTS`` different surroundings, and mostly in
different ones, so copies of one passage don't condemn the words around it.

Everything is built from Spark's own functions. Positions count code points;
the end is exclusive. A null text counts as empty and stays null when masked.
Repeated rows each get their result; an empty table gives an empty one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflake.llm.bloom import filter_bits, flag_hits, hit_slots
from shopflake.llm.frames import fresh, saved

#: Patterns in the order in which kinds are listed. The start of a run of possible first
#: characters is the only place to begin (or the end of the last match), and runs aren't given
#: back, so a long run costs one pass.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: A character without which a text can't hold the kind.
_NEEDS = {"email": "@", "ip": ".", "phone": "+"}
MASKS = {"email": "[EMAIL]", "ip": "[IP]", "card": "[CARD]", "phone": "[PHONE]",
         "general": "[TERM]", "removed": ""}

MIN_CONTEXTS = 3
MIN_CONTEXT_SHARE = 0.5
#: Words that together tell one surrounding from another.
CONTEXT_WORDS = 4
GENERALISE_AT = 0.8
REMOVE_AT = 0.95
#: Rarer entities count as if this share of documents held them. A quarter of a word's documents
#: must then have it near the entity before it is generalised, and 71 % before it is removed,
#: however many unrelated documents there are.
RAREST = 1 / 1000
#: Characters on either side of an entity whose words are looked at. Words of any length count,
#: as names can be short; common short words have a low exposure.
NEAR = 60
WORD = r"\p{L}+"
_SPAN = "array<struct<kind:string,start:int,stop:int,value:string>>"
#: Numbers in a block, and characters in a chunk, while a text is worked on.
BLOCK = 64
CHUNK = 1024


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` worked out once."""
    return F.transform(F.array(value), use)[0]


def running(numbers: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """For each of ``numbers``, all before it combined, from 0 on.

    An aggregate copies what it has gathered at each step. So blocks are gathered each for itself and
    shifted by the blocks before them, and the work stays in proportion to a text.
    """
    def chain(some: Column) -> Column:
        return F.aggregate(some, F.array(F.lit(0)), lambda done, n: F.array_append(
            done, combine(F.element_at(done, -1), n)))

    def joined(chains: Column) -> Column:
        before = F.slice(chain(F.transform(chains, lambda c: F.element_at(c, -1))), 1, F.size(chains))
        return F.flatten(F.zip_with(chains, before, lambda c, at: F.transform(
            F.slice(c, 1, F.size(c) - 1), lambda n: combine(at, n))))

    return _let(numbers, lambda held: _let(F.transform(
        F.sequence(F.lit(0), F.floor(F.size(held) / BLOCK).cast("int")),
        lambda b: chain(F.slice(held, b * BLOCK + 1, BLOCK))), joined))


def _with_parts(text: Column, use: Callable[[Callable[[Column, Column], Column]], Column]) -> Column:
    """``use(part)``, where ``part(start, stop)`` is that part of ``text``.

    The text is cut into chunks once. Taking a part of the whole text would walk all of it each time.
    """
    chunks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{CHUNK}}}"), F.lit(0))

    def with_chunks(held: Column) -> Column:
        def part(start: Column, stop: Column) -> Column:
            first = F.floor(start / CHUNK).cast("int")
            count = F.floor(stop / CHUNK).cast("int") - first + 1
            near = F.array_join(F.slice(held, first + 1, count), "")
            return F.substring(near, start - first * CHUNK + 1, stop - start)
        return use(part)

    return _let(chunks, with_chunks)


def find(text: Column, kind: str, pattern: Column) -> Column:
    """Valid matches of ``pattern`` as an array of ``(kind, start, stop, value)``.

    The text between the matches and the matches themselves come from two
    functions; their lengths add up to the positions.
    """
    values = F.regexp_extract_all(text, pattern, F.lit(0))
    pieces = F.arrays_zip(F.split(text, pattern, -1).alias("before"), values.alias("value"))

    def spans(held: Column) -> Column:
        ends = F.transform(held, lambda p: F.length(p["before"]) + F.coalesce(F.length(p["value"]), F.lit(0)))

        def span(piece: Column, at: Column) -> Column:
            start = at + F.length(piece["before"])
            return F.struct(F.lit(kind).alias("kind"), start.alias("start"),
                            (start + F.length(piece["value"])).alias("stop"), piece["value"].alias("value"))

        return F.filter(F.zip_with(held, running(ends, lambda a, n: a + n), span),
                        lambda s: s["value"].isNotNull() & _is_valid(kind, s["value"]))

    # most texts have numbers, but none that is valid, and need no positions
    return F.when(F.exists(values, lambda v: _is_valid(kind, v)), _let(pieces, spans)).otherwise(
        F.array().cast(_SPAN))


def _luhn(digits: Column) -> Column:
    """Whether the check digit of a string of digits is right."""
    reverse = F.reverse(digits)

    def step(total: Column, at: Column) -> Column:
        digit = F.substring(reverse, at, F.lit(1)).cast("int") * (2 - at % 2)
        return total + digit - F.when(digit > 9, 9).otherwise(0)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), step) % 10 == 0


def _is_valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return value.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])(?:\.|$)){4}$")
    if kind == "card":
        return (F.length(value) >= 13) & F.length(digits).between(13, 19) & _luhn(digits)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def personal_data(text: Column) -> Column:
    """All valid spans in ``text``, by kind as listed in ``PATTERNS``, then by position."""
    text = F.coalesce(text, F.lit(""))
    found = []
    for kind, pattern in PATTERNS.items():
        spans = find(text, kind, F.lit(pattern))
        if kind in _NEEDS:
            spans = F.when(text.contains(_NEEDS[kind]), spans).otherwise(F.array().cast(_SPAN))
        found.append(spans)
    return F.concat(*found)


def _places(docs: DataFrame) -> DataFrame:
    """``(doc, entity, words)`` for each span of ``docs(text, spans)``; ``words`` are those near it."""
    def places(part: Callable[[Column, Column], Column]) -> Column:
        def place(span: Column) -> Column:
            start, stop = span["start"], span["stop"]
            first = F.greatest(start - NEAR, F.lit(0))
            after = part(stop, stop + NEAR)
            # Words cut by the window don't count; a space marks where the text itself begins or ends.
            context = F.concat(F.when(first == 0, " ").otherwise(""), part(first, start), F.lit(" | "), after,
                               F.when(F.length(after) < NEAR, " ").otherwise(""))
            entity = F.concat_ws(":", span["kind"], F.lower(F.when(
                span["kind"] == "email", span["value"]).otherwise(
                F.regexp_replace(span["value"], r"[^0-9.]", ""))))
            return F.struct(entity.alias("entity"), context.alias("context"))
        return F.transform("spans", place)

    words = F.regexp_extract_all(F.lower("place.context"), F.lit(rf"(?<=[^\p{{L}}]){WORD}(?=[^\p{{L}}])"),
                                 F.lit(0))
    return (docs.where(F.size("spans") > 0).withColumn("doc", F.monotonically_increasing_id())
            .select("doc", F.explode(_with_parts(F.col("text"), places)).alias("place"))
            .select("doc", "place.entity", F.array_distinct(words).alias("words")))


def _near_words(places: DataFrame) -> DataFrame:
    """``(doc, entity, term, context)`` for each word near a span.

    ``context`` stands for the few words with the least hashes among the others there. Lightly
    edited copies of a passage mostly share them; different passages hardly ever do, however
    many there are.
    """
    near = places.select("doc", "entity", "words", F.explode("words").alias("term"))
    others = F.array_remove("words", F.col("term"))
    least = F.slice(F.array_sort(F.transform(others, lambda w: F.xxhash64(w))), 1, CONTEXT_WORDS)
    return near.select("doc", "entity", "term", F.xxhash64(least).alias("context"))


def _words(docs: DataFrame, *keep: str) -> DataFrame:
    words = F.regexp_extract_all(F.lower("text"), F.lit(WORD), F.lit(0))
    return docs.select(*keep, F.explode(F.array_distinct(words)).alias("term"))


def _mostly(words: DataFrame, terms: DataFrame, total: int) -> DataFrame:
    """The rows of ``words`` whose term is in ``terms``, and a few others."""
    bits = filter_bits(total)
    bitmaps = saved(hit_slots(terms, "term", bits), "term-filter")
    return flag_hits(words, bitmaps, "term", bits, "maybe").where("maybe").drop("maybe")


def revealing_terms(docs: DataFrame) -> DataFrame:
    """``(term, exposure)`` of the words that reveal an entity of ``docs(text, spans)``.

    Words are counted over all documents, but only those seen often enough near
    one entity are counted at all.
    """
    places = saved(_places(docs), "entity-places")
    pairs = saved(_near_words(places).groupBy("entity", "term")
                  .agg(F.count(F.lit(1)).alias("places"),
                       F.count_distinct("context").alias("contexts"),
                       F.count_distinct("doc").alias("together"))
                  .where(F.col("contexts") >= F.greatest(
                      F.lit(MIN_CONTEXTS), MIN_CONTEXT_SHARE * F.col("places"))), "near-terms")
    terms = pairs.select("term").distinct()
    candidates = terms.count()
    if not candidates:
        return terms.withColumn("exposure", F.lit(0.0))
    total = F.lit(float(docs.count()))
    uses = _mostly(_words(docs), terms, candidates).groupBy("term").agg(
        F.count(F.lit(1)).alias("uses"))
    holders = places.groupBy("entity").agg(F.count_distinct("doc").alias("holders"))
    share = F.greatest(F.col("holders") / total, F.lit(RAREST))
    given = F.least(F.col("together") / F.col("uses"), F.lit(1.0))
    exposure = F.when(share < 1, F.log(given / share) / -F.log(share)).otherwise(0.0)
    return (pairs.join(uses, "term").join(holders, "entity")
            .groupBy("term").agg(F.max(exposure).alias("exposure"))
            .where(F.col("exposure") >= GENERALISE_AT))


def _spans_of(text: str, kind: str, terms: str) -> Column:
    """Whole words of column ``text`` that are in the array column ``terms``."""
    pattern = F.concat(F.lit(r"(?iu)(?<!\p{L})(?:"), F.array_join(terms, "|"), F.lit(r")(?!\p{L})"))
    return F.when(F.size(terms) > 0, find(F.col(text), kind, pattern)).otherwise(
        F.array().cast(_SPAN))


def find_private(docs: DataFrame, text_col: str = "text", spans_col: str = "spans") -> DataFrame:
    """``docs`` with ``spans_col``: personal data and revealing words of each text.

    Kinds are those of ``PATTERNS``, then ``general`` and ``removed``. Only texts that
    may hold a revealing word are shuffled.
    """
    names = {c: fresh(c, [*docs.columns, spans_col]) for c in ("key", "maybe", "general", "removed")}
    found = docs.withColumn(spans_col, personal_data(F.col(text_col)))
    plain = found.select(F.coalesce(text_col, F.lit("")).alias("text"),
                         F.col(spans_col).alias("spans"))
    terms = saved(revealing_terms(plain), "revealing-terms")
    count = terms.count()
    if not count:
        return found
    removed = F.col("exposure") >= REMOVE_AT
    words = _words(plain.withColumn("key", F.sha2("text", 256)), "key")
    hints = saved(_mostly(words, terms, count).join(terms, "term").groupBy("key").agg(
                      F.collect_set(F.when(~removed, F.col("term"))).alias("general"),
                      F.collect_set(F.when(removed, F.col("term"))).alias("removed")),
                  "revealing-hints")
    key, maybe = names["key"], names["maybe"]
    keyed = found.withColumn(key, F.sha2(F.coalesce(text_col, F.lit("")), 256))
    bits = filter_bits(hints.count())
    bitmaps = saved(hit_slots(hints, "key", bits), "hint-filter")
    flagged = flag_hits(keyed, bitmaps, key, bits, maybe)
    hints = hints.toDF(key, names["general"], names["removed"])
    more = flagged.where(F.col(maybe)).join(hints, key, "left")
    return flagged.where(~F.col(maybe)).select(found.columns).unionByName(
        more.withColumn(spans_col, F.concat(spans_col, *[
            F.coalesce(_spans_of(text_col, k, names[k]), F.array().cast(_SPAN))
            for k in ("general", "removed")])).select(found.columns))


def mask(text: Column, spans: Column) -> Column:
    """``text`` with each span replaced by its mark; overlapping spans count as one."""
    marks = F.create_map(*[F.lit(x) for pair in MASKS.items() for x in pair])
    # by start, the longer one first
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), (-s["stop"]).alias("before"), s["kind"].alias("kind"))))

    def masked(part: Callable[[Column, Column], Column]) -> Column:
        def replaced(held: Column) -> Column:
            done = running(F.transform(held, lambda s: -s["before"]), F.greatest)
            parts = F.zip_with(held, done, lambda s, at: F.when(s["start"] >= at, F.concat(
                part(at, s["start"]), marks[s["kind"]])).otherwise(""))
            last = F.array_max(F.transform(held, lambda s: -s["before"]))
            return F.concat(F.array_join(parts, ""), part(last, F.length(text)))

        return _let(ordered, replaced)

    return F.when(F.size(spans) == 0, text).otherwise(_with_parts(text, masked))


def mask_private(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with personal data masked and revealing words generalised or removed."""
    spans = fresh("spans", docs.columns)
    found = find_private(docs, text_col, spans)
    return found.withColumn(text_col, mask(F.col(text_col), F.col(spans))).drop(spans)
