"""Personal data in documents, from fixed patterns and from contexts learned in the corpus.

Fixed patterns find e-mail addresses, IP addresses, card and phone numbers.
These are the seeds: a context (words before and after, or the word before and
the token's shape) that mostly holds seeds is a pattern for such data, and other
tokens in trusted contexts are identifiers that no fixed pattern knows. Patterns and tokens
score each other in turns, over the whole corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickweave.llm.spans import SPAN, count_kind, in_order, matches, span_text
from clickweave.runtime import stage

# Every pattern can start at the end of the match before it or where a run of its characters starts,
# so that long runs are read once.
EMAIL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
#: Words that hold a digit or an at sign.
TOKEN = r"(?<![^\x20\t\r\n])(?=[^\x20\t\r\n0-9@]*+[0-9@])[^\x20\t\r\n]++"
#: Up to two words after a token.
AFTER = r"(?=((?:[\x20\t\r\n]++[^\x20\t\r\n]{1,40}+){0,2}+))"
#: Signs around a token, such as a full stop or brackets.
OUTER = r"^[^\p{L}\p{N}]++|(?<=[\p{L}\p{N}])[^\p{L}\p{N}]++$"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether the check digit of a card number is right."""

    def weighed(digit: Column, place: Column) -> Column:
        number = F.coalesce(digit.try_cast("int"), F.lit(0))
        doubled = number * 2
        return F.when(place % 2 == 0, number).when(doubled > 9, doubled - 9).otherwise(doubled)

    numbers = F.transform(F.split(F.reverse(digits), ""), weighed)
    return F.aggregate(numbers, F.lit(0), lambda total, n: total + n) % 10 == 0


def _ip_parts_fit(value: Column) -> Column:
    def fits(part: Column) -> Column:
        short = F.regexp_replace(part, "^0+(?=[0-9])", "")
        return (F.length(short) <= 3) & (short.try_cast("int") <= 255)

    return F.forall(F.split(value, "[.]"), fits)


def fixed_spans(text: Column) -> Column:
    """E-mail, IP, card and phone spans, in order of their starts."""
    cards = F.filter(
        matches(text, CARD, "card", 2),
        lambda s: F.length(_digits(s["value"])).between(12, 19) & _luhn(_digits(s["value"])),
    )
    return in_order(
        F.concat(
            matches(text, EMAIL, "email", 0),
            F.filter(matches(text, IP, "ip", 1), lambda s: _ip_parts_fit(s["value"])),
            cards,
            F.filter(matches(text, PHONE, "phone", 3), lambda s: F.length(_digits(s["value"])).between(9, 15)),
        )
    )


def find_personal_data(
    docs: DataFrame, *, rounds: int = 2, least_support: float = 5.0, least_score: float = 0.9
) -> DataFrame:
    """doc_id with arrays ``base`` (fixed patterns) and ``learned`` (kind "context"), one row per row of ``docs``.

    A context scores the share of trust among its different tokens, if their
    trust adds up to ``least_support``. Whole fixed matches are trusted, other
    tokens as the best of their contexts. After ``rounds`` turns, the tokens in
    contexts that score ``least_score`` or more are learned there, and nowhere
    else. Null texts hold nothing; repeated rows are rows of their own, and
    repeated tokens in one context count once.
    """
    texts = docs.select("doc_id", "text").select(
        "doc_id",
        F.monotonically_increasing_id().alias("row"),
        fixed_spans(F.col("text")).alias("base"),
        matches(F.col("text"), TOKEN, "context", 4).alias("tokens"),
        F.regexp_extract_all("text", F.lit(TOKEN + AFTER), F.lit(1)).alias("after"),
    )
    scanned = stage(texts, "personal-data")
    uses = (
        scanned.where(F.size("tokens") > 0)
        .select("row", F.explode(_places()).alias("place"))
        .select("row", "place.*")
        .withColumn("core", F.regexp_replace("value", OUTER, ""))
        .select("row", "token", "seed", F.xxhash64("core").alias("instance"), F.explode(_contexts()).alias("context"))
    )
    learned = uses.where("seed = 0").join(_trusted(uses, rounds, least_support, least_score), "context")
    per_row = learned.groupBy("row").agg(F.collect_set("token").alias("learned"))
    return scanned.join(per_row, "row", "left").select(
        "doc_id", "base", in_order(F.coalesce("learned", F.array().cast(SPAN))).alias("learned")
    )


def _places() -> Column:
    """Fixed matches as a whole and the tokens outside of them, with the words around them."""

    def meet(one: Column, other: Column) -> Column:
        return (one["start"] < other["end"]) & (one["end"] > other["start"])

    def place(token: Column, value: Column, before: Column, after: Column, seed: float) -> Column:
        return F.struct(
            token.cast(SPAN[6:-1]).alias("token"),
            value.alias("value"),
            before.alias("before"),
            after.alias("after"),
            F.lit(seed).alias("seed"),
        )

    def around(match: Column) -> Column:
        inside = F.filter(tokens, lambda t: meet(match, t["token"]))
        return F.struct(
            F.get(inside, F.lit(0))["token"]["before"].alias("before"), F.element_at(inside, -1)["after"].alias("after")
        )

    tokens = F.arrays_zip(F.col("tokens").alias("token"), F.col("after").alias("after"))
    others = F.filter(tokens, lambda t: ~F.exists("base", lambda b: meet(b, t["token"])))
    seeds = F.transform("base", lambda b: F.struct(b["value"].alias("value"), around(b).alias("words")))
    return F.concat(
        F.transform(seeds, lambda s: place(F.lit(None), s["value"], s["words"]["before"], s["words"]["after"], 1.0)),
        F.transform(others, lambda t: place(t["token"], t["token"]["value"], t["token"]["before"], t["after"], 0.0)),
    )


def _contexts() -> Column:
    """The word before, that word with the one after, two words after, and the word before with the token's shape.

    A single word after a token says too little by itself.
    """

    def pattern(name: str, *words: Column) -> Column:
        known = F.forall(F.array(*words), lambda w: w.rlike(r"\p{L}") & ~w.rlike("[0-9@]"))
        return F.when(known, F.xxhash64(F.lit(name), *words))

    before = F.regexp_replace("before", OUTER, "")
    after = F.split(F.lower(F.trim(F.regexp_replace("after", r"[\x20\t\r\n]+", " "))), " ")
    next_word, second = (F.regexp_replace(F.coalesce(F.get(after, F.lit(i)), F.lit("")), OUTER, "") for i in (0, 1))
    shape = F.regexp_replace(F.regexp_replace("core", "[0-9]", "9"), r"\p{L}+", "a")
    return F.array_compact(
        F.array(
            pattern("before", before),
            pattern("around", before, next_word),
            pattern("after", next_word, second),
            F.xxhash64(F.lit("shape"), "before", shape),
        )
    )


def _trusted(uses: DataFrame, rounds: int, least_support: float, least_score: float) -> DataFrame:
    """Contexts that vouch for the tokens in them."""
    links = stage(uses.groupBy("context", "instance").agg(F.max("seed").alias("seed")), "contexts")
    trust = links.groupBy("instance").agg(F.max("seed").alias("trust"))
    scores = _scores(links, trust, least_support)
    for _ in range(rounds - 1):
        trust = (
            links.join(scores, "context", "left")
            .groupBy("instance")
            .agg(F.greatest(F.max("seed"), F.coalesce(F.max("score"), F.lit(0.0))).alias("trust"))
        )
        scores = _scores(links, trust, least_support)
    return scores.where(F.col("score") >= least_score).select("context")


def _scores(links: DataFrame, trust: DataFrame, least_support: float) -> DataFrame:
    return (
        links.join(trust, "instance")
        .groupBy("context")
        .agg(F.avg("trust").alias("score"), F.sum("trust").alias("support"))
        .where(F.col("support") >= least_support)
    )


def personal_data_report(docs: DataFrame) -> DataFrame:
    """Counts and places of personal data per document."""
    base = F.col("base")
    return find_personal_data(docs).select(
        "doc_id",
        *[count_kind(base, kind).alias(f"n_{kind}") for kind in ("email", "ip", "card", "phone")],
        F.sha2(span_text(base), 256).alias("base_sha256"),
        span_text(in_order(F.concat("base", "learned"))).alias("spans"),
        F.size("learned").cast("long").alias("n_learned"),
    )
