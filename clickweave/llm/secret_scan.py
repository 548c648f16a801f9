"""Secrets in documents, judged by how many repositories and owners share them.

A key that many owners hold is an example copied from a manual; one that a
single owner holds and that looks random may be live. Patterns find
candidates in every text; the corpus then says how widely each is held.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickweave.llm.spans import SPAN, count_kind, in_order, masked, matches, span_text
from clickweave.runtime import stage

ASSIGN = (
    r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
ACCESS = r"AKIA[A-Z0-9]{14,}"
HEX = r"[0-9a-f]{16,}"
#: Runs of 20 or more key characters that mix digits, capitals and small letters.
OPAQUE = (
    r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z0-9+/_-]{20})(?=[A-Za-z+/_-]*[0-9])(?=[a-z0-9+/_-]*[A-Z])"
    r"(?=[A-Z0-9+/_-]*[a-z])[A-Za-z0-9+/_-]++"
)
MASK = "[secret]"


def scan_secrets(
    docs: DataFrame,
    *,
    owner: str = "source",
    repository: str = "doc_id",
    copied_owners: int = 3,
    live_characters: int = 8,
    keep_text: bool = True,
) -> DataFrame:
    """Each row of ``docs`` as struct ``doc``, with struct ``found``: base, added, live and copied spans.

    base: key assignments with values of 12 or more characters, access keys
    of 18 or more, and hexadecimal runs of 16 or more. added: other opaque
    keys, kept if a single owner holds them and they look live. copied: keys
    that ``copied_owners`` or more owners hold. live: keys of a single owner
    with ``live_characters`` or more different characters. n_owners and
    n_repositories give the widest spread of any key in the document.

    Null texts hold no secrets. Null owners count together as one more owner,
    and null repositories as one more repository. Repeated rows are rows of
    their own. Without ``keep_text`` the text is read but not carried along.
    """
    scanned = stage(
        docs.select(
            F.monotonically_increasing_id().alias("row"),
            F.struct(*docs.columns).alias("doc"),
            F.coalesce(F.xxhash64(owner), F.lit(0)).alias("owner_key"),
            F.coalesce(F.xxhash64(repository), F.lit(0)).alias("repository_key"),
            _candidates(F.col("text")).alias("candidates"),
        ).withColumn("doc", F.col("doc") if keep_text else F.col("doc").dropFields("text")),
        "secret-candidates",
    )
    return _judged(scanned, copied_owners, live_characters)


def _candidates(text: Column) -> Column:
    assigned = F.filter(
        matches(text, ASSIGN, "assign", 0), lambda s: F.length(F.regexp_extract(s["value"], ASSIGN, 2)) >= 12
    )
    return in_order(
        F.concat(
            assigned,
            matches(text, ACCESS, "access", 1),
            matches(text, HEX, "hex", 2),
            matches(text, OPAQUE, "opaque", 3),
        )
    )


def _secret(span: Column) -> Column:
    """The key itself, without the name it is assigned to."""
    return F.when(span["kind"] == "assign", F.regexp_extract(span["value"], ASSIGN, 2)).otherwise(span["value"])


def _judged(scanned: DataFrame, copied_owners: int, live_characters: int) -> DataFrame:
    single = scanned.where(F.size("candidates") > 0).select(
        "row", "owner_key", "repository_key", F.explode("candidates").alias("span")
    )
    single = single.withColumns({"secret": F.sha2(_secret(F.col("span")), 256)})
    spread = (
        single.groupBy("secret", "owner_key", "repository_key")
        .agg(F.lit(1))
        .groupBy("secret", "owner_key")
        .agg(F.count("*").alias("repositories"))
        .groupBy("secret")
        .agg(F.count("*").alias("owners"), F.sum("repositories").alias("repositories"))
    )
    characters = F.size(F.array_distinct(F.split(_secret(F.col("span")), "")))
    judged = single.join(spread, "secret").withColumn(
        "verdict",
        F.when(F.col("owners") >= copied_owners, "copied")
        .when((F.col("owners") == 1) & (characters >= live_characters), "live")
        .otherwise("unclear"),
    )
    per_row = judged.groupBy("row").agg(
        F.collect_list(F.struct("span", "verdict")).alias("judged"),
        F.max("owners").alias("n_owners"),
        F.max("repositories").alias("n_repositories"),
    )

    def chosen(test) -> Column:
        rows = F.filter(F.coalesce("judged", F.array().cast(f"array<struct<span:{SPAN[6:-1]},verdict:string>>")), test)
        return in_order(F.transform(rows, lambda r: r["span"]))

    found = F.struct(
        F.filter("candidates", lambda s: s["kind"] != "opaque").alias("base"),
        chosen(lambda r: (r["span"]["kind"] == "opaque") & (r["verdict"] == "live")).alias("added"),
        chosen(lambda r: r["verdict"] == "live").alias("live"),
        chosen(lambda r: r["verdict"] == "copied").alias("copied"),
        F.coalesce("n_owners", F.lit(0)).alias("n_owners"),
        F.coalesce("n_repositories", F.lit(0)).alias("n_repositories"),
    )
    return scanned.join(per_row, "row", "left").select("doc", found.alias("found"))


def secret_report(docs: DataFrame) -> DataFrame:
    """Counts and places of secrets per document, and how many of them are live or copied."""
    found = scan_secrets(docs.select("doc_id", "source", "text"), keep_text=False)
    base, every = F.col("found.base"), F.concat("found.base", "found.added")
    return found.select(
        "doc.doc_id",
        count_kind(base, "assign").alias("n_assign"),
        count_kind(base, "access").alias("n_access"),
        count_kind(base, "hex").alias("n_hex"),
        F.sha2(span_text(base), 256).alias("base_sha256"),
        span_text(in_order(every)).alias("spans"),
        span_text("found.live").alias("live_spans"),
        span_text("found.copied").alias("copied_spans"),
        F.col("found.n_owners").alias("n_owners"),
        F.col("found.n_repositories").alias("n_repositories"),
    )


def mask_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with every secret in the text masked, except examples that many owners hold."""
    found = scan_secrets(docs)
    hidden = F.array_except(F.concat("found.base", "found.added"), "found.copied")
    text = masked(F.col("doc.text"), hidden, MASK)
    return found.select(*[text.alias(c) if c == "text" else F.col("doc")[c].alias(c) for c in docs.columns])
