"""Find leaked secrets, and link the parts of credentials that are weak evidence alone.

Assignments to secret names, access identifiers and long hexadecimal runs are reported
wherever they stand. A bare key-like string, a user or client name and a service address
are common in clean text; they are reported only when the parts that complete a credential
stand within a scope of 300 characters.

The parts of all documents are linked by an interval join: positions fall into bins as
wide as the scope, every bin is first summed up by its first and last position for each
part, and a part looks at its own and the two neighbouring bins. The sums decide exactly
whether a part lies in reach, so a document full of candidates costs three rows for each,
never all pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revsift.llm.spans import listed, matches
from revsift.llm.staging import Staging

SCOPE = 300

_NAMES = r"(?i:password|passwd|secret|token|api_?key)"
_SET = r"""["']?\x20*+[:=]\x20*+["']?+"""
_VALUE = "[A-Za-z0-9+/_.=-]"
ASSIGN = rf"{_NAMES}{_SET}{_VALUE}++"
ACCESS = "AKIA[A-Z0-9]{14,}+"
HEX = "[0-9a-f]{16,}+"
KEY = (
    r"(?<![A-Za-z0-9+/_-])(?=[a-z0-9+/]*+[A-Z])(?=[A-Z0-9+/]*+[a-z])(?=[A-Za-z+/]*+[0-9])"
    r"[A-Za-z0-9+/]{32,}+(?![A-Za-z0-9+/_-])"
)
ACCOUNT = rf"(?<![A-Za-z0-9])(?i:user(?:_?name)?|login|client_?id|account_?id){_SET}{_VALUE}{{3,}}+"
ENDPOINT = r"(?<![A-Za-z0-9])(?:https?|jdbc:[a-z]++|postgres|mysql|mongodb|redis|s3|amqp)://[A-Za-z0-9.:/_-]++"

BASE_KINDS = ("assign", "access", "hex")
# What each kind contributes to a credential.
ROLES = {
    "assign": "secret", "access": "identifier", "hex": "secret",
    "key": "secret", "account": "identifier", "endpoint": "endpoint",
}
# The parts that must be in reach for a weak candidate to count.
NEEDS = {"key": ["identifier"], "account": ["secret"], "endpoint": ["identifier", "secret"]}


def _assignments(text: Column) -> Column:
    found = matches(text, "assign", ASSIGN)
    value = lambda m: F.regexp_replace(m["value"], rf"^{_NAMES}{_SET}", "")
    return F.filter(found, lambda m: F.length(value(m)) >= 12)


def _linked(parts: DataFrame, scope: int) -> DataFrame:
    """Weak parts that have all parts they need within ``scope`` characters."""
    binned = parts.withColumn("bin", F.floor(F.col("start") / scope))
    sums = binned.groupBy("doc_id", "bin", "role").agg(F.min("start").alias("first"), F.max("start").alias("last"))
    weak = binned.where(F.col("kind").isin(*NEEDS)).withColumnRenamed("bin", "own")
    near = weak.withColumn("bin", F.explode(F.array(F.col("own") - 1, F.col("own"), F.col("own") + 1)))
    in_reach = (
        (F.col("bin") == F.col("own"))
        | ((F.col("bin") < F.col("own")) & (F.col("start") - F.col("last") <= scope))
        | ((F.col("bin") > F.col("own")) & (F.col("first") - F.col("start") <= scope))
    )
    met = (
        near.drop("role")
        .join(sums, ["doc_id", "bin"])
        .where(in_reach)
        .groupBy("doc_id", "kind", "start", "end")
        .agg(F.collect_set("role").alias("met"))
    )
    complete = F.lit(False)
    for kind, needs in NEEDS.items():
        has_all = F.size(F.array_intersect("met", F.array(*map(F.lit, needs)))) == len(needs)
        complete = complete | ((F.col("kind") == kind) & has_all)
    return met.where(complete).select("doc_id", "kind", "start", "end")


def find_secrets(spark: SparkSession, docs: DataFrame, scope: int = SCOPE) -> DataFrame:
    """``doc_id``, ``certain`` and ``linked`` findings (kind, start, end) of every document.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Rows without an id get
    no ``linked`` findings, and rows that share an id are taken for one text there.
    Positions count code points and the end is exclusive. ``certain`` holds assignments of
    at least 12 characters, access identifiers and hexadecimal runs; ``linked`` holds weak
    candidates whose complementary parts stand within ``scope`` characters. A null or empty
    text has neither, and an empty table gives an empty result.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    span = lambda found: F.transform(
        found, lambda m: F.struct(m["kind"].alias("kind"), m["start"].alias("start"), m["end"].alias("end"))
    )
    certain = F.concat(_assignments(text), matches(text, "access", ACCESS), matches(text, "hex", HEX))
    weak = F.concat(matches(text, "key", KEY), matches(text, "account", ACCOUNT), matches(text, "endpoint", ENDPOINT))
    scanned = Staging(spark, "secrets").keep(
        docs.select("doc_id", span(certain).alias("certain"), span(weak).alias("weak")), "scanned"
    )
    role = F.create_map(*[F.lit(x) for pair in ROLES.items() for x in pair])[F.col("kind")]
    parts = (
        scanned.where(F.size("weak") > 0)
        .select("doc_id", F.inline(F.concat("certain", "weak")))
        .withColumn("role", role)
    )
    linked = (
        _linked(parts, scope)
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("kind", "start", "end")).alias("linked"))
    )
    nothing = F.array().cast("array<struct<kind:string,start:int,end:int>>")
    return scanned.join(linked, "doc_id", "left").select(
        "doc_id", "certain", F.coalesce("linked", nothing).alias("linked")
    )


def secrets_report(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Per document the number of certain findings of each kind, a digest of them, and all
    findings as ``kind:start:end`` text, ordered by start, then by kind as in ``ROLES``."""
    order = F.create_map(*[F.lit(x) for i, kind in enumerate(ROLES) for x in (kind, i)])

    def sorted_spans(found: Column) -> Column:
        keyed = F.transform(
            found, lambda m: F.struct(m["start"], order[m["kind"]], m["kind"].alias("kind"), m["end"].alias("end"))
        )
        return F.transform(
            F.array_sort(keyed),
            lambda m: F.struct(m["kind"].alias("kind"), m["start"].alias("start"), m["end"].alias("end")),
        )

    count = lambda kind: F.size(F.filter("certain", lambda m: m["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return find_secrets(spark, docs).select(
        "doc_id",
        *[count(kind) for kind in BASE_KINDS],
        F.sha2(listed(sorted_spans(F.col("certain"))), 256).alias("base_sha256"),
        listed(sorted_spans(F.concat("certain", "linked"))).alias("spans"),
    )
