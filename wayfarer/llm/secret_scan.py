"""Secrets in text: sure ones by their form, weak ones by the company they keep.

A long random value after `password =`, an access key id and a long hex string
are reported wherever they stand.  A short password, a login or an address says
little alone.  Such weak parts are linked: a secret counts if a login or access
key stands within its scope, a login if a secret does, and an address if both do.

The scope of a part reaches from `SCOPE` characters before its start to as many
after its end.  Of the parts that start before a scope is over, the one that ends
last shows whether any reaches into it.  A range window over the positions finds
it without pairing parts, so a document full of parts costs no more than a sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SCOPE = 300

_TO = r"""["']?\x20*[:=]\x20*["']?"""  # from a name to its value
# The pattern of each kind, and the least length of its last group.  Kinds are in the order of reports.
SURE = {
    "assign": (rf"(?i)(?:password|passwd|secret|token|api_?key){_TO}([A-Za-z0-9+/_.=-]+)", 8),
    "access": (r"(AKIA[A-Z0-9]{12,})", 16),
    "hex": (r"([0-9a-f]{32,})", 32),
}
WEAK = {
    "login": (rf"(?i)\b(?:user_?(?:name|id)?|login|account|client_?id){_TO}([A-Za-z0-9+/_.@=-]+)", 3),
    "secret": (rf"(?i)\b(?:pass|pwd|passphrase|[a-z_]*_key|credentials?){_TO}([^\s\"']+)", 4),
    "endpoint": (r"(?i)\b(?:https?|ftps?|ssh|jdbc:[a-z]+|postgres(?:ql)?|mysql|mongodb|redis|amqps?|s3)://([^\s\"'<>]+)", 3),
}
KINDS = [*SURE, *WEAK]


def _matches(text: Column, kind: str) -> Column:
    """The matches of one kind in a text: the characters since the match
    before, and the match's own length."""
    pattern, least = (SURE | WEAK)[kind]
    p = F.lit(pattern)
    found = F.transform(
        F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, p, F.lit(0)).alias("all"),
                     F.regexp_extract_all(text, p, F.lit(1)).alias("value")),
        lambda m, i: F.struct(F.lit(KINDS.index(kind)).alias("kind"), i.alias("i"), F.length(m["gap"]).alias("gap"),
                              F.length(m["all"]).alias("size"), (F.length(m["value"]) >= least).alias("good")))
    # What follows the last match comes as a gap without a match.
    return F.when(text.rlike(pattern), F.filter(found, lambda m: m["size"].isNotNull()))


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The secrets in every whole text.

    Returns id_col and secrets, an array of (start, kind, end), for each row of
    `docs`, repeated ids included.  Positions count code points and `end` is
    exclusive.  The array is ordered by start, then kind.  Matches of one kind
    do not overlap; those of different kinds may.  A null or empty text has none.
    """
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"),
                       F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    none = F.array().cast("array<struct<kind:int,i:int,gap:int,size:int,good:boolean>>")
    matches = F.concat(*[F.coalesce(_matches(F.col("text"), k), none) for k in KINDS])
    parts = rows.select("row", "id", F.inline_outer(matches)).repartition("row")

    of_kind = Window.partitionBy("row", "kind").orderBy("i")
    end = F.sum(F.col("gap") + F.col("size")).over(of_kind)
    placed = parts.select("row", "id", "kind", "good", (end - F.col("size")).cast("int").alias("start"),
                          end.cast("int").alias("end"))
    # Each part stands at its start, where others find it, and at its end, where it looks for others.
    edges = placed.select("*", F.posexplode(F.array("start", "end")).alias("edge", "at"))
    scope = Window.partitionBy("row").orderBy("at").rangeBetween(Window.unboundedPreceding, SCOPE)

    def near(*kinds: str) -> Column:
        numbers = [KINDS.index(k) for k in kinds]
        furthest = F.max(F.when(F.col("kind").isin(numbers) & F.col("good"), F.col("end"))).over(scope)
        return F.coalesce(furthest >= F.col("start") - SCOPE, F.lit(False))

    has_login, has_secret = near("access", "login"), near("assign", "secret")
    linked = (F.when(F.col("kind") == KINDS.index("login"), has_secret)
              .when(F.col("kind") == KINDS.index("secret"), has_login)
              .when(F.col("kind") == KINDS.index("endpoint"), has_login & has_secret).otherwise(True))
    judged = edges.withColumn("reported", F.col("good") & linked).where("edge = 1")
    span = F.when(F.col("reported"), F.struct("start", "kind", "end"))
    found = judged.groupBy("row", "id").agg(F.array_sort(F.collect_list(span)).alias("spans"))
    names = F.array(*[F.lit(k) for k in KINDS])
    return found.select(F.col("id").alias(id_col), F.transform("spans", lambda s: F.struct(
        s["start"].alias("start"), F.get(names, s["kind"]).alias("kind"), s["end"].alias("end"))).alias("secrets"))


def spell_spans(secrets: Column) -> Column:
    """Spans as `kind:start:end`, joined by commas."""
    return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def mask_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", mask: str = "[secret]") -> DataFrame:
    """`docs` with every secret in text_col replaced by `mask`.  Secrets that
    touch or overlap become one mask.  All rows and columns stay."""
    # Rows with equal ids and texts have equal secrets, so these two are the key.
    key = F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("hash"), F.length(text_col).alias("length"))
    texts = docs.select(key.alias("key"), F.col(text_col).alias("text"))
    found = find_secrets(texts, "key", "text").where(F.size("secrets") > 0).dropDuplicates(["key"])
    # Each kept stretch runs from the furthest end so far to the next start.
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<from:int,to:int>>").alias("kept"))
    walked = F.aggregate("secrets", start, lambda a, s: F.struct(
        F.greatest(a["at"], s["end"]).alias("at"),
        F.when((s["start"] > a["at"]) | (F.size(a["kept"]) == 0), F.concat(a["kept"], F.array(F.struct(
            a["at"].alias("from"), s["start"].alias("to"))))).otherwise(a["kept"]).alias("kept")),
        lambda a: F.concat(a["kept"], F.array(F.struct(a["at"].alias("from"), F.lit((1 << 31) - 1).alias("to")))))
    cuts = found.select(F.col("key").alias("_secret_key"), walked.alias("_kept"))
    text = F.col(text_col)
    masked = F.array_join(F.transform("_kept", lambda k: F.substring(text, k["from"] + 1, k["to"] - k["from"])), mask)
    joined = docs.join(cuts, key.eqNullSafe(F.col("_secret_key")), "left")
    return joined.select(*[F.when(F.col("_kept").isNull(), F.col(c)).otherwise(masked).alias(c)
                           if c == text_col else F.col(c) for c in docs.columns])
