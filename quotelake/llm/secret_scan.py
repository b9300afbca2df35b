"""Find credentials in texts, using Spark's own expressions only.

Some strings give themselves away: a value assigned to `password` or `token`, a cloud
access key, a long hexadecimal string.  Others are weak evidence alone: an account
name, a random-looking string, a URL.  Weak candidates are reported only where
complementary parts of one credential occur together: an interval join links
identifiers, secrets and endpoints within a scope of some hundred characters.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.session import new_work_dir

ASSIGNED = (
    r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
# Counts only with a digit in it, which is tested on each match: looking ahead for one from
# every place would take the square of a long text's length.
RANDOM = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{32,}"
# Strong kinds: name, pattern, and the role that the string has in a credential.
STRONG = (
    ("assign", ASSIGNED, "secret"),
    ("access", r"AKIA[A-Z0-9]{16,}", "identifier"),
    ("hex", r"(?<![0-9a-f])[0-9a-f]{24,}", "secret"),
)
WEAK = (
    ("account", r"""(?i:user(?:name|_id)?|login|account|client_id)["']?\x20*[:=]\x20*["']?[\w.@-]{3,}""", "identifier"),
    ("random", RANDOM, "secret"),
    ("endpoint", r"""\b(?:https?|postgres|postgresql|mysql|mongodb|redis|amqp|ftp)://[^\s"'<>]{4,}""", "endpoint"),
)
SHORTEST_VALUE = 6
SCOPE = 300
SPAN = "struct<start:bigint,rank:int,end:bigint>"
# Matches are placed in blocks of this many, since each step of a sum copies what it has.
BLOCK = 128


def _spans(text: Column, rank: int, pattern: str) -> Column:
    """Spans of all matches in one kind, left to right, as code point offsets.

    The text between matches and the matches themselves give the offsets."""
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    parts = F.zip_with(
        F.slice(F.split(text, pattern, -1), 1, F.size(matches)),
        matches,
        lambda gap, match: F.struct(F.length(gap).alias("gap"), match.alias("match")),
    )
    kept = lambda match: F.lit(True)
    if pattern == ASSIGNED:
        kept = lambda match: F.length(F.regexp_extract(match, pattern, 2)) >= SHORTEST_VALUE
    elif pattern == RANDOM:
        kept = lambda match: match.rlike("[0-9]")

    none = F.array().cast(f"array<{SPAN}>")
    zero = F.lit(0).cast("long")

    def add(state: Column, part: Column) -> Column:
        start = state["at"] + part["gap"]
        end = start + F.length(part["match"])
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"))
        spans = F.when(kept(part["match"]), F.array_append(state["spans"], span)).otherwise(state["spans"])
        return F.struct(end.alias("at"), spans.alias("spans"))

    def add_block(state: Column, block: Column) -> Column:
        """Spans of a block count from its beginning; move them to where it stands."""
        move = lambda span: F.struct(
            (span["start"] + state["at"]).alias("start"), span["rank"].alias("rank"), (span["end"] + state["at"]).alias("end")
        )
        spans = F.concat(state["spans"], F.transform(block["spans"], move))
        return F.struct((state["at"] + block["at"]).alias("at"), spans.alias("spans"))

    def placed(parts: Column) -> Column:
        firsts = F.sequence(F.lit(1), F.greatest(F.size(parts), F.lit(1)), F.lit(BLOCK))
        start = F.struct(zero.alias("at"), none.alias("spans"))
        blocks = F.transform(firsts, lambda first: F.aggregate(F.slice(parts, first, BLOCK), start, add))
        return F.aggregate(blocks, start, add_block, lambda state: state["spans"])

    # Through an array of one, the parts are found once and not again for every block.
    found = F.transform(F.array(parts), placed)[0]
    return F.when(text.rlike(pattern), found).otherwise(none)


def _same_text(documents: DataFrame) -> list[Column]:
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return [F.xxhash64(text).alias("text_hash"), F.length(text).alias("text_length")]


def _linked(weak: DataFrame, strong: DataFrame) -> DataFrame:
    """Weak candidates with a part of another role within the scope.

    Texts are cut into stretches as long as the scope.  A part is in every stretch that
    it covers, and a candidate is looked up in all that its scope covers, before and
    behind it, so only near parts meet."""
    stretches = lambda first, last: F.explode(F.sequence(F.floor(first / SCOPE), F.floor(last / SCOPE)))
    key, start, end = ["text_hash", "text_length"], F.col("start"), F.col("end")
    near = weak.withColumn("stretch", stretches(start - SCOPE, end + SCOPE))
    other = weak.unionByName(strong).select(
        *key, stretches(start, end - 1).alias("stretch"), *(F.col(c).alias(f"other_{c}") for c in ("start", "end", "role"))
    )
    return (
        near.join(other, [*key, "stretch"])
        .where(
            (F.col("role") != F.col("other_role"))
            & (F.col("other_start") < F.col("end") + SCOPE)
            & (F.col("start") < F.col("other_end") + SCOPE)
            # parts that overlap are one string seen twice
            & ((F.col("other_start") >= F.col("end")) | (F.col("start") >= F.col("other_end")))
        )
        # an endpoint and an account name alone hold nothing secret
        .withColumn("secret", (F.col("role") == "secret") | (F.col("other_role") == "secret"))
        .where("secret")
        .groupBy(*key)
        .agg(F.collect_set(F.struct("start", "rank", "end")).alias("linked"))
    )


def find_secrets(documents: DataFrame) -> DataFrame:
    """`doc_id`, `text_hash`, `text_length` and `spans` for every row of `documents`.

    Spans have `start`, `end` (exclusive) and `rank`, the place of their kind in STRONG
    and then WEAK, in order of start and rank.  A null text is read as empty and has
    none; rows with equal texts have equal spans.  Only `doc_id` and `text` are read."""
    spark, path = documents.sparkSession, new_work_dir(documents.sparkSession, "secret-candidates")
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    kinds = (*STRONG, *WEAK)
    spans = [_spans(text, rank, pattern) for rank, (_, pattern, _) in enumerate(kinds)]
    documents.select(
        "doc_id",
        *_same_text(documents),
        F.concat(*spans[: len(STRONG)]).alias("strong"),
        F.concat(*spans[len(STRONG) :]).alias("weak"),
    ).write.parquet(path)
    found = spark.read.parquet(path)
    role = reduce(
        lambda rest, kind: F.when(F.col("rank") == kind[0], kind[1][2]).otherwise(rest),
        enumerate(kinds),
        F.lit(None).cast("string"),
    )
    # Only texts with a weak candidate take part, each of them once.
    texts = found.where(F.size("weak") > 0).dropDuplicates(["text_hash", "text_length"])
    weak, strong = (
        texts.select("text_hash", "text_length", F.inline(side)).withColumn("role", role)
        for side in ("weak", "strong")
    )
    key = ["text_hash", "text_length"]
    every = F.concat("strong", F.coalesce("linked", F.array().cast(f"array<{SPAN}>")))
    joined = found.where(F.size("weak") > 0).join(_linked(weak, strong), key, "left")
    alone = found.where(F.size("weak") == 0).select("doc_id", *key, F.array_sort("strong").alias("spans"))
    return joined.select("doc_id", *key, F.array_sort(every).alias("spans")).union(alone)


def describe_spans(spans: Column) -> Column:
    """Spans as `kind:start:end`, joined by commas."""
    names = F.array(*(F.lit(name) for name, _, _ in (*STRONG, *WEAK)))
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", F.element_at(names, s["rank"] + 1), s["start"], s["end"])),
        ",",
    )


def redact(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """The text with every span, or run of overlapping spans, replaced by a mark."""

    def cut(state: Column, span: Column) -> Column:
        apart = span["start"] >= state["at"]
        gap = F.substring(text, (state["at"] + 1).cast("int"), (span["start"] - state["at"]).cast("int"))
        parts = F.when(apart, F.concat(state["parts"], F.array(gap, F.lit(mark)))).otherwise(state["parts"])
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), parts.alias("parts"))

    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<string>").alias("parts"))
    rest = lambda state: F.concat(
        F.array_join(state["parts"], ""), F.substring(text, (state["at"] + 1).cast("int"), F.length(text))
    )
    return F.when(F.size(spans) > 0, F.aggregate(spans, start, cut, rest)).otherwise(text)


def redact_documents(documents: DataFrame) -> DataFrame:
    """All rows and columns of `documents`, with secrets in `text` replaced by marks.

    `n_chars`, where present, follows the new text."""
    found = find_secrets(documents).where(F.size("spans") > 0)
    found = found.dropDuplicates(["text_hash", "text_length"]).drop("doc_id")
    # Each row travels as one value, so no name of its columns can clash with others here.
    rows = documents.select(F.struct("*").alias("row"), *_same_text(documents))
    joined = rows.join(found, ["text_hash", "text_length"], "left")
    changed = F.col("spans").isNotNull()
    text = F.when(changed, redact(F.col("row.text"), F.col("spans"))).otherwise(F.col("row.text"))
    new = {"text": text}
    if "n_chars" in documents.columns:
        new["n_chars"] = F.when(changed, F.length(text)).otherwise(F.col("row.n_chars"))
    return joined.select(
        *(
            (new[field.name].cast(field.dataType) if field.name in new else F.col("row")[field.name]).alias(field.name)
            for field in documents.schema
        )
    )
