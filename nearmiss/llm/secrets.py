"""Credentials in text, and weak ones that only count in company.

Assignments of passwords and tokens, access key ids and long hexadecimal runs
are reported wherever they occur. Real leaks often come in parts: an access id,
a secret and an endpoint within a few lines. Short ids, bare random strings and
endpoints mean little alone. Each is reported only if a part that completes it
lies within the same scope. Everything runs as Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Kinds reported on their own, in the order in which equal starts are listed.
#: Each has a pattern, the group whose length counts, and that group's least length.
STRONG = {
    "assign": (
        r"""((?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))""", 2, 6,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 1, 20),
    "hex": (r"([0-9a-f]{24,})", 1, 24),
}

#: Kinds reported only next to a part that completes them.
WEAK = {
    "login": (r"((?i:user(?:name)?|login|client_?id)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9_.@-]+))", 2, 3),
    "random": (r"((?<![A-Za-z0-9+/])(?=[a-z+/]*[A-Z0-9])[A-Za-z0-9+/]{32,})", 1, 32),
    "endpoint": (r"((?:https?|jdbc:[a-z]+|postgres(?:ql)?|mysql|redis|amqp|mongodb)://[^\s\"'<>]+)", 1, 10),
}

#: For each weak kind, the kinds that complete it.
COMPLETED_BY = {
    "login": ("assign", "random"),
    "random": ("access", "login"),
    "endpoint": ("assign", "access"),
}
KINDS = (*STRONG, *WEAK)

#: A cheap test that every text with a span of the kind passes, so that few texts meet the patterns.
POSSIBLE = {
    "assign": "contains(text, '=') or contains(text, ':')",
    "login": "contains(text, '=') or contains(text, ':')",
    "access": "contains(text, 'AKIA')",
    "endpoint": "contains(text, '://')",
    "hex": "long_run",
    "random": "long_run",
}


def _found(text: Column, kind: str, pattern: str, group: int, least: int) -> Column:
    """Spans of one kind, leftmost first, without overlaps: an array of (start, end, order).

    The text is cut into pieces, each a gap and the match after it. Their
    lengths add up to the offsets. The last piece is a gap that ends the text.
    """
    piece = rf"([\s\S]*?)(?:{pattern}|\z)"
    gaps, matches = (F.regexp_extract_all(text, F.lit(piece), F.lit(i)) for i in (1, 2))
    values = matches if group == 1 else F.regexp_extract_all(text, F.lit(piece), F.lit(group + 1))
    pieces = F.arrays_zip(gaps.alias("gap"), matches.alias("match"), values.alias("value"))
    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<struct<start:long,end:long>>").alias("out"))

    def step(state: Column, item: Column) -> Column:
        begin = state["at"] + F.length(item["gap"])
        end = begin + F.length(item["match"])
        span = F.struct(begin.alias("start"), end.alias("end"))
        return F.struct(
            end.alias("at"),
            F.when(F.length(item["value"]) >= least, F.concat(state["out"], F.array(span)))
            .otherwise(state["out"]).alias("out"),
        )

    spans = F.aggregate(pieces, start, step, lambda state: state["out"])
    order = KINDS.index(kind)
    found = F.transform(spans, lambda s: F.struct(s["start"], F.lit(order).alias("kind"), s["end"]))
    return F.when(F.expr(POSSIBLE[kind]) & text.rlike(pattern), found)


def _listed(parts: Column) -> Column:
    """``kind:start:end`` of each part, comma-joined."""
    names = F.array(*map(F.lit, KINDS))
    one = lambda p: F.concat_ws(":", F.get(names, p["kind"]), p["start"], p["end"])
    return F.array_join(F.transform(parts, one), ",")


def find_secrets(documents: DataFrame, *, scope: int = 400) -> DataFrame:
    """Find credentials in every document and link the parts of multipart ones.

    Returns one row per input row: ``doc_id``, ``n_assign``, ``n_access``,
    ``n_hex``, ``base_sha256`` (of the spans of these three kinds), ``spans``
    (those and the linked weak parts, as ``kind:start:end`` sorted by start)
    ``n_linked`` and ``text_code`` (a hash of the text searched). Offsets count code points. A weak part is reported if at
    most ``scope`` code points lie between it and a part that completes it.

    A null text counts as empty. Repeated rows are searched one by one. Only
    ``doc_id`` and ``text`` are read.
    """
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    texts = texts.withColumn("long_run", F.col("text").rlike("[A-Za-z0-9+/]{24}"))
    found = [_found(F.col("text"), kind, *rule) for kind, rule in (STRONG | WEAK).items()]
    parts = F.flatten(F.array_compact(F.array(*found)))
    numbered = texts.select(
        "doc_id", F.monotonically_increasing_id().alias("row"), F.xxhash64("text").alias("text_code"), parts.alias("parts")
    )
    rows = numbered.select("doc_id", "row", "text_code", F.explode_outer("parts").alias("part"))

    # Two passes over the parts of a text, one from each end, so that parts of any length are met.
    until_here, from_here = (Window.partitionBy("row").orderBy(o) for o in (F.asc("part.start"), F.desc("part.start")))
    kind, begin, end = (F.col(f"part.{c}") for c in ("kind", "start", "end"))
    completed = F.lit(False)
    for weak, partners in COMPLETED_BY.items():
        partner = kind.isin([KINDS.index(p) for p in partners])
        before = F.max(F.when(partner, end)).over(until_here) >= begin - scope
        after = F.min(F.when(partner, begin)).over(from_here) <= end + scope
        completed = completed | ((kind == KINDS.index(weak)) & (F.coalesce(before, F.lit(False)) | F.coalesce(after, F.lit(False))))
    is_base = kind < len(STRONG)
    linked = rows.withColumn("base", is_base).withColumn("reported", is_base | completed)

    count = lambda name: F.count(F.when(kind == KINDS.index(name), 1)).alias(f"n_{name}")
    spans = lambda shown: F.array_sort(F.collect_list(F.when(F.col(shown), F.col("part"))))
    return linked.groupBy("row").agg(
        F.first("doc_id").alias("doc_id"),
        *(count(name) for name in STRONG),
        F.sha2(_listed(spans("base")).cast("binary"), 256).alias("base_sha256"),
        _listed(spans("reported")).alias("spans"),
        F.count(F.when(F.col("reported") & ~F.col("base"), 1)).alias("n_linked"),
        F.first("text_code").alias("text_code"),
    ).drop("row")


def redact_secrets(documents: DataFrame, found: DataFrame, mask: str = "[secret]") -> DataFrame:
    """Replace the spans that ``find_secrets`` found by ``mask``; rows and columns stay as they are.

    ``n_chars``, if there is such a column, follows the new text. Overlapping
    spans are masked once. Texts without secrets, also null ones, don't change.
    Other columns may have any name.
    """
    spans = F.transform(
        F.split("spans", ","),
        lambda s: F.struct(*(F.split_part(s, F.lit(":"), F.lit(i)).cast("int").alias(n) for i, n in ((2, "start"), (3, "end")))),
    )
    marked = found.where("spans <> ''").select("doc_id", "text_code", spans.alias("spans")).dropDuplicates(["doc_id", "text_code"])
    text, masked = F.col("documents.text"), F.col("secrets.spans")

    def step(state: Column, span: Column) -> Column:
        between = F.substring(text, state["at"] + 1, span["start"] - state["at"])
        cut = F.concat(state["out"], between, F.lit(mask))
        return F.struct(
            F.greatest(state["at"], span["end"]).alias("at"),
            F.when(span["start"] >= state["at"], cut).otherwise(state["out"]).alias("out"),
        )

    rest = lambda state: F.concat(state["out"], F.substring(text, state["at"] + 1, F.length(text)))
    clean = F.aggregate(masked, F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), step, rest)
    same = F.equal_null("documents.doc_id", "secrets.doc_id") & (F.xxhash64(text) == F.col("secrets.text_code"))
    changed = {"text": clean}
    if "n_chars" in documents.columns:
        changed["n_chars"] = F.length(clean).cast(documents.schema["n_chars"].dataType)
    columns = {name: F.col(f"documents.`{name}`") for name in documents.columns}
    return documents.alias("documents").join(marked.alias("secrets"), same, "left").select(
        *(F.when(masked.isNotNull(), changed[n]).otherwise(c).alias(n) if n in changed else c for n, c in columns.items())
    )


def secrets_in_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Credentials of the whole ``documents`` table, one row per document."""
    return find_secrets(spark.read.parquet(f"{source_dir}/documents.parquet"))
