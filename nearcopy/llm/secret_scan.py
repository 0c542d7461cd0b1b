"""Secrets in text, told apart from copied examples by who else has them.

Three patterns find the plain cases: values assigned to a name such as
``password``, access keys, and long hexadecimal strings. Other long tokens of
mixed letters and digits are only candidates. Over the whole corpus each
candidate value is counted by distinct repositories and owners: one that many
owners share, or that one owner has copied far and wide, is an example; one that
stays in few places looks like a live credential and is reported as well, as
kind ``owned``.

All work is done by DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from nearcopy.session import cut_lineage

#: Kind, pattern, group that holds the value, and characters it needs at least.
PATTERNS = (
    ("assign", r"""(?i)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 6),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
)
#: A bare token of 20 characters or more with a digit, a small and a capital letter.
CANDIDATE = (r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z0-9+/_=-]{20})(?=[A-Za-z+/_=-]*[0-9])(?=[A-Z0-9+/_=-]*[a-z])"
             r"(?=[a-z0-9+/_=-]*[A-Z])[A-Za-z0-9+/_=-]+")
KINDS = ("assign", "access", "hex", "owned")
#: Start and end of a span in code points, and in bytes of UTF-8.
SPAN = "start:int,kind_no:int,end:int,value:string,from_byte:int,to_byte:int"


def find(text: Column, pattern: str, kind: str, group: int, least: int) -> Column:
    """Every match of a pattern with the lengths of its text and of what lies between it and the match before.

    ``enough`` tells whether its value has ``least`` characters.
    """
    hits = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(group))

    def lengths(part: Column, nth: Column) -> Column:
        gap, hit, value = part["0"], part["1"], part["2"]
        return F.struct(
            F.lit(KINDS.index(kind)).alias("kind_no"), nth.alias("nth"), value.alias("value"), (F.length(value) >= least).alias("enough"),
            F.length(gap).alias("gap"), F.length(hit).alias("size"),
            F.octet_length(gap).alias("gap_bytes"), F.octet_length(hit).alias("size_bytes"))

    found = F.transform(F.arrays_zip(F.split(text, pattern, -1), hits, values), lengths)
    # what follows the last match comes without one
    return F.when(text.rlike(pattern), F.filter(found, lambda f: f["size"].isNotNull())).otherwise(F.array())


def place(found: DataFrame) -> DataFrame:
    """``number, repository, owner, span`` of the matches in ``found``.

    Lengths are added up to positions, and bare tokens that overlap another
    match are left out. Both take running sums over the matches of a text, so
    time grows with their number and not with its square.
    """
    hits = found.select("number", "repository", "owner", F.explode("matches").alias("match")).select(
        "number", "repository", "owner", "match.*").repartition("number")
    so_far = Window.partitionBy("number", "kind_no").orderBy("nth")
    end = F.sum(F.col("gap") + F.col("size")).over(so_far).cast("int")
    to_byte = F.sum(F.col("gap_bytes") + F.col("size_bytes")).over(so_far).cast("int")
    spans = hits.withColumns({"end": end, "to_byte": to_byte}).filter("enough").withColumns(
        {"start": F.col("end") - F.col("size"), "from_byte": F.col("to_byte") - F.col("size_bytes")})

    base, one_text = F.col("kind_no") != KINDS.index("owned"), Window.partitionBy("number")
    reached = F.max(F.when(base, F.col("end"))).over(one_text.orderBy("start"))
    following = F.min(F.when(base, F.col("start"))).over(one_text.orderBy(F.desc("start")))
    spans = spans.withColumns({"reached": reached, "following": following})
    overlaps = F.coalesce(F.col("reached") > F.col("start"), F.lit(False)) | F.coalesce(F.col("following") < F.col("end"), F.lit(False))
    return spans.filter(base | ~overlaps).select(
        "number", "repository", "owner", F.struct("start", "kind_no", "end", "value", "from_byte", "to_byte").alias("span"))


def joined(spans: Column) -> Column:
    """``kind:start:end`` of each span by start, then kind, with commas between."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(
        ":", F.element_at(names, s["kind_no"] + 1), s["start"], s["end"])), ",")


def scan_secrets(docs: DataFrame, text_col: str = "text", repository_col: str = "doc_id", owner_col: str = "source",
                 example_owners: int = 3, example_repositories: int = 100,
                 keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """One row per row of ``docs``: ``kept``, a struct of the ``keep`` columns, with its spans.

    ``base`` holds the spans of the three patterns, ``owned`` the further tokens
    that look live, ``live`` all spans whose value fewer than ``example_owners``
    owners and ``example_repositories`` repositories have; ``n_examples`` counts
    the copied ones. A null text is empty. A
    null owner or repository counts as one of its own. Repeated rows are scanned
    each, and count once for their repository.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    patterns = (*PATTERNS, ("owned", CANDIDATE, 0, 20))
    found = docs.select(
        F.monotonically_increasing_id().alias("number"), F.struct(*keep).alias("kept"),
        F.col(repository_col).alias("repository"), F.col(owner_col).alias("owner"),
        F.concat(*(find(text, pattern, kind, group, least) for kind, pattern, group, least in patterns)).alias("matches"))
    # stored, so that texts are searched once and each row keeps its number
    found = cut_lineage(found, "secret-matches")
    spans = cut_lineage(place(found).withColumn("value", F.sha2("span.value", 256)), "secret-spans")

    owners = (
        spans.select("value", "owner", "repository").distinct()
        .groupBy("value", "owner").agg(F.count("*").alias("repositories"))
        .groupBy("value").agg(F.count("*").alias("owners"), F.sum("repositories").alias("repositories"))
    )
    live = (F.col("owners") < example_owners) & (F.col("repositories") < example_repositories)
    judged = spans.join(owners, "value").select("number", "span", live.alias("is_live"))
    before = Window.partitionBy("number").orderBy("span.start", "span.kind_no").rowsBetween(Window.unboundedPreceding, -1)
    covered = F.coalesce(F.max(F.when(F.col("is_live"), F.col("span.to_byte"))).over(before), F.lit(0))
    owned = F.col("span.kind_no") == KINDS.index("owned")
    judged = judged.withColumn("covered", covered).groupBy("number").agg(
        F.collect_list(F.when(~owned, F.col("span"))).alias("base"),
        F.collect_list(F.when(owned & F.col("is_live"), F.col("span"))).alias("owned"),
        F.collect_list(F.when(F.col("is_live"), F.struct("span.*", "covered"))).alias("live"),
        F.count_if(~F.col("is_live")).alias("n_examples"))
    none, none_live = (F.array().cast(f"array<struct<{fields}>>") for fields in (SPAN, SPAN + ",covered:int"))
    return found.join(judged, "number", "left").select(
        "kept", F.coalesce("base", none).alias("base"), F.coalesce("live", none_live).alias("live"),
        F.coalesce("owned", none).alias("owned"), F.coalesce("n_examples", F.lit(0)).alias("n_examples"))


def secret_report(docs: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """Per row of ``docs``: its id, spans found by each pattern, their digest, and all spans as text."""
    found = scan_secrets(docs, keep=(id_col,), **options)
    kinds = F.transform("base", lambda s: s["kind_no"])
    counts = [(F.size("base") - F.size(F.array_remove(kinds, n))).cast("long").alias(f"n_{kind}")
              for n, (kind, *_) in enumerate(PATTERNS)]
    return found.select(
        F.col("kept")[id_col].alias(id_col), *counts, F.sha2(joined(F.col("base")), 256).alias("base_sha256"),
        joined(F.concat("base", "owned")).alias("spans"), F.size("live").cast("long").alias("n_live"), "n_examples")


def cut_out(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """``text`` with each of the ``live`` spans replaced by ``mark``; spans that overlap are replaced together.

    Works on bytes, since finding a character takes a walk from the start of the text.
    """
    def masked(data: Column) -> Column:
        apart = F.array_sort(F.filter(spans, lambda s: s["from_byte"] >= s["covered"]))
        pieces = F.transform(apart, lambda s: F.substring(data, s["covered"] + 1, s["from_byte"] - s["covered"]).cast("string"))
        end = F.array_max(F.transform(spans, lambda s: s["to_byte"]))
        return F.concat(F.array_join(pieces, mark), F.lit(mark), F.substring(data, end + 1, F.octet_length(data)).cast("string"))

    # passed on as the element of an array, the bytes are taken from the text once
    return F.when(F.size(spans) > 0, F.get(F.transform(F.array(text.cast("binary")), masked), F.lit(0))).otherwise(text)


def mask_live_secrets(docs: DataFrame, text_col: str = "text", **options) -> DataFrame:
    """The rows and columns of ``docs`` with live-looking secrets cut out of the text."""
    found = scan_secrets(docs, text_col, keep=tuple(docs.columns), **options)
    kept = F.col("kept")
    return found.select(*(cut_out(kept[c], F.col("live")).alias(c) if c == text_col else kept[c].alias(c)
                          for c in docs.columns))
