"""Remove lines that repeat an earlier line of the corpus, exactly or but for one character.

Two lines are one edit apart only if deleting at most one character from each makes them equal
(Bocek et al. 2007). So lines emit these variants as hashed keys, equal keys are joined, and the
edit distance is verified. Everything is built-in expressions.

A key per character would be ten times the corpus. An edit leaves all but one window of a line
unchanged, however, so the keys are made in steps: first the line less one half, then less one
small window, and only where another line agrees with that, less one character. No match is lost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenorlake.llm.frames import document_id, store, text_or_empty

MAX_DOC_ID = 2**63 - 1
HALF_HASH_COLUMNS = [f"half_{number}" for number in range(4)]


def drop_repeated_lines(
    docs: DataFrame, max_edits: int = 1, min_chars: int = 1, min_edit_chars: int = 24
) -> DataFrame:
    """Cut each line that is within ``max_edits`` (0 or 1) of an earlier one out of ``text``.

    Earlier means a smaller ``doc_id``, then a smaller line number, whether or not that line stays
    itself. Blank lines and those under ``min_chars`` always stay. One character tells "Step 1"
    from "Step 2", so a line under ``min_edit_chars`` matches only its exact copies.
    Returns all rows and columns, with ``removed_lines``, the numbers of the lines cut, from 0.

    Null and empty texts stay as they are, and lines of any length are compared whole. Null ids come
    last. Rows that share an id are ordered by a hash of their text, and repeated rows are one
    document, so all get the same result. An empty table gives no rows, and a column named
    ``removed_lines`` is replaced.
    """
    if max_edits not in (0, 1):
        raise ValueError("The edit bound must be 0 or 1.")
    owner = F.struct(
        F.coalesce(document_id(), F.lit(MAX_DOC_ID)).alias("id"),
        F.xxhash64(text_or_empty()).alias("version"),
    )
    texts = docs.select(owner.alias("owner"), "text")

    # The four keys of the halves cover a line twice, so together they are its fingerprint too.
    halves = [
        _split_at_window(F.lit(less), F.lit(at), F.lit(2))[0]
        for less in (0, 1)
        for at in (0, 1)
    ]
    lines = texts.select(
        "owner", F.posexplode(F.split("text", "\n")).alias("number", "line")
    )
    occurrences = store(
        lines.filter((F.length("line") >= min_chars) & F.col("line").rlike(r"\S"))
        .select(
            F.struct("owner", "number"), F.length("line") >= min_edit_chars, *halves
        )
        .toDF("place", "is_long", *HALF_HASH_COLUMNS),
        "line-keys",
    )
    distinct = store(
        occurrences.groupBy(*HALF_HASH_COLUMNS, "is_long").agg(
            F.min("place").alias("first"), F.count("*").alias("seen")
        ),
        "distinct-lines",
    )
    repeats = occurrences.join(distinct.filter("seen > 1"), HALF_HASH_COLUMNS).filter(
        "place != first"
    )
    removed = repeats.select("place")
    if max_edits:
        similar = _find_candidate_lines(distinct.filter("is_long"), texts)
        removed = removed.union(_find_single_edit_duplicates(similar))

    cuts = removed.groupBy("place.owner").agg(
        F.sort_array(F.collect_set("place.number"))
    )
    return _remove_lines(docs, owner, store(cuts.toDF("owner", "cut"), "cuts"))


def _split_at_window(
    shorter: Column, at: Column, windows: Column
) -> tuple[Column, Column, Column]:
    """A hash of ``line`` outside one of its windows, the text inside, and the margins' lengths.

    Windows are laid out for the line's own length, or for one ``shorter``, and the text after a
    window is measured from the end. So they agree between lines that differ by an insertion.
    """
    line = F.col("line")
    length = F.length("line").cast("long")
    layout = length - shorter
    start = F.floor(layout * at / windows)
    end = F.floor(layout * (at + 1) / windows) + shorter
    outside = F.xxhash64(layout, at, F.left(line, start), F.substr(line, end + 1))
    margins = F.struct(start.alias("head"), (length - end).alias("tail"))
    return outside, F.substr(line, start + 1, end - start), margins


def _filter_duplicate_keys(rows: DataFrame, purpose: str) -> DataFrame:
    shared = rows.groupBy("key").count().filter("count > 1").select("key")
    return rows.join(store(shared, purpose), "key", "semi")


def _find_candidate_lines(distinct: DataFrame, texts: DataFrame) -> DataFrame:
    """The first ``place`` and the text of each ``line`` that shares a half with another."""
    keys = distinct.select("first", F.explode(F.array(*HALF_HASH_COLUMNS)).alias("key"))
    wanted = _filter_duplicate_keys(keys, "shared-halves").groupBy("first.owner")
    wanted = store(
        wanted.agg(F.collect_set("first.number").alias("numbers")), "wanted-lines"
    )
    picked = F.transform(
        "numbers",
        lambda n: F.struct(n.alias("number"), F.col("lines")[n].alias("line")),
    )
    return store(
        texts.join(wanted, "owner")
        .dropDuplicates(["owner"])
        .withColumn("lines", F.split("text", "\n"))
        .select("owner", F.inline_outer(picked))
        .select(F.struct("owner", "number").alias("place"), "line"),
        "similar-lines",
    )


def _find_single_edit_duplicates(lines: DataFrame) -> DataFrame:
    """The places of those distinct lines that an earlier one is one edit from."""
    windows = store(
        lines.withColumn("shorter", F.explode(F.lit([0, 1])))
        .withColumn(
            "windows", F.floor(F.sqrt(F.length("line") - F.col("shorter")) / 2) + 1
        )
        .withColumn("at", F.explode(F.sequence(F.lit(0), F.col("windows") - 1)))
        .select(
            "place", *_split_at_window(F.col("shorter"), F.col("at"), F.col("windows"))
        )
        .toDF("place", "key", "inside", "margins"),
        "windows",
    )
    variants = store(
        _deletion_variants(_filter_duplicate_keys(windows, "shared-windows")),
        "variants",
    )
    # Lines that reach a variant by the same deletion have the same neighbours through it, so the
    # earliest stands for them all and no group is ever paired up.
    earliest = variants.groupBy("variant", "deletion").agg(
        F.min(F.struct("place", "inside"))
    )
    neighbours = (
        variants.join(
            store(earliest.toDF("variant", "by", "other"), "earliest"), "variant"
        )
        .filter("other.place < place AND levenshtein(inside, other.inside, 1) >= 0")
        .groupBy("place")
        .agg(
            F.min(F.struct(F.col("other.place").alias("earlier"), "margins")).alias(
                "match"
            )
        )
        .select("place", "match.earlier", "match.margins.*")
    )
    # The edit is inside the window. Comparing the margins too rules out any hash collision.
    return (
        neighbours.join(lines, "place")
        .join(lines.toDF("earlier", "earlier_line"), "earlier")
        .filter(F.left("line", "head") == F.left("earlier_line", "head"))
        .filter(F.right("line", "tail") == F.right("earlier_line", "tail"))
        .select("place")
    )


def _deletion_variants(windows: DataFrame) -> DataFrame:
    """Each line as it is (``deletion`` 0), and less each character of the window in turn.

    A run of equal characters gives one variant, which is marked by a negative ``deletion``.
    """
    inside, at = F.col("inside"), F.col("at")
    before, deleted, after = (
        F.substr(inside, at + step, F.lit(1)) for step in (-1, 0, 1)
    )
    rest = F.concat(F.left(inside, at - 1), F.substr(inside, at + 1))
    return (
        windows.withColumn("at", F.explode(F.sequence(F.lit(0), F.length(inside))))
        .filter((at <= 1) | (deleted != before))
        .select(
            "place",
            "inside",
            "margins",
            F.xxhash64("key", rest).alias("variant"),
            F.when(deleted == after, -at).otherwise(at).alias("deletion"),
        )
    )


def _remove_lines(docs: DataFrame, owner: Column, cuts: DataFrame) -> DataFrame:
    staying = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "cut")
    rebuilt = F.array_join(
        F.transform(staying, lambda number: F.col("lines")[number]), "\n"
    )
    changed = (
        F.col("row")
        .withField(
            "text", F.when(F.isnull("cut"), F.col("row.text")).otherwise(rebuilt)
        )
        .withField("removed_lines", F.coalesce("cut", F.array().cast("array<int>")))
    )
    return (
        docs.select(owner.alias("owner"), F.struct("*").alias("row"))
        .join(cuts, "owner", "left")
        .withColumn("lines", F.when(F.isnotnull("cut"), F.split("row.text", "\n")))
        .select(changed.alias("row"))
        .select("row.*")
    )
