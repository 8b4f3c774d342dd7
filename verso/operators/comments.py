"""Comment corpus operators: current versions, re-crawl profiles, threads, submissions.

The comment dump holds re-crawls: the same ``id`` can occur several times with later
``retrieved_on`` values, new scores, edits or deletions. Every corpus-level job works on
one current version per id, chosen by ``latest_versions``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verso.session import ensure_checkpoint_dir

DELETED_BODIES = ["[deleted]", "[removed]"]


def _pick(df: DataFrame, key: str, order_key: F.Column, columns: list[str] | None = None) -> DataFrame:
    """One row per ``key``: the row with the smallest ``order_key`` (a struct).

    ``min_by`` is an ordinary aggregate, so it is combined map-side: an id crawled many
    times is reduced in every task before the shuffle.
    """
    cols = columns or df.columns
    picked = df.groupBy(key).agg(F.min_by(F.struct(*cols), order_key).alias("_row"))
    return picked.select(*[F.col(f"_row.{c}").alias(c) for c in cols])


def latest_first() -> F.Column:
    """Orders versions of a comment: greatest ``retrieved_on``, then higher ``score``, then ``body``
    in code-point order with null last."""
    return F.struct(-F.col("retrieved_on"), -F.col("score").cast("bigint"), F.col("body").isNull(), F.col("body"))


def earliest_first() -> F.Column:
    """Orders versions of a comment: smallest ``retrieved_on``, then lower ``score``, then ``body``
    in code-point order with null last."""
    return F.struct(F.col("retrieved_on"), F.col("score").cast("bigint"), F.col("body").isNull(), F.col("body"))


def latest_versions(comments: DataFrame, key: str = "id", columns: list[str] | None = None) -> DataFrame:
    """One row per id, the first by ``latest_first``. The chosen row's ``columns`` (default all) are
    kept unchanged; only they and the ordering columns are read and shuffled."""
    return _pick(comments, key, latest_first(), columns)


def first_versions(comments: DataFrame, key: str = "id") -> DataFrame:
    """One row per id: a comment's first crawl, by ``earliest_first``."""
    return _pick(comments, key, earliest_first())


def latest_submissions(submissions: DataFrame) -> DataFrame:
    """One row per submission id: greatest ``retrieved_on``, ties by higher ``score``."""
    order_key = F.struct((-F.col("retrieved_on")).alias("a"), (-F.col("score").cast("bigint")).alias("b"))
    return _pick(submissions, "id", order_key)


def duplicate_id_profile(comments: DataFrame) -> DataFrame:
    """Ids held by more than one row: rows, distinct versions, crawl span, later deletion.

    ``deleted_later`` is true when a deleted or removed body was crawled after a version
    that was neither: the latest deleted crawl is later than the earliest kept crawl.
    """
    per_row = comments.groupBy(*comments.columns).agg(F.count(F.lit(1)).alias("_n"))
    deleted = F.coalesce(F.col("body").isin(*DELETED_BODIES), F.lit(False))
    per_id = per_row.groupBy("id").agg(
        F.sum("_n").alias("n_rows"),
        F.count(F.lit(1)).alias("n_versions"),
        F.min("retrieved_on").alias("first_retrieved"),
        F.max("retrieved_on").alias("last_retrieved"),
        F.max(F.when(deleted, F.col("retrieved_on"))).alias("_last_deleted"),
        F.min(F.when(~deleted, F.col("retrieved_on"))).alias("_first_kept"),
    )
    return per_id.where(F.col("n_rows") > 1).select(
        "id",
        F.col("n_rows").cast("bigint"),
        F.col("n_versions").cast("bigint"),
        "first_retrieved",
        "last_retrieved",
        F.coalesce(F.col("_last_deleted") > F.col("_first_kept"), F.lit(False)).alias("deleted_later"),
    )


def with_submission(corpus: DataFrame, submissions: DataFrame) -> DataFrame:
    """Each comment with its submission's title, author and score (null when absent)."""
    subs = latest_submissions(submissions).select(
        F.concat(F.lit("t3_"), F.col("id")).alias("_link"),
        "title",
        F.col("author").alias("submission_author"),
        F.col("score").cast("int").alias("submission_score"),
    )
    return corpus.join(subs, corpus["link_id"] == subs["_link"], "left").drop("_link")


def thread_depth(corpus: DataFrame) -> DataFrame:
    """Depth below the submission and top-level ancestor of every comment.

    Pointer jumping: every unresolved comment holds a pointer to an ancestor and the
    distance to it; each round replaces the pointer by the ancestor's pointer and adds
    the distances, so a chain of length d resolves in about log2(d) rounds. A chain that
    reaches a missing comment is incomplete; a cycle is detected when a distance exceeds
    the number of comments, which no real chain can. Each round checkpoints only the
    rows it stepped (to the shared folder); rows resolved in earlier rounds are kept as
    they were written, so the total written is about the corpus plus the open rows.

    Returns ``id, link_id, depth, root_id, complete``.
    """
    spark = corpus.sparkSession
    ensure_checkpoint_dir(spark)
    c = corpus.select("id", "link_id", "parent_id")
    top = F.col("parent_id").startswith("t3_")
    reply = F.col("parent_id").startswith("t1_")
    state = c.select(
        "id", "link_id",
        F.when(top, "done").when(reply, "open").otherwise("broken").alias("status"),
        F.when(reply, F.expr("substring(parent_id, 4)")).alias("ptr"),
        F.when(top | reply, F.lit(1)).cast("bigint").alias("dist"),
        F.when(top, F.col("id")).alias("root"),
    ).checkpoint(eager=True)
    n = state.count()
    settled = [state.where(F.col("status") != "open")]
    opened = state.where(F.col("status") == "open")
    while not opened.isEmpty():
        everything = opened
        for part in settled:
            everything = everything.unionByName(part)
        target = everything.select(
            F.col("id").alias("t_id"), F.col("status").alias("t_status"), F.col("ptr").alias("t_ptr"),
            F.col("dist").alias("t_dist"), F.col("root").alias("t_root"),
        )
        j = opened.join(target, opened["ptr"] == target["t_id"], "left")
        total = F.col("dist") + F.col("t_dist")
        status = (
            F.when(F.col("t_id").isNull(), "broken")
            .when(F.col("t_status") == "done", "done")
            .when(F.col("t_status") == "broken", "broken")
            .when(total > n, "broken")
            .otherwise("open")
        )
        stepped = j.select(
            "id", "link_id", status.alias("status"),
            F.when(status == "open", F.col("t_ptr")).alias("ptr"),
            F.when(status.isin("done", "open"), total).alias("dist"),
            F.when(status == "done", F.col("t_root")).alias("root"),
        ).checkpoint(eager=True)
        settled.append(stepped.where(F.col("status") != "open"))
        opened = stepped.where(F.col("status") == "open")
    result = settled[0]
    for part in settled[1:]:
        result = result.unionByName(part)
    done = F.col("status") == "done"
    return result.select(
        "id", "link_id",
        F.when(done, F.col("dist")).cast("int").alias("depth"),
        F.when(done, F.col("root")).alias("root_id"),
        done.alias("complete"),
    )
