"""Words that stand next to each other more often than chance explains."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revsift.workspace import ensure_checkpoint_dir


def neighbouring_tokens(docs: DataFrame, tokens: str = "tokens", min_count: int = 5) -> DataFrame:
    """Pairs of neighbouring tokens that belong together: ``left_token``, ``right_token``, ``n``,
    ``n_left``, ``n_right`` and ``strength``.

    ``n`` counts the pair (overlapping pairs all count), ``n_left`` and ``n_right`` the pairs that
    have the same token in that place. A pair is returned when it occurs at least ``min_count``
    times and more often than its tokens would meet by chance; that comparison is exact.
    ``strength`` is the normalised pointwise mutual information: 1 for tokens that only occur
    together, near 0 for chance.

    Occurrences are counted once, in part before the shuffle, and everything else works on the
    stored counts.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    following = F.slice(tokens, 2, F.greatest(F.size(tokens) - 1, F.lit(0)))
    pair = lambda token, at: F.struct(F.get(F.col(tokens), at).alias("left_token"), token.alias("right_token"))
    pairs = docs.select(F.inline(F.transform(following, pair)))
    counts = pairs.groupBy("left_token", "right_token").agg(F.count(F.lit(1)).alias("n")).checkpoint(eager=True)
    total = F.lit(counts.agg(F.sum("n")).first()[0] or 0).cast("long")
    found = counts.where(F.col("n") >= min_count)
    for side in ("left", "right"):
        found = found.join(counts.groupBy(f"{side}_token").agg(F.sum("n").alias(f"n_{side}")), f"{side}_token")
    # Products of two counts can pass 64 bits.
    whole = lambda count: count.cast("decimal(18,0)")
    beyond_chance = whole(F.col("n")) * whole(total) > whole(F.col("n_left")) * whole(F.col("n_right"))
    strength = F.log(F.col("n") / F.col("n_left") * (total / F.col("n_right"))) / F.log(total / F.col("n"))
    return found.where(beyond_chance).select(
        "left_token", "right_token", "n", "n_left", "n_right", strength.alias("strength")
    )
