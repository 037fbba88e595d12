"""Resolve chains of successor links to their terminal nodes."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col

from ledgerloom.storage.scratch import materialize


def find_chain_ends(links: DataFrame) -> DataFrame:
    """Follow ``next`` from each ``node`` and return its terminal node ``last`` and the ``steps``.

    Every ``next`` must be null or an existing ``node``. Uses pointer jumping: each iteration
    extends an unfinished node's path by the path of its current endpoint, so a chain of n steps
    takes about log2(n) iterations.
    """
    state = materialize(
        links.select(
            "node",
            coalesce("next", "node").alias("last"),
            col("next").isNotNull().cast("int").alias("steps"),
            col("next").isNull().alias("finished"),
        )
    )
    prev_unfinished_count = None
    while unfinished_count := state.filter("NOT finished").count():
        if unfinished_count == prev_unfinished_count:
            raise ValueError("the links form a loop")
        prev_unfinished_count = unfinished_count
        advanced = (
            state.filter("NOT finished")
            .join(state.toDF("last", "further", "more_steps", "arrived"), "last")
            .select("node", "further", col("steps") + col("more_steps"), "arrived")
        )
        state = materialize(state.filter("finished").union(advanced))
    return state.drop("finished")
