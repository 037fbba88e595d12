"""PySpark pipelines that build a validated cash-flow warehouse from bank statements."""
