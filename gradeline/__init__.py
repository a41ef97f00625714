"""gradeline: classification experiments as Spark jobs.

Labelled tables and decoded image folders are cleaned, split and batched
reproducibly; logistic and multilayer classifiers are trained and scored
across a cluster; losses, accuracies, confusion counts, weights,
checkpoints, search trials and live run progress become tables and streams.
"""

__all__ = ["session", "sources", "operators", "functions", "plans", "streaming"]
