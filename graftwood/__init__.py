"""Train, evolve and evaluate decision-tree ensembles for network-flow classification on Spark."""

__version__ = "0.1.0"
