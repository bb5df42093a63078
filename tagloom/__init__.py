"""PySpark pipelines that build customer profiles from e-commerce app logs and a CDC stream."""

__version__ = "0.1.0"
