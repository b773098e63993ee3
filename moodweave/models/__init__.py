"""Feature stages, emotion classifiers, persistence and evaluation (Spark MLlib)."""
