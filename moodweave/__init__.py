"""moodweave: emoji-supervised emotion labelling and emotion classification on Spark.

The package is a set of DataFrame -> DataFrame operators and Column -> Column
functions. It reads raw social-post messages, keeps the English ones, cleans
their text, lets their emoji vote for an emotion through a lexicon, publishes
the labelled sentences, and trains, saves, applies and evaluates emotion
classifiers on labelled sentence corpora with Spark MLlib.

Modules
-------
sources     readers for the message log, lexicon, corpus and label archive
functions   column expressions: text cleaning, emoji extraction, votes, labels
operators   DataFrame operators: decoding, language, labelling, corpus checks
models      feature stages, classifiers, persistence and evaluation
streaming   Structured Streaming jobs over the message log
plans       end-to-end jobs that read a folder of tables and return a DataFrame
"""

__version__ = "0.1.0"
