"""sftforge: Spark jobs for the data work around fine-tuning a chat model.

The package turns raw question-and-answer dumps into instruction datasets,
tokenises and packs them for training, evaluates held-out perplexity with a
pluggable next-token model, analyses trainer logs across many runs and
completes chat requests in bulk or as a stream.  Every operator is a lazy
DataFrame (or Column) transformation, so Catalyst plans the composed job.
"""

__all__ = ["session"]
