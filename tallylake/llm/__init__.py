"""Text preprocessing operators for language model training.

Nothing else in the library depends on this package. It requires the ``llm`` extra.
"""
