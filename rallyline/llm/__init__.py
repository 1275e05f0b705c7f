"""Text corpus preparation for language-model training: filtering, deduplication and token output.

Every operator takes a DataFrame and the names of its input columns. Operators that score or
classify rows return each input row once with result columns added, replacing any input column of
the same name.
"""
