"""Operators that turn a raw corpus into training data for language models.

Documents are rows with a `doc_id` and a `text`. Unless an operator says otherwise, it returns one
row for each row given, with the given columns and its own; its own replace any of the same name.
A null text counts as an empty one, and an empty table gives an empty result.
"""

from driftwatch.session import register_module_by_value

# Operator classes are pickled with all their methods, some of which use the package-wide helpers.
register_module_by_value("driftwatch")
